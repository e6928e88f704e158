WITH RECURSIVE cleaned AS (
    SELECT id,
        regexp_replace(lower(email_address), '^[\s\x0b\x1c-\x1f\x85\pZ]+|[\s\x0b\x1c-\x1f\x85\pZ]+$', '', 'g')
            AS address,
        regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
    FROM candidates
), links AS (
    SELECT a.id AS one, b.id AS other FROM cleaned a JOIN cleaned b USING (address) WHERE contains(address, '@')
    UNION
    SELECT a.id, b.id FROM cleaned a JOIN cleaned b ON right(a.digits, 10) = right(b.digits, 10)
    WHERE length(a.digits) >= 10
), reachable (id, origin) AS (
    SELECT id, id FROM candidates
    UNION
    SELECT other, origin FROM reachable JOIN links ON one = id
), members AS (
    SELECT id, min(origin) AS person_id FROM reachable GROUP BY ALL
)
SELECT id AS candidate_id, person_id, count(*) OVER (PARTITION BY person_id) AS group_size,
    row_number() OVER (PARTITION BY person_id ORDER BY created_at DESC, id DESC) = 1 AS is_newest
FROM members JOIN candidates USING (id)
