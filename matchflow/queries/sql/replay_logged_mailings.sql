-- uses: mailing_links, need_links, regional_pairs
WITH sent AS (
    SELECT m.tracking_id, m.facility_id, m.listed, m.created_at AS sent_at, n.need_id, n.unmet, n.practice_area_1
    FROM mailing_links m
    LEFT JOIN need_links n ON n.facility_id = m.facility_id AND n.created_at < m.created_at
    WHERE mailing_type = 'Candidate List' AND m.facility_id IN (SELECT id FROM facilities)
    QUALIFY row_number() OVER (
        PARTITION BY m.tracking_id, m.facility_id ORDER BY requested_at DESC NULLS LAST, need_id DESC
    ) = 1
), reasons AS (
    SELECT tracking_id, facility_id, sent_at, candidate_id, available AS replayed
    FROM sent
    JOIN regional_pairs USING (facility_id)
    JOIN label_uses asked ON asked.role = 'need_practice' AND asked.id = need_id
    JOIN label_uses offered ON offered.role = 'candidate_practice' AND offered.id = candidate_id
    WHERE unmet AND practice_area_1 IS NOT NULL AND allowed AND asked.key = offered.key
    UNION ALL
    SELECT tracking_id, facility_id, sent_at, unnest(candidates), true
    FROM sent JOIN (SELECT unnest(authorized_facilities) AS facility_id, * FROM candidate_tags) USING (facility_id)
    WHERE unmet AND timezone('UTC', created_at) < sent_at
), fitting AS (
    SELECT tracking_id, facility_id, candidate_id, bool_or(replayed) AS replayed
    FROM reasons JOIN candidates ON id = candidate_id AND timezone('UTC', created_at) < sent_at
    GROUP BY ALL
), verdicts AS (
    SELECT tracking_id, facility_id,
        CASE
            WHEN logged IS NULL THEN if(replayed, 'omitted', NULL)
            WHEN replayed THEN 'agreed'
            WHEN candidate_id NOT IN (SELECT id FROM candidates) THEN 'unknown'
            WHEN NOT replayed THEN 'unavailable'
            ELSE 'unexplained'
        END AS verdict
    FROM (SELECT tracking_id, facility_id, unnest(listed) AS candidate_id, true AS logged FROM sent)
    FULL JOIN fitting USING (tracking_id, facility_id, candidate_id)
)
SELECT tracking_id, facility_id, need_id,
    count(*) FILTER (verdict = 'agreed') AS agreed, count(*) FILTER (verdict = 'omitted') AS omitted,
    count(*) FILTER (verdict = 'unknown') AS unknown_ids, count(*) FILTER (verdict = 'unavailable') AS now_unavailable,
    count(*) FILTER (verdict = 'unexplained') AS unexplained
FROM sent LEFT JOIN verdicts USING (tracking_id, facility_id)
GROUP BY ALL
