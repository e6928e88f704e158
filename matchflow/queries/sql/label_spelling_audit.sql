-- uses: label_uses
WITH spellings AS (
    SELECT split_part(role, '_', 2) AS label_kind, label, key AS match_key,
        count(DISTINCT id) FILTER (role NOT LIKE 'candidate%') AS demand_records,
        count(DISTINCT id) FILTER (role LIKE 'candidate%') AS supply_records
    FROM label_uses
    WHERE role <> 'additional_practice'
    GROUP BY ALL
)
SELECT *, least(max(demand_records) OVER same_key, max(supply_records) OVER same_key) = 0 AS one_sided
FROM spellings
WINDOW same_key AS (PARTITION BY label_kind, match_key)
