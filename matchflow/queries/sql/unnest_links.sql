WITH lists AS (
    SELECT 'needs.facility' AS link_column, id, 'facilities' AS target_table, facility AS ids FROM needs
    UNION ALL SELECT 'candidate_tags.authorized_facilities', id, 'facilities', authorized_facilities FROM candidate_tags
    UNION ALL SELECT 'candidate_tags.candidates', id, 'candidates', candidates FROM candidate_tags
    UNION ALL SELECT 'tracking.facility', id, 'facilities', facility FROM tracking
    UNION ALL SELECT 'tracking.candidates', id, 'candidates', candidates FROM tracking
)
SELECT DISTINCT link_column, id AS referrer_id, target_table, unnest(list_distinct(ids)) AS target_id FROM lists
