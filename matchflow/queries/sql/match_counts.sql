-- uses: match_pairs
SELECT facility_id, count(*) FILTER (p.by_rule) AS by_rule, count(*) FILTER (p.by_tag) AS by_tag,
    count(*) FILTER (p.by_rule AND p.by_tag) AS by_both, count(candidate_id) AS match_count,
    coalesce(string_agg(candidate_id, ',' ORDER BY candidate_id), '') AS candidate_ids
FROM list_facilities_in_need LEFT JOIN match_pairs p USING (facility_id)
GROUP BY facility_id
