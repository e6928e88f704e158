SELECT facility_id, candidate_id, count(DISTINCT id) AS tag_count, min(id) AS first_tag_id
FROM candidate_tags, unnest(authorized_facilities) AS f(facility_id), unnest(candidates) AS c(candidate_id)
WHERE facility_id IN (SELECT id FROM facilities) AND candidate_id IN (SELECT id FROM candidates)
GROUP BY ALL
