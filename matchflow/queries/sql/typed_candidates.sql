-- uses: kept_documents
SELECT id, texts['name'] AS name, texts['zip_code'] AS zip_code,
    array_to_string([x FOR x IN lists['high_priority_health_care_practice'] IF x IS NOT NULL], '|') AS practices,
    array_to_string([x FOR x IN lists['regional_availability'] IF x IS NOT NULL], '|') AS regions,
    texts['retirement_home_availability'] AS retirement_home_availability,
    texts['hired'] AS hired, texts['unavailable'] AS unavailable,
    hired IS NULL AND unavailable IS NULL AS available
FROM kept_documents
WHERE source_table = 'candidates'
