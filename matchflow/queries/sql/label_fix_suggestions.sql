-- uses: label_spelling_audit
WITH counted AS (
    SELECT *, demand_records + supply_records AS records, regexp_replace(lower(label), '[^\pL\pN]', '', 'g') AS letters
    FROM label_spelling_audit
)
SELECT label_kind, label, records, first(label) OVER usual AS suggested_label
FROM counted
WHERE letters <> ''
WINDOW usual AS (PARTITION BY label_kind, letters ORDER BY records DESC, label DESC)
QUALIFY match_key <> first(match_key) OVER usual
