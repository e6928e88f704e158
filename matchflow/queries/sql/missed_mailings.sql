-- uses: need_links, mailing_links, facility_contacts
WITH runs AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) + INTERVAL 13 HOUR AS run_at
    FROM (SELECT timezone('UTC', created_at)::DATE AS day FROM tracking)
), latest AS (
    SELECT run_at::DATE AS run_date, f.facility_id, need_id, unmet
    FROM runs
    JOIN facility_contacts f ON f.created_at < run_at AND contact_email <> ''
    JOIN need_links n ON n.facility_id = f.facility_id AND n.created_at < run_at
    WHERE isodow(run_at) <= 5
    WINDOW newest AS (PARTITION BY run_at, f.facility_id ORDER BY requested_at DESC NULLS LAST, need_id DESC)
    QUALIFY row_number() OVER newest = 1
), handled AS (
    SELECT facility_id, created_at::DATE AS run_date FROM mailing_links WHERE mailing_type = 'Candidate List'
)
SELECT run_date, facility_id, need_id FROM latest ANTI JOIN handled USING (facility_id, run_date) WHERE unmet
