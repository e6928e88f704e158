-- uses: request_days, need_links, facility_contacts
WITH reminders AS (
    SELECT day + INTERVAL 17 HOUR AS reminder_at FROM request_days WHERE isodow(day) IN (1, 3, 5)
), recipients AS (
    SELECT reminder_at, f.facility_id, max(n.created_at) AS last_report
    FROM reminders
    JOIN facility_contacts f ON f.created_at < reminder_at AND approved AND fault IS NULL
    LEFT JOIN need_links n ON n.facility_id = f.facility_id AND n.created_at < reminder_at + INTERVAL 24 HOUR
    GROUP BY ALL
)
SELECT reminder_at, count(facility_id) AS asked, count(*) FILTER (last_report >= reminder_at) AS responded,
    count(facility_id) FILTER (last_report IS NULL) AS never_reported, responded / nullif(asked, 0) AS response_rate
FROM reminders LEFT JOIN recipients USING (reminder_at)
GROUP BY reminder_at
