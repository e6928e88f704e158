-- uses: candidate_matches
WITH cells AS (
    SELECT facility_id, candidate_id, c.name, previously_sent, phone_number, email_address,
        array_to_string(high_priority_health_care_practice, ', ') AS high_priority_health_care_practice,
        array_to_string(additional_practice_areas, ', ') AS additional_practice_areas,
        array_to_string(regional_availability, ', ') AS regional_availability,
        practice_recency, license_status, license_number, out_of_state_license,
        array_to_string(certifications, ', ') AS certifications,
        ft_v_pt,
        array_to_string(workday_availability, ', ') AS workday_availability,
        array_to_string(available_on_weekdays, ', ') AS available_on_weekdays,
        date_available, notes_about_availability, covid_comfort, critical_care_comfort, retirement_home_availability,
        telehealth_availability, mrc_member, need_housing, over_18, street_address, city, zip_code, state,
        interest_and_ability
    FROM candidate_matches JOIN candidates c ON c.id = candidate_id
)
SELECT facility_id, row_number() OVER (PARTITION BY facility_id ORDER BY previously_sent, candidate_id) AS row_no,
    coalesce(COLUMNS(* EXCLUDE (facility_id, candidate_id)), '')
FROM cells
