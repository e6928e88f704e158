"""Column layouts for candidate reports."""

from __future__ import annotations

from collections.abc import Sequence

# (field, header label) pairs in report column order. A field is either 'previously_sent'
# or a column of the candidates table; unknown fields produce empty cells.
Layout = Sequence[tuple[str, str]]

DEFAULT_LAYOUT: Layout = (
    ("name", "Name"),
    ("previously_sent", "Previously Sent"),
    ("phone_number", "Phone Number"),
    ("email_address", "Email Address"),
    ("high_priority_health_care_practice", "High Priority Practice"),
    ("additional_practice_areas", "Additional Practice Areas"),
    ("regional_availability", "Regional Availability"),
    ("practice_recency", "Practice Recency"),
    ("license_status", "License Status"),
    ("license_number", "License Number"),
    ("out_of_state_license", "Out of State License"),
    ("certifications", "Certifications"),
    ("ft_v_pt", "Full-time or Part-time?"),
    ("workday_availability", "Shift Preference"),
    ("available_on_weekdays", "Weekday Availability"),
    ("date_available", "Date Available"),
    ("notes_about_availability", "Notes about Availability"),
    ("covid_comfort", "Comfortable working with CoVid patients?"),
    ("critical_care_comfort", "Comfortable working in critical care settings?"),
    ("retirement_home_availability", "Willing to work at nursing homes?"),
    ("telehealth_availability", "Open to a telehealth role?"),
    ("mrc_member", "Is an Medical Reserve Corps Member?"),
    ("need_housing", "Would need housing?"),
    ("over_18", "Over 18?"),
    ("street_address", "Street Address"),
    ("city", "City"),
    ("zip_code", "Zip Code"),
    ("state", "State"),
    ("interest_and_ability", "Interest and Ability"),
)
