"""Staffing business rules, implemented as DataFrame transformations."""
