"""Column builders applied to whole tables (no Python UDFs)."""

from ticketlens.functions.text import (
    age_at,
    category_slug,
    clean_free_text,
    first_addon,
    first_word,
    instant_micros,
    iso_utc,
    is_blank,
    standard_gender,
    strip,
    yes_no,
)
from ticketlens.functions.classify import (
    audit_day,
    capacity_group,
    division,
    division_category,
    event_day,
    team_role,
    ticket_category,
)

__all__ = [
    "age_at", "category_slug", "clean_free_text", "first_addon", "first_word",
    "instant_micros", "iso_utc", "is_blank", "standard_gender", "strip", "yes_no",
    "audit_day", "capacity_group", "division", "division_category", "event_day",
    "team_role", "ticket_category",
]
