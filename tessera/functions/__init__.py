"""Column expressions: pseudonyms, checked casts, lab code rules and date parsing."""

from tessera.functions.scalars import (
    EXCLUDED_STATUSES,
    availability_flags,
    checked_cast,
    checked_date,
    checked_timestamp_ntz,
    concat_null_as_empty,
    empty_to_null,
    excluded_status,
    label_flag,
    parse_rr_date,
    pseudonym,
    research_id,
    universal_id,
)

__all__ = [
    "EXCLUDED_STATUSES",
    "availability_flags",
    "checked_cast",
    "checked_date",
    "checked_timestamp_ntz",
    "concat_null_as_empty",
    "empty_to_null",
    "excluded_status",
    "label_flag",
    "parse_rr_date",
    "pseudonym",
    "research_id",
    "universal_id",
]
