"""Column-level helpers.  All of them build Spark expressions; none runs Python per row."""

from feewise.functions.text import (
    WS_CLASS,
    strip_ws,
    clean_text,
    clean_upper,
    normalize_class_label,
    is_all_letters,
    strip_float_suffix,
)
from feewise.functions.parse import (
    parse_amount,
    parse_amount_or_null,
    parse_whole_amount,
    parse_int,
    parse_date,
    parse_timestamp_ntz,
)
from feewise.functions.codes import (
    DEFAULT_YEAR_LABELS,
    DEFAULT_PORTAL_YEARS,
    ATTENDANCE_STATUS_NAMES,
    year_from_label,
    year_from_portal_url,
    branch_from_grade,
    staff_flag,
    map_codes,
)
from feewise.functions.terms import allocate_terms

__all__ = [
    "WS_CLASS",
    "strip_ws",
    "clean_text",
    "clean_upper",
    "normalize_class_label",
    "is_all_letters",
    "strip_float_suffix",
    "parse_amount",
    "parse_amount_or_null",
    "parse_whole_amount",
    "parse_int",
    "parse_date",
    "parse_timestamp_ntz",
    "DEFAULT_YEAR_LABELS",
    "DEFAULT_PORTAL_YEARS",
    "ATTENDANCE_STATUS_NAMES",
    "year_from_label",
    "year_from_portal_url",
    "branch_from_grade",
    "staff_flag",
    "map_codes",
    "allocate_terms",
]
