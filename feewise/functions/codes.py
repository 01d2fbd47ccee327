"""Code lists and lookups of the school's data model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from feewise.functions.text import _col

# Academic-year labels in sheet names and their ids.
DEFAULT_YEAR_LABELS: dict[str, int] = {"2024-25": 1, "2025-26": 2}

# The portal's academic_years_id URL parameter and the year id it stands for.
DEFAULT_PORTAL_YEARS: dict[int, int] = {1: 1, 7: 2}

# Attendance status ids and names.
ATTENDANCE_STATUS_NAMES: dict[int, str] = {
    0: "Other",
    1: "Absent",
    2: "Present",
    3: "Not Joined",
    4: "Holiday",
}

# Enrolment status ids and names.
ENROLMENT_STATUS_NAMES: dict[int, str] = {
    1: "Continuing",
    2: "Not Coming",
    3: "New",
    4: "Graduated",
    5: "TC Applied",
}


def map_codes(c: str | Column, mapping: Mapping, default: Column | None = None) -> Column:
    """Look a value up in a literal map; a miss gives ``default`` (null if not given)."""
    if not mapping:
        return F.lit(None) if default is None else default
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    hit = F.try_element_at(m, _col(c))
    return hit if default is None else F.coalesce(hit, default)


def year_from_label(c: str | Column, labels: Mapping[str, int] = DEFAULT_YEAR_LABELS) -> Column:
    """Year id from a sheet or file name carrying a ``yyyy-yy`` label; a name without a known label fails the job."""
    name = _col(c)
    year = map_codes(F.regexp_extract(name, r"(\d{4}-\d{2})", 1), labels).cast("int")
    unknown = F.raise_error(F.concat(F.lit("no known academic year in the name "), name)).cast("int")
    return F.when(year.isNotNull() | name.isNull(), year).otherwise(unknown)


def year_from_portal_url(url: str | Column, portal_years: Mapping[int, int] = DEFAULT_PORTAL_YEARS) -> Column:
    """Year id from the ``academic_years_id`` URL parameter; any other value fails the job."""
    raw = F.regexp_extract(_col(url), r"[?&]academic_years_id=([0-9]+)", 1)
    year = map_codes(raw.try_cast("int"), portal_years).cast("int")
    return F.when(year.isNotNull(), year).otherwise(
        F.raise_error(F.concat(F.lit("unknown academic_years_id in url: "), F.coalesce(_col(url), F.lit("null"))))
    )


def branch_from_grade(grade: str | Column) -> Column:
    """Grades 1-3 are branch 1, 4-8 branch 2, anything else (null included) branch 3."""
    g = _col(grade)
    return F.when(g.between(1, 3), 1).when(g.between(4, 8), 2).otherwise(3).cast("int")


def staff_flag(staff_name: str | Column) -> Column:
    """1 when a (cleaned) staff name is present, else 0."""
    return F.when(_col(staff_name).isNotNull(), 1).otherwise(0).cast("int")
