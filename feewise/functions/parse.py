"""Lenient parsing of raw string cells.

The session runs with ANSI mode on, so every parse goes through a ``try_``
function and a bad cell turns into null (or a stated default) instead of
failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feewise.functions.text import strip_ws

MONEY = "decimal(12,2)"

# Day-first formats seen in the exports, tried in this order.
DAY_FIRST_FORMATS = ("dd-MM-yyyy", "dd/MM/yyyy", "yyyy-MM-dd")


def _no_commas(c: str | Column) -> Column:
    return F.regexp_replace(strip_ws(c), ",", "")


def parse_amount_or_null(c: str | Column, dtype: str = MONEY) -> Column:
    """Money cell to decimal: strip, drop thousands separators, parse; bad is null."""
    return _no_commas(c).try_cast(dtype)


def parse_amount(c: str | Column, dtype: str = MONEY, default: float | int = 0) -> Column:
    """Money cell to decimal; blank or unparseable (``NIL``, ``-``, ``1,2OO``) gives ``default``."""
    return F.coalesce(parse_amount_or_null(c, dtype), F.lit(default).cast(dtype))


def parse_whole_amount(c: str | Column) -> Column:
    """Portal totals: drop commas, blank/``None``/``nan``/bad give 0, truncate toward zero."""
    d = _no_commas(c).try_cast("decimal(20,4)")
    return F.coalesce(d, F.lit(0).cast("decimal(20,4)")).cast("bigint")


def parse_int(c: str | Column) -> Column:
    """Whole number after stripping; ``7``, ``+7`` parse, ``7.5`` and ``7a`` do not."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[+-]?[0-9]+$"), s.try_cast("int"))


def parse_date(c: str | Column, formats: Sequence[str] = ("dd-MM-yyyy",)) -> Column:
    """First format that parses wins; impossible dates (31-02) give null."""
    s = strip_ws(c)
    parsed = [F.try_to_date(s, f) for f in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def parse_timestamp_ntz(c: str | Column, fmt: str = "dd-MMM-yyyy HH:mm:ss") -> Column:
    """Local (zone-less) timestamp; bad input gives null."""
    s = strip_ws(c)
    ok = F.try_to_timestamp(s, F.lit(fmt)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(s, F.lit(fmt)))
