"""Text cleaning expressions.

Spark's ``trim`` removes only ASCII spaces, while exported sheets carry
tabs, non-breaking spaces and other Unicode white space around keys.  The
character class below is the set Python's ``str.strip()`` removes; it is
written with ``\\x{...}`` escapes so the same pattern works in Java regex
(Spark) and RE2 (DuckDB, used by the test oracles).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as stripped by Python's str.strip(): ASCII controls
# 0x09-0x0D, 0x1C-0x1F, space, NEL, NBSP, ogham space, the U+2000 block of
# spaces, line/paragraph separators, narrow NBSP, medium math space and the
# ideographic space.
WS_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as a plain set, for Spark's character-set trim.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove Unicode white space at both ends; null stays null.

    Uses Spark's character-set trim, which is far cheaper than a regular
    expression on every cell.
    """
    return F.btrim(_col(c).cast("string"), F.lit(WS_CHARS))


def clean_text(c: str | Column) -> Column:
    """Stripped text, with blank turned into null."""
    s = strip_ws(c)
    return F.when(s != "", s)


def clean_upper(c: str | Column) -> Column:
    """Stripped, upper-cased text; blank is null."""
    return F.upper(clean_text(c))


def strip_float_suffix(c: str | Column) -> Column:
    """Drop a trailing ``.0`` left by spreadsheet exports (``9876543210.0``)."""
    return F.regexp_replace(strip_ws(c), r"\.0$", "")


def normalize_class_label(c: str | Column) -> Column:
    """Grid class labels to class-table form.

    ``ICSE (V - A)`` is read as ``V - A``, ``V/A`` as ``V - A`` and
    ``Pre KG - `` as ``Pre KG``.
    """
    s = strip_ws(c)
    s = F.regexp_replace(s, r"^ICSE\s*\((.*)\)$", "$1")
    s = F.regexp_replace(s, r"\s*/\s*", " - ")
    s = F.regexp_replace(s, r"^Pre KG\s*-.*$", "Pre KG")
    return F.when(s != "", strip_ws(s))


def is_all_letters(c: str | Column) -> Column:
    """True for ids made only of letters (``abc``), used to drop test rows."""
    return _col(c).rlike(r"^\p{L}+$")
