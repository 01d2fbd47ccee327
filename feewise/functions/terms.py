"""The school's rule for spreading an amount paid over four terms.

With total fee ``F``, amount paid ``P``, discount ``D`` and a second-term
surcharge ``s`` (0 for classes whose label starts with one of the exempt
prefixes, otherwise 400), the base term is ``q = (F - s) / 4``:

* term 1 is ``q`` once ``P`` reaches ``q``;
* term 2 is what is paid beyond ``q``, up to ``q + s``;
* term 3 is what is paid beyond ``2q + s``, up to ``q``;
* term 4 is ``q - D`` as soon as anything is paid beyond ``3q + s``.

Each term is truncated toward zero to a whole number.  The terms need not
add up to ``P`` (a part-paid first term shows 0, a part-paid fourth term
shows in full), so callers usually add ``P`` minus their sum as an
``unallocated`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feewise.functions.text import _col, strip_ws

# Class-label prefixes whose fee has no second-term surcharge.
DEFAULT_EXEMPT_PREFIXES = ("LKG - ", "UKG - ", "X - ")
DEFAULT_SURCHARGE = 400


def _trunc(x: Column) -> Column:
    whole = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))
    return whole.cast("decimal(12,2)")


def allocate_terms(
    total_fee: str | Column,
    paid: str | Column,
    discount: str | Column,
    class_label: str | Column,
    surcharge: int = DEFAULT_SURCHARGE,
    exempt_prefixes: Sequence[str] = DEFAULT_EXEMPT_PREFIXES,
) -> list[Column]:
    """Return ``[term1, term2, term3, term4]`` as decimal(12,2) columns.

    A null fee or amount paid gives four zeros; a null discount counts as 0.
    """
    fee = _col(total_fee).cast("decimal(14,2)")
    p = _col(paid).cast("decimal(14,2)")
    d = F.coalesce(_col(discount).cast("decimal(14,2)"), F.lit(0).cast("decimal(14,2)"))
    label = strip_ws(class_label)
    exempt = F.lit(False)
    for prefix in exempt_prefixes:
        exempt = exempt | F.coalesce(label.startswith(prefix), F.lit(False))
    s = F.when(exempt, F.lit(0)).otherwise(F.lit(surcharge)).cast("decimal(14,2)")
    q = (fee - s) / F.lit(4)
    zero = F.lit(0)
    t1 = F.when(p >= q, q).otherwise(zero)
    t2 = F.when(p > q, F.when(p >= 2 * q + s, q + s).otherwise(p - q)).otherwise(zero)
    t3 = F.when(p > 2 * q + s, F.when(p >= 3 * q + s, q).otherwise(p - 2 * q - s)).otherwise(zero)
    t4 = F.when(p > 3 * q + s, q - d).otherwise(zero)
    known = fee.isNotNull() & p.isNotNull()
    return [F.when(known, _trunc(t)).otherwise(F.lit(0).cast("decimal(12,2)")) for t in (t1, t2, t3, t4)]
