"""What changed between two stored versions of a table.

With each version the store keeps a tree of checksums: the rows are dealt
out over ranges of a hash of their key, and each range has a checksum, as has
each group of ranges.  Comparing two versions starts at the groups and reads
rows only from ranges that differ.  The rows are stored in the order of their
ranges, so files and parts of files without a changed range are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feewise.sources.store import TableStore

RANGES = 4096
GROUPED = 64  # ranges in a group


def _checksum(columns: list[str]) -> Column:
    """A sum over rows that doesn't depend on their order; nulls count, and so does where they stand."""
    told_apart = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return F.sum(F.xxhash64(*told_apart).cast("decimal(38,0)"))


def store_version(store: TableStore, name: str, rows: DataFrame, key: str) -> None:
    """Store the rows with the checksums of their ranges."""
    own = F.pmod(F.xxhash64(key), F.lit(RANGES)).cast("int")
    placed = rows.withColumn("key_range", own).repartitionByRange("key_range").sortWithinPartitions("key_range", key)
    store.replace(name, placed)
    checked = store.read(name).groupBy("key_range").agg(_checksum(rows.columns).alias("checksum"))
    store.replace(f"{name}_checksums", checked)


def changed_ranges(old: DataFrame, new: DataFrame) -> list[int]:
    """The ranges whose checksums differ, ``RANGES`` at most; ranges are compared only in groups that differ."""
    group = F.floor(F.col("key_range") / GROUPED).alias("group")
    tops = [t.groupBy(group).agg(F.sum(F.xxhash64("key_range", "checksum").cast("decimal(38,0)")).alias("checksum")) for t in (old, new)]

    def differing(a: DataFrame, b: DataFrame, key: str) -> list[int]:
        both = a.join(b.withColumnRenamed("checksum", "other"), key, "full")
        return [r[0] for r in both.filter("not checksum <=> other").select(key).collect()]

    groups = differing(*tops, "group")
    return differing(*[t.filter(group.isin(groups)) for t in (old, new)], "key_range") if groups else []


def changed_rows(store: TableStore, old: str, new: str, key: str) -> DataFrame:
    """Each different row whose number of copies differs, with both numbers and the kind of ``change``.

    A row is ``added`` if the old version has no row with its key,
    ``removed`` if the new one has none, and else ``altered``.
    """
    ranges = changed_ranges(*[store.read(f"{name}_checksums") for name in (old, new)])
    a, b = (store.read(name).filter(F.col("key_range").isin(ranges)).drop("key_range") for name in (old, new))
    columns = a.columns
    marked = a.withColumn("is_new", F.lit(False)).union(b.withColumn("is_new", F.lit(True)))
    counts = [F.count_if(~F.col("is_new")).alias("old_rows"), F.count_if("is_new").alias("new_rows")]
    rows = marked.groupBy(*columns).agg(*counts).filter("old_rows <> new_rows")
    keys = marked.groupBy(F.col(key).alias("own_key")).agg(F.min("is_new").alias("added"), (~F.max("is_new")).alias("removed"))
    change = F.when(F.col("added"), "added").when(F.col("removed"), "removed").otherwise("altered")
    return rows.join(keys, F.col(key).eqNullSafe(F.col("own_key"))).select(*columns, "old_rows", "new_rows", change.alias("change"))
