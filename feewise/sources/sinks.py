"""Writer for relational databases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def publish_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1000,
    partitions: int = 8,
) -> dict[str, int]:
    """Replace the contents of database tables in batches; returns rows written per table.

    ``truncate`` keeps the target's definition (indexes, grants) and only
    empties it; rows go out in ``batch_size`` inserts from at most
    ``partitions`` parallel connections, so the database is not flooded by a
    large cluster.  Each table is validated by the caller before this runs.
    """
    props = dict(properties or {})
    written = {}
    for name, df in tables.items():
        out = df.repartition(partitions)
        (
            out.write.format("jdbc")
            .option("url", url)
            .option("dbtable", name)
            .option("truncate", "true")
            .option("batchsize", str(batch_size))
            .options(**props)
            .mode("overwrite")
            .save()
        )
        written[name] = df.count()
    return written
