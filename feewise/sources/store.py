"""Stored tables with safe replacement.

A table lives in its own folder under the storage root.  Every write goes
to a new version folder (``v=<UTC timestamp>-<run id>``), is checked there,
and only then gets the marker ``_CURRENT``.  The table's contents are its
newest version with that marker.  A job that stops half way, or whose rows
fail their check,
therefore leaves the previous contents current, a rerun simply writes
another version, and each replaced version stays on disk as the timestamped
snapshot of the old contents.  Nothing is ever deleted.

All file operations go through Hadoop's FileSystem API, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feewise.session import storage_root

CURRENT = "_CURRENT"


class TableStore:
    """Versioned Parquet tables under ``root``."""

    @classmethod
    def for_input(cls, spark: SparkSession, base: str) -> TableStore:
        """The store of the tables built from one input folder; other folders have their own."""
        return cls(spark, f"{storage_root(spark)}/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}")

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or storage_root(spark)).rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._Path(path)))

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def _columns(self, marker: str) -> list[str]:
        """The columns in the order in which the table was given."""
        stream = self._fs(marker).open(self._Path(marker))
        names = bytes(stream.readAllBytes()).decode().split("\n")
        stream.close()
        return names

    # -- tables ----------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> str | None:
        """The newest version folder that was written and checked, or None."""
        return next((v for v in reversed(self._folders(name)) if self._is_done(name, v)), None)

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"no stored table {name!r} under {self.root}")
        rows = self.spark.read.parquet(f"{self.table_dir(name)}/{version}")
        # Spark moves partition columns to the end; the marker knows their place.
        return rows.select(self._columns(f"{self.table_dir(name)}/{version}/{CURRENT}"))

    def read_all(self, name: str) -> DataFrame:
        """The rows of all versions together, for a table whose versions are additions; of equal stamps the last counts."""
        by_stamp = {v.rsplit("-", 1)[0]: v for v in self.versions(name)}
        if not by_stamp:
            raise FileNotFoundError(f"no stored table {name!r} under {self.root}")
        return self.spark.read.parquet(*[f"{self.table_dir(name)}/{v}" for v in by_stamp.values()])

    def versions(self, name: str) -> list[str]:
        """All written and checked versions of a table, oldest first (the snapshots)."""
        return [v for v in self._folders(name) if self._is_done(name, v)]

    def _is_done(self, name: str, version: str) -> bool:
        return self._exists(f"{self.table_dir(name)}/{version}/{CURRENT}")

    def _folders(self, name: str) -> list[str]:
        d = self._Path(self.table_dir(name))
        fs = self._fs(self.table_dir(name))
        if not fs.exists(d):
            return []
        names = [str(s.getPath().getName()) for s in fs.listStatus(d) if s.isDirectory()]
        return sorted(n for n in names if n.startswith("v="))

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        validate: Callable[[DataFrame], None] | None = None,
        run_ts: str | None = None,
    ) -> int:
        """Write a new version, check it and make it current; returns the rows written.

        ``validate`` gets the rows as written, so that they are computed once,
        and should raise to keep the previous version current.
        """
        stamp = run_ts or _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"v={stamp}-{uuid.uuid4().hex[:8]}"
        path = f"{self.table_dir(name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        if validate is not None:
            validate(written)
        rows = written.count()
        marker = self._fs(path).create(self._Path(f"{path}/{CURRENT}"))
        marker.write("\n".join(df.columns).encode())
        marker.close()
        return rows
