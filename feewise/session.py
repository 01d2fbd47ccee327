"""Session helpers: a configured local session for development and the
shared checkpoint/storage folder that jobs write to.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalescing, skew-join
# splitting, runtime broadcast choice), UTC for all date arithmetic and ANSI
# mode so that lenient parsing must be explicit (try_ functions).
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "feewise") -> SparkSession:
    """A local session with the job settings, the UI off and a fresh checkpoint folder."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
    )
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for k, v in JOB_SETTINGS.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh private folder; a cluster session must name a
    shared folder, since executors cannot see one another's local disks.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return jsc.sc().getCheckpointDir().get()
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return jsc.sc().getCheckpointDir().get()


def storage_root(spark: SparkSession) -> str:
    """Root folder of stored tables: ``tables`` under the checkpoint folder,
    unless ``feewise.storage.root`` names another shared folder."""
    root = spark.conf.get("feewise.storage.root", None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark)
    parent = base.rsplit("/", 1)[0] if "/" in base.rstrip("/") else base
    return parent.rstrip("/") + "/feewise-tables"
