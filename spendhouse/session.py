"""Session settings the jobs rely on, and where jobs keep the tables they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC dates, adaptive execution with skew handling, and
# Parquet dates written as proleptic Gregorian so that years such as 0002 survive.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInRead": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInRead": "CORRECTED",
}


def build_session(master: str | None = None, app_name: str = "spendhouse",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`SESSION_SETTINGS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that persist tables (new table versions, key tables, stream progress) write
    below it. It must be a shared file system on a cluster, never a machine-local path.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A local session runs on one machine, so a folder of its own is shared by all
        # of its tasks; a cluster must name a shared folder.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spendhouse-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for written tables")
    return path.rstrip("/")


def new_version_dir(spark: SparkSession, table: str) -> str:
    """A fresh, never-used folder for a new version of ``table``."""
    return f"{shared_dir(spark)}/spendhouse/{table}/v-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Truncate a long lineage with a reliable checkpoint in the shared folder."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/spendhouse/_rdd_checkpoints")
    return df.checkpoint(eager=True)
