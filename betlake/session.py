"""Session helpers: building a session, the shared checkpoint folder and the
folder where jobs write their tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", app: str = "betlake", shuffle_partitions: int | None = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew-join splitting on.

    ``master=None`` leaves the master to spark-submit or the cluster's defaults,
    and ``shuffle_partitions=None`` the number of shuffle partitions.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Whether all executors run on this machine."""
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder the cluster names, setting one only when unset.

    On a cluster ``spark.checkpoint.dir`` must point at shared storage.  Only a
    local-mode session without the setting gets a private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="betlake-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    A lost executor then re-reads the written files instead of recomputing the
    plan, so values that depend on a physical layout (range boundaries,
    positions inside partitions) stay fixed.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Without a persisted copy Spark computes the plan twice: once for the
    # action and once more to write the checkpoint files.
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = held.checkpoint(eager=True)
    held.unpersist()
    return written


def output_root(spark: SparkSession) -> str:
    """Folder for files a job writes (CSV exports, stream sinks).

    ``betlake.output.dir`` wins; otherwise a folder under the session's
    warehouse.  Spark keeps managed tables there, so all machines of a cluster
    share it, whether it is an object store or a mounted folder.
    """
    configured = spark.conf.get("betlake.output.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    return os.path.join(warehouse, "betlake_files")


def database(spark: SparkSession, name: str | None = None) -> str:
    """Catalog database holding the tables jobs write (created if absent)."""
    name = name or spark.conf.get("betlake.database", "exchange")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
    return name


def table_path(spark: SparkSession, table: str, db: str | None = None) -> str:
    """Folder below which each write of a job table has a folder of its own."""
    return os.path.join(output_root(spark), "tables", database(spark, db), table)


def write_table(df: DataFrame, table: str, db: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a job table by ``df`` and return the table as written.

    Every write has a new folder, and the catalog entry moves there once it is
    complete.  A failed run thus leaves the old table as it was, and results
    that still read the old files stay valid.
    """
    spark = df.sparkSession
    db_name = database(spark, db)
    path = os.path.join(table_path(spark, table, db_name), uuid.uuid4().hex)
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    full = f"`{db_name}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    spark.sql(f"CREATE TABLE {full} USING parquet LOCATION '{path}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {full}")
    return spark.read.parquet(path)
