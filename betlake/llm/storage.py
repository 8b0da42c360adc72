"""Running Python over batches, and intermediate tables in the folder that all executors share."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from betlake.session import ensure_checkpoint_dir

_sent: set[str] = set()
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and return the table as read back.

    Later steps read the files, so a lost executor never repeats the work and
    values that depend on the physical layout stay fixed.  The files belong to
    the session's checkpoint folder and are cleaned up with it.  What the step
    shuffled is given back as soon as the table is complete.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def send_package(spark: SparkSession) -> None:
    """Send this package, once, to executors that may not have it installed."""
    context = spark.sparkContext
    if context.applicationId not in _sent:
        root = Path(__file__).resolve().parents[1]
        archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="betlake-package-")), "betlake.zip")
        with zipfile.ZipFile(archive, "w") as z:
            for file in root.rglob("*.py"):
                z.write(file, file.relative_to(root.parent))
        context.addPyFile(archive)
        _sent.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` on executors that may not have this package installed."""
    send_package(df.sparkSession)
    return df.mapInArrow(function, schema)
