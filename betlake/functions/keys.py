"""Seeded randomness, gap-free numbering and bounded row expansion.

Randomness is a hash of the seed, a purpose tag and the row's keys, so a draw
never depends on partitioning or on how often a task is retried.  Numbering
in a global order never moves all rows to one task: rows are range
partitioned on the order key, positions are taken inside each partition and
each partition's running start comes from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from betlake.session import reliable_checkpoint

# monotonically_increasing_id() keeps the partition index above bit 33.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def seeded_hash(seed: int, tag: str, *keys: Column) -> Column:
    """Non-negative 60-bit integer from md5 of ``seed|tag|key1|key2...``.

    The same value comes out of
    ``('0x' || substr(md5(concat_ws('|', seed, tag, keys...)), 1, 15))::BIGINT``
    in DuckDB, so random steps have exact SQL statements.
    """
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def uniform_below(seed: int, tag: str, bound: Column | int, *keys: Column) -> Column:
    """Seeded integer uniform on ``[0, bound)``."""
    bound_col = bound if isinstance(bound, Column) else F.lit(bound)
    return F.pmod(seeded_hash(seed, tag, *keys), bound_col.cast("bigint"))


def ordered_offsets(df: DataFrame, order: list[Column | str], weight: Column | str | None = None,
                    out: str = "_offset", partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``weight`` (1 when omitted) over all rows before this one.

    With the default weight, ``out + 1`` numbers rows ``1..n`` without gaps.
    Order columns should identify a row; ties get an arbitrary but fixed
    order.  The range-partitioned layout is checkpointed once, so the
    per-partition totals and the positions inside partitions come from the
    same physical data even when executors are lost.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = F.lit(1).cast("bigint") if weight is None else (F.col(weight) if isinstance(weight, str) else weight).cast("bigint")
    weighted = df.withColumn("_w", w)
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges; merged partitions are still contiguous, so the order holds.
    ranged = (weighted.repartitionByRange(partitions, *order_cols) if partitions
              else weighted.repartitionByRange(*order_cols))
    laid_out = (ranged
                .sortWithinPartitions(*order_cols)
                .withColumn("_mid", F.monotonically_increasing_id()))
    laid_out = reliable_checkpoint(laid_out)
    laid_out = (laid_out.withColumn("_part", F.shiftright("_mid", _POSITION_BITS))
                .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(_POSITION_MASK))))
    # One row per partition: a proven size bound, so broadcasting it is safe.
    per_part = laid_out.groupBy("_part").agg(F.sum("_w").alias("_part_total"))
    starts = per_part.select(
        "_part",
        F.coalesce(F.sum("_part_total").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint").alias("_part_start"))
    if weight is None:
        local = F.col("_pos")
    else:
        local = F.coalesce(F.sum("_w").over(
            Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (laid_out.join(F.broadcast(starts), "_part")
            .withColumn(out, (F.col("_part_start") + local).cast("bigint"))
            .drop("_w", "_mid", "_part", "_pos", "_part_start"))


def dense_ids(df: DataFrame, order: list[Column | str], id_col: str = "id", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without gaps."""
    return (ordered_offsets(df, order, out="_offset")
            .withColumn(id_col, (F.col("_offset") + start).cast("bigint"))
            .drop("_offset"))


def expand_counts(df: DataFrame, count_col: str, index_col: str = "i", chunk: int = 4096,
                  partitions: int | None = None) -> DataFrame:
    """Emit ``count`` rows per input row, numbered ``1..count`` in ``index_col``.

    A single row may carry a huge count, so the expansion first emits one row
    per chunk of ``chunk`` indices, spreads the chunks over the cluster and
    only then fills each chunk.  No array longer than ``chunk`` is built and
    no task receives a whole hot row.  Rows with a count of 0 emit nothing.
    """
    spark = df.sparkSession
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    n = F.col(count_col).cast("bigint")
    chunks = (df.where(n > 0)
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk).cast("bigint")))))
    # Hash-spread on the row's content and chunk number: deterministic, so a
    # retried task gets the same rows, and one hot row's chunks go to many tasks.
    chunks = chunks.repartition(n_parts, F.xxhash64(*[F.col(c) for c in df.columns], F.col("_chunk")))
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(n, (F.col("_chunk") + 1) * chunk)
    return (chunks.withColumn(index_col, F.explode(F.sequence(lo, hi)))
            .drop("_chunk"))
