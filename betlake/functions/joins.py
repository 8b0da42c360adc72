"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

# Bytes that a dimension may take and still be copied to every task.
BROADCAST_BYTES = 100_000_000


def measured_bytes(df: DataFrame) -> int:
    """Bytes of all values of ``df``, from one aggregation that moves no rows."""
    width = F.lit(8)
    for f in df.schema.fields:
        column = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (StringType, BinaryType)):
            width = width + F.coalesce(F.octet_length(column), F.lit(0))
        elif isinstance(f.dataType, ArrayType):
            width = width + 8 * F.coalesce(F.size(column), F.lit(0))
        else:
            width = width + 8
    return df.agg(F.sum(width.cast("bigint"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast when ``df`` takes at most ``max_bytes``.

    Larger inputs are left to adaptive execution, which still converts a join
    to a broadcast when a shuffle stage turns out small at run time and splits
    skewed partitions otherwise.
    """
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def hot_keys(df: DataFrame, keys: list[str], share: float = 0.01) -> DataFrame:
    """Keys holding more than ``share`` of ``df``'s rows, with a ``_hot`` marker column.

    At most ``1 / share`` keys can qualify, so the result is small by
    construction and safe to broadcast.  Null keys never qualify.
    """
    total = df.count()
    threshold = max(1, int(total * share))
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    counted = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return counted.where(F.col("_rows") > threshold).select(*keys, F.lit(True).alias("_hot"))


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], hot: DataFrame, how: str = "inner",
                salts: int = 32) -> DataFrame:
    """Equi-join that splits hot keys of ``big`` over ``salts`` tasks.

    Rows of ``big`` with a hot key get a salt from a hash of the row; the
    matching rows of ``small`` are copied once per salt.  Other keys keep
    salt 0 and join as usual, so the result equals ``big.join(small, keys, how)``
    for inner and left joins.
    """
    marks = F.broadcast(hot)
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    big_salted = (big.join(marks, keys, "left")
                  .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)))
                  .drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))) \
        .otherwise(F.array(F.lit(0).cast("bigint")))
    small_salted = (small.join(marks, keys, "left")
                    .withColumn("_salt", F.explode(copies)).drop("_hot"))
    return big_salted.join(small_salted, keys + ["_salt"], how).drop("_salt")


def skew_aware_join(big: DataFrame, small: DataFrame, keys: list[str], key_source: DataFrame,
                    how: str = "inner", max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Join a large side to a dimension whose keys may be skewed on the large side.

    A dimension of checked small size is broadcast.  Otherwise hot keys are
    found on ``key_source`` (the table the large side's keys come from, cheap
    to scan) and salted.
    """
    if measured_bytes(small) <= max_bytes:
        return big.join(F.broadcast(small), keys, how)
    return salted_join(big, small, keys, hot_keys(key_source, keys), how)
