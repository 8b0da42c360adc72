"""Streaming staging, running market volume and running account totals.

Sources are folders where files appear.  Every query keeps a checkpoint, so
a stopped query restarts where it left off: the parquet file sink commits
each batch once through its own log, and the running totals are written per
batch id, so a retried batch replaces its own output instead of adding to it.
De-duplication state lives in the state store (RocksDB) rather than on the
JVM heap, since it grows with the number of distinct keys seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from betlake.functions.scalars import STORE_TIME_FORMAT, try_parse_ntz
from betlake.operators.staging import UNCAPPED, stage_feed

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STREAM_STAGED_COLUMNS = ["stratum", "feed_line", "category", "market_id", "event", "contract_id", "odds",
                         "number_trades", "total_value"]
LEVEL_COLUMNS = ["event_id", "selection_id", "odds", "number_bets", "volume_matched"]


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def arriving_files(spark: SparkSession, folder: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def start_feed_staging(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Stage feed files as they arrive and append the staged rows to a parquet table.

    Staging is row by row (no caps apply to a stream), so the query is
    stateless; the file sink's log makes each batch land exactly once.
    """
    staged = stage_feed(arriving_files(spark, source, schema), UNCAPPED).select(*STREAM_STAGED_COLUMNS)
    writer = (staged.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _versioned_sink(sink: str):
    """foreachBatch writer that stores each batch's updated rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")
    return write


def latest_totals(spark: SparkSession, sink: str, *keys: str) -> DataFrame:
    """Current totals: per key, the row of the latest batch that updated it."""
    updates = spark.read.parquet(sink)
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in updates.columns if c not in (*keys, "batch_id")]),
                                               F.col("batch_id")).alias("_t"))
    return latest.select(*keys, "_t.*")


def start_market_volume(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Running levels, trades and volume per market over arriving feed lines.

    A price level (selection, odds, trade count, volume) counts once per
    market however often and however far apart its lines arrive.
    """
    _use_rocksdb(spark)
    lines = arriving_files(spark, source, schema)
    levels = lines.dropDuplicates(LEVEL_COLUMNS)
    totals = (levels.groupBy("event_id")
              .agg(F.count(F.lit(1)).alias("levels"), F.sum("number_bets").cast("bigint").alias("trades"),
                   F.sum(F.col("volume_matched").cast("decimal(38,12)")).alias("_volume"))
              .select(F.col("event_id").alias("market_id"), "levels", "trades",
                      F.round("_volume", 6).cast("double").alias("volume")))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_versioned_sink(sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_account_totals(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running bet count and stakes per account; a bet id delivered twice counts once."""
    _use_rocksdb(spark)
    bets = arriving_files(spark, source, schema).dropDuplicates(["id"])
    dec = "decimal(38,12)"
    totals = (bets.groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("bets"),
                   F.sum(F.when(F.col("type") == "BACK", F.col("value").cast(dec))).alias("_back"),
                   F.sum(F.when(F.col("type") == "LAY", F.col("value").cast(dec))).alias("_lay"))
              .select("user_id", "bets",
                      F.coalesce(F.round("_back", 6).cast("double"), F.lit(0.0)).alias("back_stake"),
                      F.coalesce(F.round("_lay", 6).cast("double"), F.lit(0.0)).alias("lay_stake")))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_versioned_sink(sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def judged_messages(messages: DataFrame, bets: DataFrame) -> DataFrame:
    """Placement messages with their bet's market and value, and the ``reason`` for not counting them (null: counted).

    A message counts if it arrives at most 24 hours after the placement.
    """
    known = bets.select(F.col("id").alias("bet_id"), "market_id", "value", F.lit(True).alias("known"))
    placed, arrived = F.col("placed"), F.col("arrived")
    reason = (F.when(placed.isNull(), "no valid placement time").when(arrived.isNull(), "no valid arrival time")
              .when(arrived < placed, "arrived before the placement")
              .when(arrived > placed + F.expr("INTERVAL 24 HOURS"), "arrived over 24 hours late")
              .when(F.col("known").isNull(), "unknown bet"))
    return (messages.withColumn("placed", try_parse_ntz("placed_at", STORE_TIME_FORMAT))
            .withColumn("arrived", try_parse_ntz("arrived_at", STORE_TIME_FORMAT))
            .join(known, "bet_id", "left").withColumn("reason", reason))


def start_hourly_turnover(spark: SparkSession, source: str, schema: StructType, bets: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Running bets and stake per market and hour of placement, each bet counted once.

    Messages come in order of arrival.  One that counts is at most 24 hours
    late, so its hour began less than 25 hours before any placement seen so
    far.  State older than the watermark of 26 hours is therefore dropped
    without losing a message, however the stream is cut into batches.
    """
    _use_rocksdb(spark)
    # The state store wants an instant; this one doesn't depend on the session's time zone.
    hour = F.to_timestamp(F.concat(F.substring(F.col("placed").cast("string"), 1, 13), F.lit(":00:00+00:00")))
    counted = (judged_messages(arriving_files(spark, source, schema, max_files), bets).where("reason IS NULL")
               .select("bet_id", "market_id", "value", hour.alias("hour")).withWatermark("hour", "26 hours"))
    wall_clock = F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds(hour))")
    totals = (counted.dropDuplicates(["bet_id", "hour"]).groupBy("market_id", "hour")
              .agg(F.count(F.lit(1)).alias("bets"), F.sum(F.col("value").cast("decimal(38,12)")).alias("_staked"))
              .select("market_id", wall_clock.alias("hour"), "bets",
                      F.round("_staked", 6).cast("double").alias("staked")))
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_versioned_sink(sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_set_aside(spark: SparkSession, source: str, schema: StructType, bets: DataFrame, sink: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Write the placement messages that don't count, each with its reason, once."""
    aside = judged_messages(arriving_files(spark, source, schema), bets).where("reason IS NOT NULL").select(*schema.names, "reason")
    writer = aside.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
