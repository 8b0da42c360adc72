"""Chance of winning of each selection, learnt from its traded prices and volume.

Features are built with DataFrame aggregations per contract and market; a
logistic regression from Spark ML is fitted on training markets only and
scores the held-out ones.  The yardstick is the bookmaker baseline:
implied probability 1/price, normalized over the market.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["baseline", "log_baseline", "volume_share", "log_price", "inverse_contracts", "line_share"]


def holdout(market: Column, modulus: int = 5) -> Column:
    """Markets whose id is a multiple of ``modulus`` are held out for testing."""
    return F.pmod(market, F.lit(modulus)) == 0


def contract_features(feed: DataFrame) -> DataFrame:
    """Per (event_id, selection_id): label, baseline probability and model features."""
    dec = "decimal(38,12)"
    vol = F.col("volume_matched")
    traded = F.coalesce(vol > 0, F.lit(False))
    per_contract = (feed.groupBy("event_id", "selection_id")
                    .agg(F.min_by(F.col("win_flag"), F.when(F.col("win_flag").isNotNull(), F.col("feed_line"))).alias("label"),
                         F.sum(F.when(traded, F.col("odds").cast(dec) * vol.cast(dec))).alias("_w"),
                         F.sum(F.when(traded, vol.cast(dec))).alias("_v"),
                         F.avg("odds").alias("_mean_odds"),
                         F.count(F.lit(1)).alias("_lines")))
    price = F.when(F.col("_v") > 0, (F.col("_w") / F.col("_v")).cast("double")).otherwise(F.col("_mean_odds"))
    market = Window.partitionBy("event_id")
    with_price = per_contract.withColumn("price", price).withColumn("_implied", 1.0 / F.col("price"))
    return (with_price
            .withColumn("baseline", F.col("_implied") / F.sum("_implied").over(market))
            .withColumn("log_baseline", F.log(F.col("baseline") + 1e-6))
            .withColumn("volume_share", F.coalesce(F.col("_v").cast("double") / F.sum(F.col("_v").cast("double")).over(market), F.lit(0.0)))
            .withColumn("log_price", F.log(F.col("price")))
            .withColumn("inverse_contracts", 1.0 / F.count(F.lit(1)).over(market))
            .withColumn("line_share", F.col("_lines") / F.sum("_lines").over(market))
            .drop("_w", "_v", "_mean_odds", "_lines", "_implied"))


def winner_probabilities(feed: DataFrame, modulus: int = 5) -> DataFrame:
    """Held-out contracts with their label, learnt probability and baseline."""
    feats = contract_features(feed).where(F.col("label").isNotNull() & F.col("price").isNotNull())
    feats = feats.na.fill(0.0, subset=FEATURES)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip").transform(feats)
    assembled = assembled.withColumn("label_d", F.col("label").cast("double"))
    train = assembled.where(~holdout(F.col("event_id"), modulus))
    test = assembled.where(holdout(F.col("event_id"), modulus))
    model = LogisticRegression(featuresCol="features", labelCol="label_d", maxIter=100, regParam=1e-4).fit(train)
    scored = model.transform(test)
    return scored.select(F.col("event_id").alias("market_id"), "selection_id", F.col("label").cast("int").alias("label"),
                         F.element_at(vector_to_array(F.col("probability")), 2).alias("probability"),
                         "baseline")
