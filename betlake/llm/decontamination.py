"""Finding benchmark items inside documents, with DataFrame functions only.

Each item is looked for in windows of its own number of words.  Only windows
that share enough five-word shingles with the item in the same places can be
similar to it, so other windows are never built.  The remaining ones get a
SimHash fingerprint; fingerprints are cut into one more block than bits may
differ, so any pair within the radius agrees in a whole block and an equality
join finds it.  The exact weighted similarity of the shingles then decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.functions.joins import broadcast_if_small
from betlake.llm.storage import written

SHINGLE = 5
SIMILARITY = 0.8
# Similar texts differ in about 10 of 64 bits at that similarity, and in more
# than 24 about once in a million pairs; unrelated ones differ in about 32.
RADIUS = 24
_BLOCKS = RADIUS + 1
_BLOCK_BITS = 64 // _BLOCKS

_SPACES = r" \t\n\x0B\f\r"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def shingles(text: Column, step: int = 1) -> Column:
    """Hashes of a lower-cased text's five-word shingles, or of every ``step``-th; none for fewer words."""
    words = F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r")), f"[{_SPACES}]+")
    hashed = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE, F.lit(step)),
                                   lambda i: F.xxhash64(*[w[i + k] for k in range(SHINGLE)]))
    return _once(words, lambda w: F.when(F.size(w) >= SHINGLE, hashed(w)).otherwise(F.array().cast("array<bigint>")))


def simhash(hashes: Column) -> Column:
    """A 64-bit fingerprint: a bit is set if it is in more than half of the hashes."""
    def bit(hashes: Column, b: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0).cast("bigint"), lambda n, h: n + F.call_function("shiftright", h, b).bitwiseAND(F.lit(1).cast("bigint")))
        return F.when(2 * ones > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), b)).otherwise(F.lit(0).cast("bigint"))
    return _once(hashes, lambda hs: F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(bit(hs, b))))


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    occurs = lambda hashes, x: F.size(F.filter(hashes, lambda y: y == x))
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(occurs(a, x), occurs(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def _blocks(fp: Column) -> Column:
    return F.explode(F.transform(F.sequence(F.lit(0), F.lit(_BLOCKS - 1)), lambda i: F.struct(
        i.alias("i"), F.call_function("shiftrightunsigned", fp, i * _BLOCK_BITS).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1)).alias("bits"))))


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items that occur in documents, one row per document row and item.

    Returns ``doc`` (a struct of all columns but ``text``), ``item_id``, the
    best matching window's first word ``start`` (0 for the first) and its
    ``n_words``, and their ``similarity``, at least 0.8.  Case and white space
    do not matter.  Items of fewer than five words match nothing, nor do null
    and empty texts.  Repeated rows of documents each give their rows; repeated
    items count once; empty tables give no rows.
    """
    items = written(items.select("item_id", shingles(F.col("text")).alias("item_hashes")).where(F.size("item_hashes") > 0)
                    .distinct().withColumn("size", F.size("item_hashes")).withColumn("item_fp", simhash(F.col("item_hashes"))), "benchmark-items")
    docs = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text",
                       F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"))

    # Of s shingles 0.89 s must be shared.  Each edit removes at least four, so
    # the shared ones fall into at most 1 + 0.11 s / 4 runs, and the longest has
    # at least this many next to each other.  Looking at every ``step``-th
    # shingle of the documents therefore misses no run.
    longest_run = lambda size: 0.88 * size / (1 + 0.0278 * size)
    least = items.agg(F.min("size")).first()[0]
    step = max(1, min(4, int(longest_run(least or 1))))
    item_places = items.select(F.posexplode("item_hashes").alias("at", "h"), "size")
    known = broadcast_if_small(item_places.select("h").distinct())
    hits = written(docs.select("k1", "k2", F.posexplode(shingles(F.col("text"), step)).alias("pos", "h"))
                   .join(known, "h", "left_semi").distinct(), "shared-shingles")
    starts = (hits.join(broadcast_if_small(item_places), "h")
              .groupBy("k1", "k2", "size", (step * F.col("pos") - F.col("at")).alias("start")).agg(F.count_distinct("pos").alias("n"))
              .where(F.col("n") >= F.floor(longest_run(F.col("size")) / step))
              .groupBy("k1", "k2").agg(F.collect_list(F.struct("size", "start")).alias("windows")))

    found = (docs.join(written(starts, "aligned-windows"), ["k1", "k2"])
             .select("doc", "windows", shingles(F.col("text")).alias("hashes")))
    lo = lambda w: F.greatest(w["start"], F.lit(0))
    sized = found.select("doc", F.explode(F.transform("windows", lambda w: F.struct(
        w["size"].alias("size"), lo(w).alias("start"), F.slice("hashes", lo(w) + 1, w["size"]).alias("hashes")))).alias("w"))
    windows = sized.select("doc", "w.*").withColumn("fp", simhash(F.col("hashes")))
    pairs = (windows.withColumn("block", _blocks(F.col("fp")))
             .join(broadcast_if_small(items.withColumn("block", _blocks(F.col("item_fp")))), ["size", "block"])
             .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS)
             .withColumn("similarity", similarity(F.col("hashes"), F.col("item_hashes")))
             .where(F.col("similarity") >= SIMILARITY))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start"), "size")).alias("best")
    return (pairs.groupBy("doc", "item_id").agg(best)
            .select("doc", "item_id", (-F.col("best.start")).cast("bigint").alias("start"),
                    (F.col("best.size") + SHINGLE - 1).cast("bigint").alias("n_words"), "best.similarity"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it lies."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_items(docs.select("doc_id", "text"), items).select("doc.doc_id", "item_id", "start", "n_words", "similarity")
