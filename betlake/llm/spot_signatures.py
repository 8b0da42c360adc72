"""Document fingerprints from the words that follow common ones.

Common words (articles, prepositions, conjunctions) are spread over running
text but rare in menus, tables and lists.  Each occurrence anchors a signature:
the common word and the chain of the next two content words.  A fingerprint is
the set of a text's signatures, and the Jaccard similarity of two sets tells how
much the texts share.  Sets whose lengths differ too much cannot be similar,
which decides most comparisons before any element is looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from betlake.llm.hashing import find_words, mix
from betlake.llm.storage import map_batches

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from has have in is it not of on or that the this to was were will with "
    "als auch auf aus bei das dem den der des die ein eine einer für im ist mit nicht und von werden wie zu zum zur "
    "au aux avec ce dans des du elle en est et il la le les mais ne ou par pas plus pour que qui se sur un une "
    "al como con de del el es los las lo más no para pero por su una y"
).split()
CHAIN = 2

# Anything in ASCII but letters and digits separates words here.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_COMMON = np.unique(find_words(pa.array([" ".join(COMMON_WORDS)]), _GAPS).hashes(lower=True))


def signatures(texts: list[str]) -> list[np.ndarray]:
    """Each text's signature set, as ascending 32-bit numbers.

    A text without a common word that two content words follow is described by
    all its runs of three words, or by its one or two words.
    """
    words = find_words(pa.array(texts, pa.string()), _GAPS)
    hashes = words.hashes(lower=True)
    common = np.isin(hashes, _COMMON)
    content = np.append(np.flatnonzero(~common), np.full(CHAIN, len(hashes)))
    row = np.append(words.row_of_word(), -1)
    anchors = np.flatnonzero(common)
    first = np.searchsorted(content, anchors)
    last = np.minimum(first + CHAIN - 1, len(content) - 1)
    whole = row[content[last]] == row[anchors]
    anchors, first = anchors[whole], first[whole]
    values = hashes[anchors]
    for i in range(CHAIN):
        values = mix(values * np.uint64(3) + hashes[content[first + i]])
    bounds = np.searchsorted(anchors, words.rows)
    out = []
    for i in range(len(texts)):
        own = values[bounds[i]:bounds[i + 1]]
        if not len(own):
            own = hashes[words.rows[i]:words.rows[i + 1]]
            if len(own) > 2:
                own = mix(mix(own[:-2] * np.uint64(3) + own[1:-1]) * np.uint64(3) + own[2:])
        out.append(np.unique((own >> np.uint64(32)).astype(np.uint32)))
    return out


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets, or 0 where their lengths alone keep it below ``least``.

    Two empty sets are alike.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if not small or small < least * large:
        return 0.0
    shared = np.count_nonzero(np.isin(a, b, assume_unique=True))
    return shared / (small + large - shared)


def fingerprint(signature_set: np.ndarray) -> str:
    """A signature set as text: eight hexadecimal digits for each."""
    return signature_set.astype(">u4").tobytes().hex()


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) laid out so that each row's successor by ``doc_id`` follows it.

    Ranges of ids go to tasks of their own (``slot``), sorted.  The first row of
    a range is also sent to the range before it, marked by ``copy``; the very
    first row thus follows the last.
    """
    spark = docs.sparkSession
    slots = 4 * max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / slots for i in range(1, slots)] or [0.5], 100 * slots)).first()[0] or []
    cuts = np.unique(np.array(cuts, dtype=np.int64))

    @F.pandas_udf(LongType())
    def slot(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.fillna(np.iinfo(np.int64).min).to_numpy(dtype=np.int64), side="right"))

    placed = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("order"), "doc_id", "text").withColumn("slot", slot("doc_id"))
    # One row for each range.
    firsts = placed.groupBy("slot").agg(F.min("order").alias("order")).orderBy("slot").collect()
    heads = spark.createDataFrame(
        [(r["order"], firsts[i - 1]["slot"]) for i, r in enumerate(firsts)], "order bigint, before bigint")
    places = F.array(F.struct(F.col("slot"), F.lit(False).alias("copy")), F.struct(F.col("before").alias("slot"), F.lit(True).alias("copy")))
    return (placed.join(F.broadcast(heads), "order", "left")
            .withColumn("place", F.explode(F.when(F.col("before").isNull(), F.slice(places, 1, 1)).otherwise(places)))
            .select("place.slot", "place.copy", "doc_id", "text")
            .repartition("slot").sortWithinPartitions("slot", "copy", "doc_id", "text"))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and how they change when the second half of a text is replaced.

    The last half of the characters gives way to as many from the start of the
    next document by ``doc_id`` (after the last one: the first).  Per row:
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` and the likeness of the text's fingerprint to the
    edited text's and to the next document's.  Null counts as empty; rows with
    one doc_id follow each other by text; a single row is its own successor;
    an empty table gives no rows; other columns are ignored.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            slots, copies, ids, texts = (batch.column(i).to_pylist() for i in range(4))
            rows += [(s, c, i, t or "") for s, c, i, t in zip(slots, copies, ids, texts)]
            while len(rows) > 1:
                part, rows = rows[:257], rows[min(256, len(rows) - 1):]
                yield _compared(part)

    schema = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return map_batches(with_next(docs), compared, schema)


def _compared(rows: list[tuple]) -> pa.RecordBatch:
    """Results of all rows but the last, which is there as a successor."""
    texts = [r[3] for r in rows]
    pairs = [i for i in range(len(rows) - 1) if not rows[i][1] and rows[i][0] == rows[i + 1][0]]
    edited = [texts[i][:len(texts[i]) - len(texts[i]) // 2] + texts[i + 1][:len(texts[i]) // 2] for i in pairs]
    own, new = signatures(texts), signatures(edited)
    return pa.RecordBatch.from_arrays([
        pa.array([rows[i][2] for i in pairs], pa.int64()),
        pa.array([len(texts[i]) for i in pairs], pa.int64()),
        pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
        pa.array([fingerprint(own[i]) for i in pairs], pa.string()),
        pa.array([fingerprint(n) for n in new], pa.string()),
        pa.array([likeness(own[i], n) for i, n in zip(pairs, new)], pa.float64()),
        pa.array([likeness(own[i], own[i + 1]) for i in pairs], pa.float64()),
    ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Signature fingerprints of every document and of its half-replaced text."""
    return compare_edited(spark.read.parquet(f"{sf_dir}/documents.parquet"))
