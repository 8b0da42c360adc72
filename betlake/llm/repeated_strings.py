"""Removing byte strings that already occurred in an earlier document.

First texts are cut into stretches of neighbouring strings that share their
anchor, the smallest hash of a short string inside them.  Equal strings have equal
anchors wherever they stand, so one row per stretch tells which parts of a text
occur nowhere else.  A stretch that an earlier document holds as a whole is
settled too.  What is left are the ends of repeated passages.  Their suffixes are
sorted per anchor, and neighbours that are equal over the length of a match
belong together.

An anchor with too many of them for one task goes through a distributed
difference-cover suffix comparison instead.  Positions not divisible by three are
sampled, of those again the ones whose next ternary digit is not zero, and so on.
Any two positions reach sampled ones by the same small step, so equal strings hold
equal sampled strings.

The sparsest sample comes first.  A string's name combines the names of three
shorter ones.  Names are hashes: they bring equal prefixes together, which is all
that is asked here, without ranking them in alphabetical order.  Suffixes that
share their name with no other document are settled.  Around the others, the
remaining suffixes are merged in level by level, until every position there is
compared over the full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betlake.llm.hashing import byte_hashes, chunks, mix, run_hashes, sliding, text_bytes
from betlake.llm.repeated_passages import narrowed, spans
from betlake.llm.storage import map_batches, written

# Stretches of one anchor whose suffixes one task sorts.
SORTED_STRETCHES = 100_000

_KEY = ["k1", "k2"]


def byte_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes as units, stored as they are."""
    data, offsets = text_bytes(column)
    return data, offsets, data


def sample(level: int) -> np.ndarray:
    """For each remainder by ``3**level``, whether such positions are sampled: its ``level`` ternary digits are not zero."""
    cover = np.ones(1, dtype=bool)
    for _ in range(level):
        cover = np.concatenate([np.zeros_like(cover), cover, cover])
    return cover


def names(symbols: np.ndarray, length: int) -> np.ndarray:
    """Name of the ``length`` symbols from each position on, from triples of shorter names."""
    have = 1
    while have < length:
        last = min(2 * have, length - have)
        middle, n = (last + 1) // 2, max(0, len(symbols) - last)
        symbols = mix(mix(symbols[:n] * np.uint64(3) + symbols[middle:middle + n]) * np.uint64(3) + symbols[last:last + n])
        have += last
    return symbols


def suffixes(fragments: DataFrame, level: int, length: int) -> DataFrame:
    """Names and places (``k1``, ``k2``, ``pos``) of the sampled suffixes that have ``length`` bytes or more.

    The last level, which decides, has a second name beside the first.
    """
    cover = sample(level)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole):
                data, offsets = text_bytes(batch.column(3))
                k1, k2, first = (np.asarray(batch.column(i)) for i in range(3))
                starts = np.maximum(np.diff(offsets) - length + 1, 0)
                row = np.repeat(np.arange(len(starts)), starts)
                at = np.arange(len(row)) - (np.cumsum(starts) - starts)[row]
                taken = cover[(first[row] + at) % len(cover)]
                row, at = row[taken], at[taken]
                place, symbols = offsets[row] + at, byte_hashes(data)
                columns = [names(symbols, length)[place].view(np.int64), k1[row], k2[row], first[row] + at]
                if not level:
                    columns.append(names(mix(symbols), length)[place].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["name", "k1", "k2", "pos", "name2"][:len(columns)])

    schema = "name bigint, k1 bigint, k2 bigint, pos bigint" + ("" if level else ", name2 bigint")
    return map_batches(fragments.select("k1", "k2", "first", "text"), found, schema)


def shared_places(rows: DataFrame, later: bool) -> DataFrame:
    """Per text the sorted starts ``at`` of its suffixes whose name another document has too (``later``: an earlier one)."""
    name = [c for c in rows.columns if c.startswith("name")]
    owners = written(rows.groupBy(*name).agg(F.min("k1").alias("least"), F.max("k1").alias("most"))
                     .where("least < most").select(*name, "least"), "shared-names")
    shared = rows.join(owners, name)
    return (shared.where("k1 > least") if later else shared).groupBy(*_KEY).agg(F.array_sort(F.collect_set("pos")).alias("at"))


def stretch_starts(sizes: np.ndarray, data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of consecutive ``length``-byte strings with one anchor: text, first start, number of strings and anchor.

    ``sizes`` are the byte lengths of the texts in ``data``.
    """
    short = max(1, 2 * length // 5)
    width = length - short + 1
    at = np.arange(max(0, len(data) - short + 1))
    anchors = run_hashes(byte_hashes(data), at, at + short)
    anchors = sliding(anchors, width, np.minimum) if len(anchors) >= width else anchors[:0]
    strings = np.maximum(sizes - length + 1, 0)
    row = np.repeat(np.arange(len(sizes)), strings)
    at = np.arange(len(row)) - (np.cumsum(strings) - strings)[row]
    anchors = anchors[(np.cumsum(sizes) - sizes)[row] + at]
    new = at == 0
    new[1:] |= anchors[1:] != anchors[:-1]
    # Only a text that repeats itself within a few bytes has longer stretches; they are cut.
    order = np.arange(len(row))
    first = np.flatnonzero((order - np.maximum.accumulate(np.where(new, order, 0))) % width == 0)
    return row[first], at[first], np.diff(np.append(first, len(row))), anchors[first]


def stretches(texts: DataFrame, length: int) -> DataFrame:
    """``anchor``, hash of all bytes and place (``k1``, ``k2``, ``place``) of each stretch; ``place`` holds its start and number of strings."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole):
                data, offsets = text_bytes(batch.column(2))
                row, first, strings, anchors = stretch_starts(np.diff(offsets), data, length)
                start = offsets[row] + first
                hashes = run_hashes(mix(byte_hashes(data)), start, start + strings - 1 + length)
                k1, k2 = (np.asarray(batch.column(i))[row] for i in range(2))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (anchors.view(np.int64), hashes.view(np.int64), k1, k2, first * length + strings - 1)],
                    names=["anchor", "hash", "k1", "k2", "place"])

    return map_batches(texts.select(*_KEY, "text"), found, "anchor bigint, hash bigint, k1 bigint, k2 bigint, place bigint")


def stretch_texts(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes ``text`` of the stretches in ``places`` and their start ``first``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole):
                data, offsets = text_bytes(batch.column(2))
                found = batch.column(3).flatten()
                place, row = np.asarray(found.field(0)), np.asarray(batch.column(3).value_parent_indices())
                first = place // length
                lo = offsets[row] + first
                hi, stored = lo + place % length + length, data.tobytes()
                k1, k2 = (np.asarray(batch.column(i))[row] for i in range(2))
                yield pa.RecordBatch.from_arrays(
                    [found.field(1), pa.array(k1), pa.array(k2), pa.array(first),
                     pa.array([stored[a:b] for a, b in zip(lo.tolist(), hi.tolist())], pa.binary())], names=["anchor", "k1", "k2", "first", "text"])

    listed = places.groupBy(*_KEY).agg(F.collect_set(F.struct("place", "anchor")).alias("at"))
    placed = texts.join(listed, _KEY).select(*_KEY, "text", "at")
    return map_batches(placed, cut, "anchor bigint, k1 bigint, k2 bigint, first bigint, text binary")


def earlier_places(texts: DataFrame, copies: DataFrame, length: int) -> DataFrame:
    """Per text sorted starts ``at`` of ``length``-byte strings that also start in a text with a smaller ``k1``.

    Together they cover every byte that such a string covers.  ``copies`` are
    texts that need no looking at.
    """
    same_anchor, same_bytes = Window.partitionBy("anchor"), Window.partitionBy("anchor", "hash")
    # Strings can only be shared between different stretches if these have one anchor.
    mixed = (F.min("hash").over(same_anchor) < F.max("hash").over(same_anchor)) & (F.min("k1").over(same_anchor) < F.max("k1").over(same_anchor))
    rows = (stretches(texts, length).repartition("anchor")
            .withColumns({"settled": F.col("k1") > F.min("k1").over(same_bytes), "mixed": mixed}).where("settled or mixed"))
    shared = written(rows.select("anchor", *_KEY, "place", "settled"), "shared-stretches")
    # The strings of a stretch start within one length, so its first and last cover it.
    first = F.floor(F.col("place") / length)
    found = (shared.where("settled").join(copies, _KEY, "left_anti")
             .select(*_KEY, F.explode(F.array(first, first + F.col("place") % length)).alias("pos")))
    ends = written(stretch_texts(texts, shared.where("not settled"), length), "stretch-ends")
    frequent = written(ends.groupBy("anchor").count().where(F.col("count") > SORTED_STRETCHES).select("anchor"), "frequent-anchors")
    if frequent.isEmpty():
        found = found.unionByName(sorted_places(ends, length))
    else:
        parts = written(ends.join(frequent, "anchor", "left_semi").withColumn("part", F.xxhash64("k2", "first")), "frequent-stretches")
        compared = compared_places(parts.select("k1", F.col("part").alias("k2"), "text"), length).withColumnRenamed("k2", "part")
        found = (found.unionByName(sorted_places(ends.join(frequent, "anchor", "left_anti"), length))
                 .unionByName(parts.join(compared, ["k1", "part"])
                              .select(*_KEY, F.explode(F.transform("at", lambda p: p + F.col("first"))).alias("pos"))))
    return found.groupBy(*_KEY).agg(F.array_sort(F.collect_set("pos")).alias("at"))


def sorted_places(ends: DataFrame, length: int) -> DataFrame:
    """Places (``k1``, ``k2``, ``pos``) of the suffixes that share ``length`` bytes with one of a smaller ``k1``, by sorting them per anchor."""
    # The stretches are shuffled, not their many suffixes.
    starts = ends.repartition("anchor").withColumn("at", F.explode(F.sequence(F.lit(0), F.octet_length("text") - length)))
    suffix = F.substring("text", F.col("at") + 1, F.lit(length))
    least = F.min("k1").over(Window.partitionBy("anchor", "suffix"))
    return (starts.select("anchor", *_KEY, (F.col("first") + F.col("at")).alias("pos"), suffix.alias("suffix"))
            .withColumn("least", least).where("k1 > least").select(*_KEY, "pos"))


def compared_places(texts: DataFrame, length: int) -> DataFrame:
    """Per text the starts ``at`` of its ``length``-byte strings that also start in a text with a smaller ``k1``."""
    depth = 0
    while 2 * 3 ** (depth + 1) <= length + 3 ** depth:  # so that sampled strings keep about half of the length
        depth += 1
    fragments = texts.select(*_KEY, F.lit(0).cast("bigint").alias("first"), "text")
    for level in range(depth, -1, -1):
        size = length - 3 ** level + 1
        places = written(shared_places(suffixes(fragments, level, size), later=not level), "shared-places")
        if level:
            fragments = written(narrowed(fragments, places, size, length, byte_symbols), "fragments")
    return places


def remove_earlier_strings(docs: DataFrame, length: int) -> DataFrame:
    """Drop every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Returns ``doc_id``, the remaining bytes ``kept`` (cuts may fall inside a
    character), ``n_bytes``, ``n_removed`` and ``n_spans``, the removed runs.
    Null counts as empty.  Rows with one doc_id count as one document and never
    remove anything from each other; a null doc_id comes after all others.  Other
    columns are ignored; an empty table gives no rows.
    """
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("k1"), F.xxhash64("text").alias("k2"))
    # A copy of an earlier document goes as a whole, so only the first is compared with other texts.
    ids = keyed.select(*_KEY, F.xxhash64(F.lit(1), "text").alias("k3"))
    originals = written(ids.groupBy("k2", "k3").agg(F.min("k1").alias("least"), F.max("k1").alias("most"))
                        .where("least < most").drop("most"), "copied-texts")
    copies = written(ids.join(originals, ["k2", "k3"]).where("k1 > least").select(*_KEY).distinct(), "copies")
    places = written(earlier_places(keyed, copies, length).join(copies.withColumn("copied", F.lit(True)), _KEY, "full_outer"), "earlier-places")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, at, copied in zip(*(batch.column(i) for i in (1, 2, 3))):
                text, lo, hi = text.as_py() or b"", (), ()
                if copied.as_py() and len(text) >= length:
                    lo, hi = (0,), (len(text),)
                elif at.is_valid and len(at):
                    lo, hi = spans(np.asarray(at.values), 0, length, len(text))
                left = b"".join(text[a:b] for a, b in zip([0, *hi], [*lo, len(text)]))
                rows.append((left, len(text), len(text) - len(left), len(lo)))
            columns = list(zip(*rows)) or [(), (), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    placed = keyed.join(places, _KEY, "left").select("doc_id", F.col("text").cast("binary"), "at", "copied")
    return map_batches(placed, kept, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def earlier_string_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the 50-byte strings that an earlier document holds, as digests."""
    cleaned = remove_earlier_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"), 50)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
