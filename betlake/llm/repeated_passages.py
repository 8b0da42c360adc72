"""Removing passages of words that occur more than once in a collection.

Windows grow by levels.  A short window is checked first, and only where it
repeats are windows of twice the length looked at, up to the wanted length.
Below the wanted length one window is enough for each wanted one around it:
the one with the smallest hash, which equal passages have in equal places.
All positions are judged on the original texts.

Texts are identified by a 128-bit hash, so copies are examined as one text and
a document's id plays no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.llm.hashing import chunks, find_words, mix, run_hashes, sliding, text_bytes
from betlake.llm.storage import map_batches, written

# Words in the first, shortest windows.
FIRST_LENGTH = 9

_KEY = ["k1", "k2"]
_ALL = 1 << 62


def keyed(docs: DataFrame) -> DataFrame:
    """Add ``k1`` and ``k2``, which together identify a text."""
    return docs.withColumns({"k1": F.xxhash64("text"), "k2": F.xxhash64(F.lit(1), "text")})


def word_symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The units of texts or fragments, where each text begins in them, and how they are stored in fragments.

    The units here are words, stored as their hashes.
    """
    if pa.types.is_string(column.type):
        words = find_words(column)
        return (hashes := words.hashes()), words.rows, hashes
    data, offsets = text_bytes(column)
    hashes = np.frombuffer(data.tobytes(), dtype=np.uint64)
    return hashes, offsets // 8, hashes


Symbols = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _chosen(hashes: np.ndarray, room: np.ndarray, length: int, target: int) -> np.ndarray:
    """Starts of the ``length``-word windows with the smallest hash in some ``target``-word window."""
    n, width = len(hashes), target - length + 1
    if n < target:
        return np.zeros(0, dtype=np.int64)
    smallest = sliding(hashes, width, np.minimum)
    smallest[room[:len(smallest)] < target] = 0
    pad = np.zeros(width - 1, dtype=np.uint64)
    largest = sliding(np.concatenate([pad, smallest, pad]), width, np.maximum)[:n]
    return np.flatnonzero((hashes == largest) & (largest > 0))


def window_rows(fragments: DataFrame, length: int, target: int) -> DataFrame:
    """``h1``, ``h2`` and place (``k1``, ``k2``, ``pos``) of the windows to compare at one level."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole):
                units, rows, _ = word_symbols(batch.column(3))
                sizes = np.diff(rows)
                row = np.repeat(np.arange(len(sizes)), sizes)
                at = np.arange(len(units)) - rows[row]
                room = sizes[row] - at
                starts = np.flatnonzero(room >= length)
                hashes = np.full(len(units), np.iinfo(np.uint64).max)
                hashes[starts] = np.maximum(run_hashes(units, starts, starts + length), 1)
                picked = _chosen(hashes, room, length, target)
                second = run_hashes(mix(units), picked, picked + length)
                k1, k2, first = (np.asarray(batch.column(i))[row[picked]] for i in range(3))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[picked].view(np.int64)), pa.array(second.view(np.int64)),
                     pa.array(k1), pa.array(k2), pa.array(first + at[picked])], names=["h1", "h2", "k1", "k2", "pos"])

    return map_batches(fragments.select("k1", "k2", "first", "text"), found, "h1 bigint, h2 bigint, k1 bigint, k2 bigint, pos bigint")


def repeated_places(windows: DataFrame) -> DataFrame:
    """Per text (``k1``, ``k2``) the sorted starts ``at`` of its windows that also start elsewhere."""
    place = F.xxhash64("k1", "k2", "pos")
    # Two numbers per window tell whether all its rows are one place, so a
    # passage of a million documents costs no more than any other.
    repeated = written(windows.groupBy("h1", "h2").agg(F.min(place).alias("a"), F.max(place).alias("b"))
                       .where("a != b").select("h1", "h2"), "repeated-windows")
    return (windows.join(repeated, ["h1", "h2"], "left_semi")
            .groupBy(*_KEY).agg(F.array_sort(F.collect_set("pos")).alias("at")))


def spans(at: np.ndarray, before: int, after: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Union of ``[p - before, p + after)`` over sorted ``at``, within ``[0, end)``."""
    lo, hi = np.maximum(at - before, 0), np.minimum(at + after, end)
    new = np.flatnonzero(np.concatenate([[True], lo[1:] > hi[:-1]]))
    return lo[new], hi[np.append(new[1:] - 1, len(at) - 1)]


def narrowed(fragments: DataFrame, places: DataFrame, length: int, target: int, symbols: Symbols) -> DataFrame:
    """The parts of fragments that lie in a ``target``-word window around a repeated one, as units."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in chunks(whole):
                _, rows, stored = symbols(batch.column(3))
                out: list[tuple] = []
                for i, (k1, k2, first, at) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1, 2)), batch.column(4))):
                    own = stored[rows[i]:rows[i + 1]]
                    at = np.asarray(at.values) - first
                    at = at[(at >= 0) & (at <= len(own) - length)]
                    if len(at):
                        out += [(k1, k2, first + int(a), own[a:b].tobytes())
                                for a, b in zip(*spans(at, target - length, target, len(own))) if b - a >= target]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in out], t) for c, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["k1", "k2", "first", "text"])

    placed = fragments.join(places, _KEY).select("k1", "k2", "first", "text", "at")
    return map_batches(placed, cut, "k1 bigint, k2 bigint, first bigint, text binary")


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Per text the starts ``at`` of its windows of ``length`` words that also start elsewhere."""
    fragments, level = texts.select("k1", "k2", F.lit(0).cast("bigint").alias("first"), "text"), min(FIRST_LENGTH, length)
    while True:
        places = written(repeated_places(written(window_rows(fragments, level, length), "windows")), "repeated-places")
        if level == length:
            return places
        fragments = written(narrowed(fragments, places, level, length, word_symbols), "fragments")
        level = min(2 * level, length)


def remove_repeats(docs: DataFrame, length: int, respace: bool = True) -> DataFrame:
    """Drop every word covered by a ``length``-word passage that also starts anywhere else.

    Returns ``doc`` (a struct of all columns but ``text``), ``text`` (the kept
    words joined by one space; without ``respace``, a text that loses nothing
    stays as it is), ``n_words`` and ``n_removed``.  No copy of a
    repeated passage is kept, the same document's included.  A null or empty
    text has no words and becomes empty; texts shorter than ``length`` words stay
    whole; a repeated row counts as another place; an empty table gives no rows.
    """
    docs = keyed(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text"))
    copies = docs.groupBy(*_KEY).count().where("count > 1").select(*_KEY, F.lit(True).alias("copied"))
    places = written(repeated_windows(docs, length).join(copies, _KEY, "full_outer"), "removed-places")
    result = docs.select("doc", "text").schema.add("n_words", "long").add("n_removed", "long")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, totals, gone = [], [], []
            for text, at, copied in zip(*(batch.column(c) for c in (1, 2, 3))):
                words = (text.as_py() or b"").split()
                at = np.asarray(at.values) if at.is_valid else np.zeros(0, dtype=np.int64)
                total = len(words)
                if copied.as_py() and total >= length:
                    words = []
                elif len(at):
                    lo, hi = spans(at, 0, length, total)
                    words = [w for a, b in zip([0, *hi], [*lo, total]) for w in words[a:b]]
                texts.append((b" ".join(words) if respace or len(words) < total else text.as_py() or b"").decode())
                totals.append(total)
                gone.append(total - len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())],
                names=["doc", "text", "n_words", "n_removed"])

    placed = docs.join(places, _KEY, "left").select("doc", F.col("text").cast("binary"), "at", "copied")
    return map_batches(placed, kept, result)


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the words of any 35-word passage that occurs more than once, as digests."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, 35).select("doc.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
