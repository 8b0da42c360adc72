"""Scoring texts with a bigram model kept in a log-frequency Bloom filter.

Counts are quantised to steps that are exact for small counts and grow by a
tenth for large ones.  An n-gram of step q is entered in the filter q times,
with 1 to q; probing 1, 2, ... until one is missing gives its step back.  A
filter has a bounded size, so it can be copied to every worker.  The pairs of a
large corpus fill several filters.  The texts are then read once for each, and
what its pairs add to a text's score is summed.  Words that don't fit into a
filter of their own are looked up by a join with the table of all counts.

Beside the model's score, the exact unigram score of each text is computed.
Exact counts of the most frequent words travel with the filter and serve both
scores; the few tokens that are rarer are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.llm.hashing import chunks, find_words, mix
from betlake.llm.storage import map_batches, written

FILTER_BYTES = 1 << 26
BITS_PER_ENTRY = 10
PROBES = 4
# Words whose exact counts are copied to every worker.
FREQUENT_WORDS = 500_000
# How many observations the unigram estimate weighs beside a context's own.
SMOOTHING = 3_000.0

_SLICES = 4_096
_END = np.uint64(0x5851F42D4C957F2C)
_PAIR = np.uint64(1)


def _steps() -> np.ndarray:
    """The least count of each quantisation step, from step 1."""
    steps = [1]
    while steps[-1] < 1 << 50:
        steps.append(max(steps[-1] + 1, steps[-1] * 11 // 10))
    return np.array(steps)


STEPS = _steps()
# What a step stands for: the middle of its counts; step 0 is no count.
VALUES = np.concatenate([[0.0], (STEPS + np.append(STEPS[1:], STEPS[-1] * 1.1) - 1) / 2])


def ngrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a batch's tokens and of the pairs they end, and each text's first token.

    A text's tokens are its lower-cased words and one end, which is also what
    comes before the first word.  Words have even keys, pairs odd ones.
    """
    words = find_words(batch.column(batch.schema.get_field_index("text")))
    rows = words.rows + np.arange(len(words.rows))
    tokens = np.full(rows[-1], _END & ~_PAIR, dtype=np.uint64)
    inside = np.ones(len(tokens), dtype=bool)
    inside[rows[1:] - 1] = False
    tokens[inside] = words.hashes(lower=True) & ~_PAIR
    before = np.concatenate([[_END & ~_PAIR], tokens[:-1]])
    return tokens, mix(before * np.uint64(3) + mix(tokens)) | _PAIR, rows


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``key``, ``n`` and filter slice of every token and pair in ``docs``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        def merged() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])
        for whole in batches:
            for batch in chunks(whole):
                tokens, pairs, _ = ngrams(batch)
                held += [tokens, pairs]
                size += 2 * len(tokens)
                if size > 6_000_000:
                    yield merged()
                    held, size = [], 0
        if held:
            yield merged()

    slices = F.shiftrightunsigned("key", 52).cast("int")
    return (map_batches(docs.select("text"), counted, "key bigint, n bigint")
            .repartition(slices.alias("slice")).groupBy(slices.alias("slice"), "key").agg(F.sum("n").alias("n")))


def step_hashes(keys: np.ndarray, step: np.ndarray | int) -> np.ndarray:
    return mix(keys + np.asarray(step, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def bit_of(keys: np.ndarray, hashes: np.ndarray, probe: int, slice_bits: int) -> np.ndarray:
    """The filter's bit for one probe of a key at a step; it lies in the key's slice.  ``slice_bits`` is a power of two."""
    place = (hashes >> np.uint64(16 * probe)) ^ (hashes * np.uint64(2 * probe + 3) >> np.uint64(40))
    return (keys >> np.uint64(52)) * np.uint64(slice_bits) + (place & np.uint64(slice_bits - 1))


class CountFilter:
    """Reads quantised counts back by probing one step after another."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.slice_bits = bits, len(bits) * 8 // _SLICES

    def counts(self, keys: np.ndarray) -> np.ndarray:
        steps, alive = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
        for step in range(1, len(STEPS) + 1):
            own, hashes = keys[alive], step_hashes(keys[alive], step)
            for probe in range(PROBES):  # most absent keys miss at the first probe
                at = bit_of(own, hashes, probe, self.slice_bits)
                hit = (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                alive, own, hashes = alive[hit], own[hit], hashes[hit]
            if not len(alive):
                break
            steps[alive] = step
        return VALUES[steps]


def build_filter(counts: DataFrame, entries: int) -> np.ndarray:
    """The filter over the n-grams in ``counts``; slices are filled where their counts lie.

    It is as large as its ``entries`` need, and never larger than ``FILTER_BYTES``.
    """
    needed = max(512, 1 << int(np.ceil(np.log2(max(1, entries * BITS_PER_ENTRY / _SLICES)))))
    slice_bits = min(FILTER_BYTES * 8 // _SLICES, needed)

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((_SLICES, slice_bits // 8), dtype=np.uint8)
        flat, touched = bits.reshape(-1), np.zeros(_SLICES, dtype=bool)
        for batch in batches:
            keys, n = np.asarray(batch.column(0)).view(np.uint64), np.asarray(batch.column(1))
            touched[keys >> np.uint64(52)] = True
            steps = np.searchsorted(STEPS, n, side="right")
            each = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps) + 1
            entered = np.repeat(keys, steps)
            hashes = step_hashes(entered, each)
            for probe in range(PROBES):
                at = bit_of(entered, hashes, probe, slice_bits)
                np.bitwise_or.at(flat, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        own = np.flatnonzero(touched)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array([b.tobytes() for b in bits[own]], pa.binary())], names=["slice", "bits"])

    bits = np.zeros((_SLICES, slice_bits // 8), dtype=np.uint8)
    for row in map_batches(counts.select("key", "n"), filled, "slice bigint, bits binary").collect():
        bits[row["slice"]] |= np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.reshape(-1)


@dataclass
class LanguageModel:
    tokens: int  # all training tokens
    kinds: int  # distinct ones
    least_word: int  # occurrences from which a word is in ``words`` or ``bits``
    pair_entries: int  # what filters must hold for all pairs
    pair_parts: int  # filters that takes
    frequent: int  # occurrences of the rarest words in ``words``
    words: np.ndarray  # keys of frequent words, ascending
    word_counts: np.ndarray
    bits: np.ndarray  # filter of the other words


def _is_pair() -> Column:
    return F.col("key").bitwiseAND(F.lit(1)) == 1


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which filter holds each pair, by 20 bits of its key that choose nothing else."""
    return (keys >> np.uint64(32) & np.uint64(0xFFFFF)) % np.uint64(parts)


def _least_fitting(sizes: pd.DataFrame, column: str, room: int) -> int:
    """The lowest count from which on the n-grams in ``sizes`` fit into ``room``; 1 if all do."""
    falling = sizes.sort_values("fewest", ascending=False)
    fitting = falling[column].cumsum() <= room
    if fitting.all():
        return 1
    return int(falling["fewest"][fitting].min() if fitting.any() else falling["most"].max() + 1)


def train(docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """The model of all texts in ``docs``, and the table of all words' and pairs' exact counts."""
    counts = written(count_ngrams(docs).select("key", "n"), "ngram-counts")
    # A few thousand rows at most: from a thousand on, counts are grouped by tenths.
    group = F.when(F.col("n") < 1_000, F.col("n")).otherwise(1_000 + F.floor(F.log(F.col("n") / 1_000) / float(np.log(1.1))))
    sizes = counts.groupBy(_is_pair().alias("pair"), group.alias("group")).agg(
        F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("total"), F.min("n").alias("fewest"), F.max("n").alias("most")).toPandas()
    sizes["entries"] = sizes["kinds"] * np.searchsorted(STEPS, sizes["most"], side="right")
    of_words, of_pairs = sizes[~sizes["pair"].astype(bool)], sizes[sizes["pair"].astype(bool)]
    frequent = _least_fitting(of_words, "kinds", FREQUENT_WORDS)
    table = counts.where(~_is_pair() & (F.col("n") >= frequent)).toPandas().astype("int64")
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)

    room = FILTER_BYTES * 8 // BITS_PER_ENTRY
    other_words = of_words[of_words["fewest"] < frequent]
    least_word = min(frequent, _least_fitting(other_words, "entries", room))
    entries = int(other_words["entries"][other_words["fewest"] >= least_word].sum())
    others = counts.where(~_is_pair() & (F.col("n") >= least_word) & (F.col("n") < frequent))
    pair_entries = int(of_pairs["entries"].sum())
    return LanguageModel(int(of_words["total"].sum()), int(of_words["kinds"].sum()), least_word, pair_entries, max(1, -(-pair_entries // room)),
                         frequent, keys[order], table["n"].to_numpy()[order], build_filter(others, entries)), counts


def _lists(mask: np.ndarray, rows: np.ndarray, **columns: np.ndarray) -> pa.ListArray:
    """For each text, a list of structs of its tokens in ``mask``."""
    ends = np.concatenate([[0], np.cumsum(mask)])[rows]
    values = [pa.array(c[mask].view(np.int64) if c.dtype == np.uint64 else c[mask]) for c in columns.values()]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(values, names=list(columns)))


def _score_part(docs: DataFrame, model: LanguageModel, counts: DataFrame, part: int) -> DataFrame:
    """What the pairs of one filter add to each text's score; the first part also counts the tokens."""
    pairs_here = counts.where(_is_pair() & (F.shiftrightunsigned("key", 32).bitwiseAND(F.lit(0xFFFFF)) % model.pair_parts == part))
    shared = docs.sparkSession.sparkContext.broadcast((model, build_filter(pairs_here, model.pair_entries // model.pair_parts)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lm, pair_bits = shared.value
        word_filter, pair_filter = CountFilter(lm.bits), CountFilter(pair_bits)
        room = lm.tokens + lm.kinds + 1
        # What the filter reads below this value is for the table of counts to tell.
        sure = VALUES[np.searchsorted(STEPS, lm.least_word, side="right")] if lm.least_word > 1 else 0.0
        for whole in batches:
            for batch in chunks(whole):
                tokens, pairs, rows = ngrams(batch)
                before = np.arange(len(tokens)) - 1
                before[rows[:-1]] = rows[1:] - 1  # a text's end also comes before its first word
                kinds, which = np.unique(tokens, return_inverse=True)
                at = np.minimum(np.searchsorted(lm.words, kinds), max(0, len(lm.words) - 1))
                exact = np.where(lm.words[at] == kinds, lm.word_counts[at], 0) if len(lm.words) else np.zeros(len(kinds), dtype=np.int64)
                found = exact.astype(np.float64)
                found[exact == 0] = word_filter.counts(kinds[exact == 0])
                open_kinds = (exact == 0) & (found < sure)
                alone, open_word = np.where(open_kinds, 0.0, found)[which], open_kinds[which]
                here = _part(pairs, lm.pair_parts) == part
                pair_kinds, which_pair = np.unique(pairs[here], return_inverse=True)
                together = np.zeros(len(pairs))
                together[here] = pair_filter.counts(pair_kinds)[which_pair]
                context, open_context = alone[before], open_word[before]
                later = here & (open_word | open_context)
                smooth = SMOOTHING * (alone + 1) / room
                chance = np.where(here & ~later, (np.minimum(together, context) + smooth) / (context + SMOOTHING), 1.0)
                known = exact[which]
                total = lambda x: np.add.reduceat(x, rows[:-1])
                rare = (known == 0) & (part == 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.diff(rows)), pa.array(total((known > 0).astype(np.int64))),
                     pa.array(total(np.log10(known + 1.0))), pa.array(total(np.log10(chance))),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)])[rows], pa.int32()), pa.array(tokens[rare].view(np.int64))),
                     # A pair's key stands in for words already known, as no word has it.
                     _lists(later, rows, word=np.where(open_word, tokens, pairs), before=np.where(open_context, tokens[before], pairs),
                            together=together, alone=alone, context=context)],
                    names=["doc_id", "text_key", "n_tokens", "known", "logs", "score", "rare", "open_words"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    scores = written(map_batches(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), scored,
        f"doc_id {doc_type}, text_key bigint, n_tokens bigint, known bigint, logs double, score double, rare array<bigint>, "
        "open_words array<struct<word:bigint,before:bigint,together:double,alone:double,context:double>>")
        .withColumn("row", F.monotonically_increasing_id()), "part-scores")
    shared.unpersist()
    if model.least_word == 1:
        return scores.drop("open_words")
    return (scores.drop("open_words").join(_open_scores(scores, model, counts), "row", "left")
            .withColumn("score", _added("score", "more_score")).drop("more_score"))


def _added(a: str, b: str) -> Column:
    return F.col(a) + F.coalesce(F.col(b), F.lit(0))


def _open_scores(scores: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Per ``row``, what pairs with a word too rare for the filter add to its score."""
    words = counts.where(~_is_pair() & (F.col("n") < model.least_word))
    context = _added("context", "n_before")
    smooth = SMOOTHING * (_added("alone", "n_word") + 1) / float(model.tokens + model.kinds + 1)
    return (scores.select("row", F.inline("open_words"))
            .join(words.select(F.col("key").alias("word"), F.col("n").alias("n_word")), "word", "left")
            .join(words.select(F.col("key").alias("before"), F.col("n").alias("n_before")), "before", "left")
            .groupBy("row").agg(F.sum(F.log10((F.least("together", context) + smooth) / (context + SMOOTHING))).alias("more_score")))


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``, both log10 probabilities.

    A null or empty text is its end token alone.  Repeated rows are scored once
    each, other columns are ignored, and an empty table gives no rows.  Texts of
    any length are scored whole.
    """
    first, *others = [_score_part(docs, model, counts, part) for part in range(model.pair_parts)]
    rare = (first.select("row", F.explode("rare").alias("key")).join(counts.where(~_is_pair() & (F.col("n") < model.frequent)), "key")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs")))
    scores = first.drop("rare").join(rare, "row", "left").withColumn("rest", F.lit(0.0))
    if others:
        # Repeated rows have equal scores and are in every part, so the mean counts each part once.
        rest = (reduce(DataFrame.union, [o.select("doc_id", "text_key", "score") for o in others])
                .groupBy(F.col("doc_id").alias("same_id"), F.col("text_key").alias("same_text")).agg((F.avg("score") * len(others)).alias("rest")))
        scores = scores.drop("rest").join(rest, F.col("doc_id").eqNullSafe(F.col("same_id")) & (F.col("text_key") == F.col("same_text")))
    return scores.select(
        "doc_id", "n_tokens", _added("known", "more").alias("n_known"),
        (_added("logs", "more_logs") - F.col("n_tokens") * float(np.log10(model.tokens + model.kinds + 1))).alias("base_score"),
        _added("score", "rest").alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to test the model on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model, counts = train(docs.where(~held_out(F.col("doc_id"))))
    return score(docs, model, counts).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
