"""Phrases of two or three words that occur together more often than their parts suggest.

Sequences of words are counted in weighted acyclic automata: a state stands
for the words read so far, a transition for the next word, and a state's
weight is how often its sequence occurs.  Each shard of half a million words
sorts its sequences and builds an automaton, which is cut into ranges of first
words.  The automata of a range are united and their weights summed; what is
too rare to matter falls away.  The counts of a phrase's parts are then looked
up by composing the sorted parts with the united automata.

Words are 63-bit hashes of language and word, so languages never mix; two
different words of one table share a hash with negligible probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from betlake.llm.hashing import Words, byte_hashes, chunks, find_words, mix, run_hashes, text_bytes
from betlake.llm.storage import map_batches, send_package, written

# Words of a shard, and occurrences that a range of first words should hold.
SHARD_WORDS = 1 << 19
RANGE_WORDS = 1 << 19

PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
GAPS = PIECE_ENDS.copy()
GAPS[[0x20, 0x09]] = True

Sequences = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # first, second and third word (0: none), and count


@dataclass(frozen=True)
class Ranges:
    """Ranges of first words.  A first word with more occurrences than a range should hold has ranges of its own."""

    plain: int
    hot: np.ndarray  # sorted first words
    splits: np.ndarray  # number of ranges of each, and where they begin
    begins: np.ndarray

    def of(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
        out = (first >> 31) * self.plain >> 32
        if len(self.hot):
            at = np.minimum(np.searchsorted(self.hot, first), len(self.hot) - 1)
            own = self.hot[at] == first
            spread = mix(second.view(np.uint64) ^ mix(third.view(np.uint64))) % self.splits[at].astype(np.uint64)
            out[own] = (self.begins[at] + spread.astype(np.int64))[own]
        return out


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before in any column."""
    out = np.ones(len(columns[0]), dtype=bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


@dataclass
class Automaton:
    """Per depth: the word that leads into each state, the number of transitions out of it, and its weight."""

    words: list[np.ndarray]
    degrees: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def build(cls, rows: Sequences) -> Automaton:
        """From sorted sequences: each adds the states that it does not share with the one before."""
        first, second, third, count = rows
        words, degrees, weights = [], [], []
        new = [_starts(first), _starts(first, second) & (second != 0), third != 0]
        for depth, column in enumerate((first, second, third)):
            at = np.flatnonzero(new[depth])
            below = np.concatenate([[0], np.cumsum(new[depth + 1])]) if depth < 2 else np.zeros(len(first) + 1, dtype=np.int64)
            ends_here = (second[at] == 0 if depth == 0 else third[at] == 0) | (depth == 2)
            words.append(column[at])
            degrees.append(np.diff(np.append(below[at], below[-1])).astype(np.uint32))
            weights.append(np.where(ends_here, count[at], 0))
        return cls(words, degrees, weights)

    def sequences(self) -> Sequences:
        """All sequences with a weight, in order within each depth."""
        paths, rows = [self.words[0]], []
        for depth in range(3):
            weighted = self.weights[depth] > 0
            columns = [p[weighted] for p in paths] + [np.zeros(weighted.sum(), dtype=np.int64)] * (2 - depth)
            rows.append((*columns, self.weights[depth][weighted]))
            if depth < 2:
                paths = [np.repeat(p, self.degrees[depth]) for p in paths] + [self.words[depth + 1]]
        return tuple(np.concatenate(columns) for columns in zip(*rows))

    def to_bytes(self) -> bytes:
        weights = [w.astype(np.int64) for w in self.weights]
        sizes = np.array([len(w) for w in self.words], dtype=np.int64)
        small = all(w.max(initial=0) < 1 << 32 for w in weights)
        return b"".join([sizes.tobytes(), bytes([4 if small else 8]), *(w.tobytes() for w in self.words), *(d.tobytes() for d in self.degrees),
                         *(w.astype(np.uint32 if small else np.int64).tobytes() for w in weights)])

    @classmethod
    def from_bytes(cls, data: bytes) -> Automaton:
        sizes, at, parts = np.frombuffer(data, np.int64, 3), 25, []
        for kind in (np.int64, np.uint32, np.uint32 if data[24] == 4 else np.int64):
            part = []
            for n in sizes:
                part.append(np.frombuffer(data, kind, n, at))
                at += part[-1].nbytes
            parts.append(part)
        return cls(parts[0], parts[1], [w.astype(np.int64) for w in parts[2]])

    def weight_of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Weights of sorted parts of one or two words, by following their transitions; 0 where there is no such path."""
        states = np.searchsorted(self.words[0], first)
        found = states < len(self.words[0])
        found[found] = self.words[0][states[found]] == first[found]
        out = np.zeros(len(first), dtype=np.int64)
        single = found & (second == 0)
        out[single] = self.weights[0][states[single]]
        # Transitions into depth two, keyed by their parent's place and the word, are sorted like the parts.
        parents = np.repeat(np.arange(len(self.words[0])), self.degrees[0])
        keys = np.rec.fromarrays([np.concatenate([parents, states[found & (second != 0)]]),
                                  np.concatenate([self.words[1], second[found & (second != 0)]])])
        _, places = np.unique(keys, return_inverse=True)
        weights = np.zeros(len(keys), dtype=np.int64)
        weights[places[:len(parents)]] = self.weights[1]
        out[found & (second != 0)] = weights[places[len(parents):]]
        return out


def unite(automata: list[Automaton], least: int) -> Automaton:
    """One automaton with the summed weights of all, without sequences that occur less than ``least`` times."""
    first, second, third, count = (np.concatenate(c) for c in zip(*(a.sequences() for a in automata)))
    order = np.lexsort((third, second, first))
    first, second, third = first[order], second[order], third[order]
    at = np.flatnonzero(_starts(first, second, third))
    count = np.add.reduceat(count[order], at) if len(at) else count
    at, count = at[count >= least], count[count >= least]
    return Automaton.build((first[at], second[at], third[at], count))


def word_codes(texts: pa.Array, langs: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words of the texts, their codes (positive), and whether each is followed by another one in the same piece."""
    words = find_words(texts, GAPS)
    data, offsets = text_bytes(langs)
    lang = mix(run_hashes(byte_hashes(data), offsets[:-1], offsets[1:]) + np.uint64(1))  # unlike the word of the same letters
    row = words.row_of_word()
    codes = (mix(words.hashes(lower=True) ^ lang[row]) >> np.uint64(1)).view(np.int64)
    piece = np.cumsum(PIECE_ENDS[words.data])[words.starts] if len(row) else row
    joined = np.zeros(len(row), dtype=bool)
    joined[:-1] = (piece[1:] == piece[:-1]) & (row[1:] == row[:-1])
    return words, codes, joined


def shard_sequences(codes: np.ndarray, joined: np.ndarray, starts: int) -> Sequences:
    """Sorted distinct sequences of up to three joined words that begin at the first ``starts`` words, with their counts."""
    known, places = np.unique(codes, return_inverse=True)
    bits = int(len(known)).bit_length()
    known = np.concatenate([[0], known])  # place 0: no word
    places, joined = np.append(places + 1, [0, 0]), np.append(joined, [False, False])
    single, second, third = places[:starts] << 2 * bits, places[1:starts + 1] << bits, places[2:starts + 2]
    pair = joined[:starts]
    triple = pair & joined[1:starts + 1]
    keys, counts = np.unique(np.concatenate([single, (single | second)[pair], (single | second | third)[triple]]), return_counts=True)
    mask = (1 << bits) - 1
    return known[keys >> 2 * bits], known[keys >> bits & mask], known[keys & mask], counts


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``code`` and ``count`` of every distinct word of ``docs`` (lang, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                words, codes, _ = word_codes(part.column(1), part.column(0))
                known, at, counts = np.unique(codes, return_index=True, return_counts=True)
                spelled = [words.data[s:e].tobytes().lower() for s, e in zip(words.starts[at].tolist(), words.ends[at].tolist())]
                langs = part.column(0).take(pa.array(words.row_of_word()[at]))
                yield pa.RecordBatch.from_arrays([langs, pa.array(spelled, pa.binary()).cast(pa.string()), pa.array(known), pa.array(counts)],
                                                 names=["lang", "word", "code", "count"])

    counted = map_batches(docs, run, "lang string, word string, code bigint, count bigint")
    return counted.groupBy("lang", "word", "code").agg(F.sum("count").alias("count"))


def count_sequences(docs: DataFrame, ranges: Ranges, least: int) -> DataFrame:
    """One automaton per range, of the sequences that occur at least ``least`` times in ``docs`` (lang, text)."""
    def cut(codes: np.ndarray, joined: np.ndarray) -> pa.RecordBatch:
        rows = shard_sequences(codes[:SHARD_WORDS + 2], joined[:SHARD_WORDS + 2], min(len(codes), SHARD_WORDS))
        place = ranges.of(*rows[:3])
        order = np.argsort(place, kind="stable")
        edges = np.flatnonzero(np.append(_starts(place[order]), True))
        built = [Automaton.build(tuple(c[order[a:b]] for c in rows)).to_bytes() for a, b in zip(edges, edges[1:])]
        return pa.RecordBatch.from_arrays([pa.array(place[order[edges[:-1]]]), pa.array(built, pa.binary())], names=["range", "automaton"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, joined = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)
        for batch in batches:
            for part in chunks(batch):
                _, more, follow = word_codes(part.column(1), part.column(0))
                codes, joined = np.concatenate([codes, more]), np.concatenate([joined, follow])
                while len(codes) >= SHARD_WORDS:
                    yield cut(codes, joined)
                    codes, joined = codes[SHARD_WORDS:], joined[SHARD_WORDS:]
        if len(codes):
            yield cut(codes, joined)

    def sum_up(table: pa.Table) -> pa.Table:
        united = unite([Automaton.from_bytes(a.as_py()) for a in table["automaton"]], least)
        return pa.table({"range": table["range"][:1], "automaton": pa.array([united.to_bytes()], pa.binary())})

    return map_batches(docs, shards, "range bigint, automaton binary").groupBy("range").applyInArrow(sum_up, "range bigint, automaton binary")


def list_sequences(automata: DataFrame) -> DataFrame:
    """The sequences of all automata: ``w1``, ``w2``, ``w3`` (0: none) and ``count``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for automaton in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in Automaton.from_bytes(automaton.as_py()).sequences()], names=["w1", "w2", "w3", "count"])

    return map_batches(automata.select("automaton"), run, "w1 bigint, w2 bigint, w3 bigint, count bigint")


def look_up(parts: DataFrame, automata: DataFrame, ranges: Ranges) -> DataFrame:
    """``parts`` (p1, p2) composed with the automata: each distinct part with its ``count``."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p1, p2 = (np.asarray(c) for c in batch.columns)
            yield pa.RecordBatch.from_arrays([pa.array(ranges.of(p1, p2, np.zeros_like(p1))), *batch.columns], names=["range", "p1", "p2"])

    def compose(wanted: pa.Table, automaton: pa.Table) -> pa.Table:
        wanted = wanted.sort_by([("p1", "ascending"), ("p2", "ascending")])
        p1, p2 = (wanted[c].to_numpy() for c in ("p1", "p2"))
        counts = Automaton.from_bytes(automaton["automaton"][0].as_py()).weight_of(p1, p2) if len(p1) else p1
        return pa.table({"p1": p1, "p2": p2, "count": counts})

    routed = map_batches(parts.distinct(), route, "range bigint, p1 bigint, p2 bigint")
    return routed.groupBy("range").cogroup(automata.groupBy("range")).applyInArrow(compose, "p1 bigint, p2 bigint, count bigint")


def plan_ranges(words: DataFrame) -> Ranges:
    """Ranges of about ``RANGE_WORDS`` occurrences each; at most one first word per range is common enough for its own."""
    total = words.agg(F.sum("count")).first()[0] or 0
    common = np.array(sorted((r["code"], r["count"]) for r in words.where(F.col("count") > RANGE_WORDS).select("code", "count").collect()),
                      dtype=np.int64).reshape(-1, 2)
    plain, splits = total // RANGE_WORDS + 1, -(-common[:, 1] // RANGE_WORDS)
    return Ranges(plain, common[:, 0].copy(), splits, plain + np.cumsum(splits) - splits)


def score(a: str, left: str, right: str) -> Column:
    """``floor(1000000 a a / (left right))`` in exact decimals; counts have up to 15 digits."""
    a, left, right = (f"CAST({c} AS DECIMAL(15, 0))" for c in (a, left, right))
    return F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * {a} * {a}) div ({left} * {right})")


def find_phrases(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by their weakest cut's score.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty); other
    columns are ignored.  A phrase occurs at least ``least`` times within pieces
    between punctuation and line ends.  It is left out if a longer phrase that
    contains it has at least ``share`` percent of its occurrences.  Repeated rows
    count as often as they occur, and an empty table gives no phrases.
    """
    send_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = written(count_words(texts), "phrase-words")
    ranges = plan_ranges(words)
    automata = written(count_sequences(texts, ranges, least), "phrase-counts")
    phrases = written(list_sequences(automata).where("w2 != 0").withColumnRenamed("count", "a"), "phrases")

    none = F.lit(0).cast("bigint")
    cuts = phrases.select("*", F.inline(F.when(F.col("w3") == 0, F.array(_cut(1, "w1", none, "w2", none)))
                                        .otherwise(F.array(_cut(1, "w1", none, "w2", "w3"), _cut(2, "w1", "w2", "w3", none)))))
    parts = written(look_up(cuts.select("l1", "l2").union(cuts.select("r1", "r2")).toDF("p1", "p2"), automata, ranges), "phrase-parts")
    weakest = (cuts.join(parts.toDF("l1", "l2", "l"), ["l1", "l2"]).join(parts.toDF("r1", "r2", "r"), ["r1", "r2"])
               .groupBy("w1", "w2", "w3", "a").agg(F.min(F.struct(score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut")))

    longer = phrases.where("w3 != 0")
    inner = (longer.select("w1", "w2", "a").union(longer.select("w2", "w3", "a"))
             .groupBy("w1", "w2").agg(F.max("a").alias("around")).withColumn("w3", none))
    kept = weakest.join(inner, ["w1", "w2", "w3"], "left").where(F.col("around").isNull() | (100 * F.col("around") < share * F.col("a")))

    spelled = words.where(F.col("count") >= least)
    for i in (1, 2, 3):
        kept = kept.join(spelled.select(F.col("code").alias(f"w{i}"), F.col("word").alias(f"word{i}"), *(["lang"] if i == 1 else [])),
                         f"w{i}", "left" if i == 3 else "inner")
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    ranked = kept.select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _cut(k: int, l1, l2, r1, r2) -> Column:
    sides = {"l1": l1, "l2": l2, "r1": r1, "r2": r2}
    return F.struct(F.lit(k).alias("k"), *[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in sides.items()])


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return find_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
