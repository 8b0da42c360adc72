"""Packing tokenized documents into training sequences of one length.

Documents are concatenated and cut.  The first pass tokenizes each partition,
keeps a running total inside it and writes the tokens; the partition totals
give each partition's start.  The second pass adds the two, so every document
knows its global offset, and cuts it at the multiples of the sequence length.
A document that crosses such a boundary leaves a piece on either side of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from betlake.llm.hashing import chunks
from betlake.llm.storage import map_batches, written
from betlake.llm.token_counts import byte_letters, read_tokenizer

# Words, and parts of words, whose tokens a Python worker remembers, and the longest ones it does.
REMEMBERED = 250_000
REMEMBERED_BYTES = 48

# A lower-cased word's parts, which merge independently of each other.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

# Words of Latin letters and signs, which need no other normalizing than lower
# case.  Others, and any that may hold a special token, go to the tokenizer.
PLAIN = re.compile(r"[\x21-\x7E\xA1-\u012F\u0131-\u017F]+")


def _ids(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


class WordTokens(dict):
    """Maps a word to its token ids as little-endian unsigned 32-bit integers.

    Only for tokenizers that drop white space: there, words between white
    space never share a token, so a text's ids are those of its words.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(byte_letters()))
        self.parts: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            ids = _ids([t.id for t in self.model.tokenize(part.encode().decode("latin-1").translate(self.letters))])
            if len(part) <= REMEMBERED_BYTES:
                if len(self.parts) >= REMEMBERED:
                    self.parts.clear()
                self.parts[part] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if PLAIN.fullmatch(text) and "<|" not in text:
            lower = text.lower()
            out = self.part(lower) if lower.isalpha() else b"".join(map(self.part, PARTS.findall(lower)))
        else:
            out = _ids(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(word) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = out
        return out

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


_words: dict[int, WordTokens] = {}


def _word_tokens(tokenizer_json: str) -> WordTokens:
    """The worker's table of words, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _words:
        _words.clear()
        _words[key] = WordTokens(tokenizer_json)
    return _words[key]


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """First pass: each document's ``ids`` (closed by ``end_id``) and the tokens before it in its partition."""
    end = _ids([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before, part = _word_tokens(tokenizer_json), 0, TaskContext.get().partitionId()
        for batch in (slice_ for whole in batches for slice_ in chunks(whole)):
            ids = [words.encode(t.as_py() or b"") + end for t in batch.column(1)]
            counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(counts), pa.array(starts), pa.array([part] * len(ids), pa.int32())],
                names=["doc_id", "ids", "doc_tokens", "before", "part"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", F.col("text").cast("binary")), encode,
                       f"doc_id {doc_type}, ids binary, doc_tokens bigint, before bigint, part int")


def pack(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 2048) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens without gaps.

    Per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens`` (with the end token), ``sequence_id``, ``offset``
    in that sequence and its ``ids`` as little-endian unsigned 32-bit integers.
    Only the last sequence can be shorter.  A null or empty text is its end
    token alone; repeated rows are packed once each; an empty table gives no
    pieces; columns other than ``doc_id`` and ``text`` are ignored.
    """
    tokens = written(tokenize(docs, tokenizer_json, end_id), "tokens")
    # One row per partition, so the unpartitioned window and the broadcast stay small.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    starts = totals.select("part", F.coalesce(F.sum("total").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("part_start"))
    placed = tokens.join(F.broadcast(starts), "part").withColumn("first", F.col("part_start") + F.col("before"))
    end = F.col("first") + F.col("doc_tokens")
    lo = lambda s: F.greatest(s * length, F.col("first"))
    # Each array element holds its own slice of the ids, so a document of many
    # pieces is copied once and not once for each piece.
    pieces = F.transform(
        F.sequence(F.floor(F.col("first") / length), F.floor((end - 1) / length)),
        lambda s: F.struct(
            (lo(s) - F.col("first")).alias("start"),
            (F.least((s + 1) * length, end) - lo(s)).alias("length"),
            s.alias("sequence_id"),
            (lo(s) - s * length).alias("offset"),
            F.substring(F.col("ids"), (4 * (lo(s) - F.col("first")) + 1).cast("int"),
                        (4 * (F.least((s + 1) * length, end) - lo(s))).cast("int")).alias("ids")))
    return (placed.select("doc_id", "doc_tokens", F.explode(pieces).alias("p"))
            .select("doc_id", "p.start", "p.length", "doc_tokens", "p.sequence_id", "p.offset", "p.ids"))


def assemble(pieces: DataFrame) -> DataFrame:
    """The finished sequences: ``sequence_id``, ``n_tokens`` and ``ids`` in order, ready to be written for training."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b"").cast("binary"), lambda a, p: F.concat(a, p["ids"]))
    return grouped.select("sequence_id", "n_tokens", joined.alias("ids"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of sequences of 2048 tokens, each with the CRC-32 of its ids in place of them."""
    pieces = pack(docs, read_tokenizer("word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in packed training sequences of 2048 tokens."""
    return packed_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"))
