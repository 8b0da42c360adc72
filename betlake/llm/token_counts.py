"""Token counts of whole texts under a byte-level BPE vocabulary.

A text falls into pre-tokens (words with their leading space, numbers, signs,
white space) that merge independently.  Most pre-tokens are vocabulary strings
that encode alone as one token.  Which strings do is proved once, before the
job starts, by encoding each; matching pre-tokens then count as one without
any merging, and only the others go through the tokenizer.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from betlake.llm.storage import map_batches

# The split pattern of byte-level BPE vocabularies of this kind.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Characters of one class in every Unicode version in use.  A text with others
# is left to the tokenizer, whose tables may be older than the pattern's.
SETTLED = r"[\0-\u052F\u1E00-\u206F\u20A0-\u20BF\u3000-\u30FF\u4E00-\u9FEF\uAC00-\uD7A3\uFF01-\uFFEE\U0001F300-\U0001F64F]*"

# Merged pre-tokens that a Python worker remembers.
REMEMBERED = 500_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next from 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    return [chr(b if b in printable else 256 + hidden.index(b)) for b in range(256)]


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Vocabulary strings that the tokenizer encodes as exactly their own token."""
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    pattern = regex.compile(PRE_TOKENS)
    return [s for i, s, e in zip(ids, strings, encoded) if e.ids == [i] and pattern.fullmatch(s)]


class TokenCounter(dict):
    """Maps a pre-token to its number of tokens, merging those not met before."""

    def __init__(self, tokenizer_json: str, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole = len(self)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = sorted((t["content"] for t in json.loads(tokenizer_json)["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pattern = regex.compile(PRE_TOKENS)
        self.settled = re.compile(SETTLED)
        self.letters = dict(enumerate(byte_letters()))
        self.model = self.tokenizer.model

    def __missing__(self, piece: str) -> int:
        n = len(self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters)))
        if len(self) < self.whole + REMEMBERED:
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        """Tokens of a text; a special token's string inside it counts as that token."""
        if not self.settled.fullmatch(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if self.special is None:
            return sum(map(self.__getitem__, self.pattern.findall(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pattern.findall(p))) for p in parts)


_counters: dict[int, TokenCounter] = {}


def _counter(tokenizer_json: str, whole: list[str]) -> TokenCounter:
    """The worker's counter, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(tokenizer_json, whole)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_tokens`` and whether they exceed ``limit``.

    A null or empty text has no bytes and no tokens.  Rows that repeat give
    repeated results, other columns are ignored, and an empty table gives none.
    """
    whole = whole_tokens(Tokenizer.from_str(tokenizer_json))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_json, whole)
        for batch in batches:
            counts = [counter.count(t.as_py()) if t.is_valid else 0 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    counted = map_batches(sized, count, f"doc_id {doc_type}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer file's contents, from ``folder`` or the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary, marking those over 512."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_tokenizer("byte_bpe_50k.json"), 512)
