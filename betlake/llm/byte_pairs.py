"""Encoding texts into tokens of a byte-level BPE vocabulary, and decoding them again.

The merges are compiled into a finite-state transducer that reads a piece of
text byte by byte.  Its nondeterministic form guesses where tokens end; a
guess lives on while its tokens, two by two, are what the merges make of
their joined bytes.  The transducer is made deterministic while it runs: a
state is the set of living guesses, and each transition is worked out when a
text first takes it.  A token is emitted as soon as all guesses agree on it,
which a few more bytes decide.

Decoding goes the other way in blocks of tokens.  A state machine over UTF-8
tells which bytes at a block's end begin a character that the next block
completes, so text can be passed on while tokens still arrive.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betlake.llm.hashing import chunks
from betlake.llm.storage import map_batches
from betlake.llm.token_counts import PRE_TOKENS, SETTLED

# Transitions kept before the transducer starts afresh, and pieces whose tokens a worker remembers.
TRANSITIONS = 500_000
REMEMBERED = 200_000
REMEMBERED_BYTES = 64

# Tokens decoded at once.
BLOCK = 1 << 16

Guess = tuple[bytes, bytes, bytes]  # ids of tokens not yet emitted, the last token, what has been read since


def merge(data: bytes, ranks: dict[bytes, int], below: int | None = None) -> list[bytes]:
    """What the merges, or those of a rank ``below`` one, make of ``data``.

    The pair of lowest rank is joined first, the leftmost among equals.
    """
    below = len(ranks) if below is None else below
    parts = [data[i:i + 1] for i in range(len(data))]
    while len(parts) > 1:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
        if rank >= below:
            break
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


class Transducer(dict):
    """Maps ``state << 8 | byte`` to the next state and the ids emitted on the way, each as a little-endian 32-bit integer."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.prefixes = {t[:n] for t in ranks for n in range(1, len(t))}
        self.first_parts = lru_cache(None)(lambda token: self.edges(token, 0))
        self.last_parts = lru_cache(None)(lambda token: self.edges(token, -1))
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.states: list[tuple[Guess, ...]] = [((b"", b"", b""),)]
        self.numbers = {self.states[0]: 0}
        self.endings = {0: b""}

    def edges(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """How the first (``side`` 0) or last (-1) part of a token grew: each part, latest first, and the rank that swallowed it."""
        parts = [(token, len(self.ranks))]
        while len(token) > 1:
            end = self.ranks[token]
            token = merge(token, self.ranks, end)[side]
            parts.append((token, end))
        return parts

    def follows(self, last: bytes, token: bytes) -> bool:
        """Whether the merges leave ``token`` whole, right after the token ``last`` if there is one.

        Goes back through the merges of both tokens, latest first.  Wherever
        two of their parts touched, joining them must not have been due before
        the merge that swallowed one of them; of equal ranks the left one is due.
        """
        if not last:
            return merge(token, self.ranks) == [token]
        left, right = self.last_parts(last), self.first_parts(token)
        i = j = 0
        while True:
            (a, a_end), (b, b_end) = left[i], right[j]
            rank = self.ranks.get(a + b, len(self.ranks))
            if rank < a_end and rank <= b_end and rank < len(self.ranks):
                return False
            if len(a) == len(b) == 1:
                return True
            if len(b) == 1 or len(a) > 1 and self.ranks[a] > self.ranks[b]:
                i += 1
            else:
                j += 1

    def __missing__(self, step: int) -> tuple[int, bytes]:
        guesses: list[Guess] = []
        ended = False  # the tokens of what has been read are unique, so only one guess can end here
        for pending, last, read in self.states[step >> 8]:
            read += bytes([step & 255])
            if read in self.prefixes or not last and read in self.ids:
                guesses.append((pending, last, read))
            if not ended and read in self.ids and self.follows(last, read):
                ended = True
                guesses.append((pending + self.ids[read], read, b""))
        agreed = os.path.commonprefix([pending for pending, _, _ in guesses])
        agreed = agreed[:len(agreed) // 4 * 4]
        state = tuple((pending[len(agreed):], last, read) for pending, last, read in guesses)
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
            # A piece that is in the vocabulary is that token, whatever the merges make of it.
            _, last, read = state[0]
            whole = self.ids.get(read) if not last else None
            self.endings[number] = whole or next((pending for pending, _, read in state if not read), b"")
        self[step] = number, agreed
        return self[step]

    def encode(self, piece: bytes) -> bytes:
        """The ids of one piece's tokens."""
        if len(self) > TRANSITIONS:
            self.restart()
        state, out = 0, b""
        for byte in piece:
            state, ids = self[state << 8 | byte]
            if ids:
                out += ids
        return out + self.endings[state]


class Classes(dict):
    """For ``str.translate``: a settled character of the same class for each that Unicode versions class differently.

    The class is the one that the tokenizer library itself gives the character.
    """

    def __init__(self):
        super().__init__()
        single = {bytes([b]): b for b in range(256)}
        self.probes = [(tiktoken.Encoding("class", pat_str=p, mergeable_ranks=single, special_tokens={}), like)
                       for p, like in ((r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " "))]
        self.settled = re.compile(SETTLED)

    def __missing__(self, code: int) -> str:
        c = chr(code)
        if not self.settled.fullmatch(c):
            c = next((like for probe, like in self.probes if probe.encode_ordinary(c)), "!")
        self[code] = c
        return c


class Encoder(dict):
    """Maps a piece of text to its tokens as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.pattern = regex.compile(PRE_TOKENS)
        self.settled = re.compile(SETTLED)
        self.classes = Classes()

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        ids = self.transducer.encode(data)
        if len(data) <= REMEMBERED_BYTES:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def pieces(self, text: str) -> Iterable[str]:
        if self.settled.fullmatch(text):
            return self.pattern.findall(text)
        return (text[m.start():m.end()] for m in self.pattern.finditer(text.translate(self.classes)))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.pieces(text)))


# State between two bytes of UTF-8: bytes read of an unfinished character, bytes it still needs, and the
# range of the next one.  The first bytes below narrow that range, so that each character has one encoding.
BETWEEN = (0, 0, 0, 0)
FIRST_BYTES = ({b: (1, 1, 0x80, 0xBF) for b in range(0xC2, 0xE0)} | {b: (1, 2, 0x80, 0xBF) for b in range(0xE0, 0xF0)}
               | {b: (1, 3, 0x80, 0xBF) for b in range(0xF0, 0xF5)}
               | {0xE0: (1, 2, 0xA0, 0xBF), 0xED: (1, 2, 0x80, 0x9F), 0xF0: (1, 3, 0x90, 0xBF), 0xF4: (1, 3, 0x80, 0x8F)})


def next_state(state: tuple[int, int, int, int], byte: int) -> tuple[int, int, int, int]:
    read, needed, low, high = state
    if needed and low <= byte <= high:
        return (read + 1, needed - 1, 0x80, 0xBF) if needed > 1 else BETWEEN
    return FIRST_BYTES.get(byte, BETWEEN)


def decode_stream(blocks: Iterable[bytes]) -> Iterator[str]:
    """Text of consecutive blocks of bytes; a character cut by a block's end comes with the next block.

    Bytes that are no UTF-8 become U+FFFD, as when all blocks are decoded at once.
    """
    held = b""
    for block in blocks:
        data = held + block
        state = BETWEEN
        for byte in data[-3:]:  # an unfinished character has at most three bytes, the first of which resets the state
            state = next_state(state, byte)
        whole = len(data) - state[0]
        held = data[whole:]
        yield data[:whole].decode("utf-8", "replace")
    yield held.decode("utf-8", "replace")


_encoders: dict[int, Encoder] = {}


def _encoder(ranks: bytes) -> Encoder:
    """The worker's encoder, kept between tasks."""
    key = hash(ranks)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(parse_ranks(ranks))
    return _encoders[key]


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """A vocabulary from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


def encode_batches(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and ``ids`` of batches of ``doc_id`` and text."""
    encoder = _encoder(ranks)
    for batch in batches:
        for part in chunks(batch):
            ids = [encoder.encode((t.as_py() or b"").decode("utf-8", "replace")) for t in part.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])


def decode_batches(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    """Batches of ``doc_id`` and ``ids`` with their ``text``."""
    tokens = {rank: token for token, rank in parse_ranks(ranks).items()}
    for batch in batches:
        for part in chunks(batch, "ids"):
            texts = []
            for ids in part.column(1):
                ids = np.frombuffer(ids.as_py() or b"", dtype="<u4")
                blocks = (b"".join(map(tokens.__getitem__, ids[i:i + BLOCK].tolist())) for i in range(0, len(ids), BLOCK))
                texts.append("".join(decode_stream(blocks)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``ids``, its text's tokens as little-endian unsigned 32-bit integers.

    A null or empty text has no tokens.  Texts are read whole, however long.
    Repeated rows give repeated results, other columns are ignored, and an
    empty table gives none.
    """
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), lambda batches: encode_batches(batches, ranks), f"doc_id {doc_type}, ids binary")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with the ``text`` of its ``ids``; no or null ids give an empty text."""
    doc_type = encoded.schema["doc_id"].dataType.simpleString()
    return map_batches(encoded.select("doc_id", "ids"), lambda batches: decode_batches(batches, ranks),
                       f"doc_id {doc_type}, ids binary, text string")


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``decode(encode(docs))`` in one pass, so each task needs a single Python worker."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), lambda batches: decode_batches(encode_batches(batches, ranks), ranks),
                       f"doc_id {doc_type}, ids binary, text string")


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's contents, from ``folder`` or the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's tokens under the multilingual vocabulary, and of the text they decode to."""
    ranks = read_ranks("byte_bpe_multi_50k.tiktoken")
    decoded = round_trip(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
