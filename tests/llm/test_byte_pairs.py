"""Token ids against the tokenizer library, exact round trips, and text that arrives in pieces."""

import random

import numpy as np
import pytest
import tiktoken

from betlake.llm import byte_pairs
from betlake.llm.token_counts import PRE_TOKENS


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def ranks(request):
    return byte_pairs.read_ranks(request.param)


def odd_texts(tokens, n):
    """Texts made up of joined tokens, rare characters, white space and word parts."""
    rng = random.Random(4)
    kinds = [lambda: b"".join(rng.choice(tokens) for _ in range(rng.randint(1, 6))).decode("utf-8", "replace"),
             lambda: "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xD000), rng.randrange(0xE000, 0x110000)])) for _ in range(9)),
             lambda: "".join(rng.choice("aab  \n\té1'st") for _ in range(rng.randint(0, 40))),
             lambda: "".join(rng.choice(["the", "in", "er", "ing", "tion", "an", "re"]) for _ in range(rng.randint(0, 10)))]
    return [rng.choice(kinds)() for _ in range(n)]


def test_ids_are_the_librarys_and_decode_to_the_text(spark, ranks):
    vocabulary = byte_pairs.parse_ranks(ranks)
    library = tiktoken.Encoding("test", pat_str=PRE_TOKENS, mergeable_ranks=vocabulary, special_tokens={})
    texts = odd_texts(list(vocabulary), 3000) + [None, "", "a" * 50_000, "<|endoftext|>", "x", "x"]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)], "doc_id int, text string, ids binary").repartition(3)
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()}
    assert got == {i: (library.encode_ordinary(t or ""), t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in byte_pairs.round_trip(docs, ranks).collect()} == got
    assert byte_pairs.decode(byte_pairs.encode(docs.limit(0), ranks), ranks).count() == 0


def test_a_transducer_that_starts_afresh_gives_the_same_ids(monkeypatch, ranks):
    vocabulary = byte_pairs.parse_ranks(ranks)
    texts = odd_texts(list(vocabulary), 500)
    encoder = byte_pairs.Encoder(vocabulary)
    expected = [encoder.encode(t) for t in texts]
    monkeypatch.setattr(byte_pairs, "TRANSITIONS", 50)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 20)
    small = byte_pairs.Encoder(vocabulary)
    assert [small.encode(t) for t in texts] == expected


def test_stream_completes_characters_across_blocks():
    rng = random.Random(6)
    # Made-up bytes: whole text, and text with bytes changed at random so that much of it is no UTF-8.
    text = "aé中😀ࠀ퟿\U0010ffff" * 4
    for changes in (0, 1, 5, 20):
        data = bytearray(text.encode())
        for _ in range(changes):
            data[rng.randrange(len(data))] = rng.randrange(256)
        for _ in range(200):
            cuts = [0, *sorted(rng.randrange(len(data)) for _ in range(rng.randint(0, 30))), len(data)]
            blocks = [bytes(data[a:b]) for a, b in zip(cuts, cuts[1:])]
            assert "".join(byte_pairs.decode_stream(blocks)) == data.decode("utf-8", "replace")
