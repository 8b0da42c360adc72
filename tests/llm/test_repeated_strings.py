"""Few rows per text, and anchors with too many stretches for one task."""

import random

import numpy as np
import pytest

from betlake.llm import repeated_strings


def test_a_text_has_few_stretches_that_hold_each_string_once():
    data = np.random.default_rng(1).integers(97, 123, 100_000).astype(np.uint8)
    sizes = np.array([60_000, 30, 39_970])
    row, first, strings, _ = repeated_strings.stretch_starts(sizes, data, 50)
    assert len(row) < 0.08 * len(data)
    starts = [(r, a + i) for r, a, n in zip(row, first, strings) for i in range(n)]
    assert starts == [(r, a) for r, n in enumerate(sizes) for a in range(n - 49)]


@pytest.mark.parametrize("most", [0, 3])
def test_frequent_anchors_lose_no_match(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_strings, "SORTED_STRETCHES", most)
    draw = random.Random(3)
    # Texts made up for the test: random letters around parts of one line, and a text that repeats a few bytes.
    letters = lambda n: "".join(draw.choices("abcdefgh", k=n))
    line = letters(90)
    texts = [letters(40) + line[draw.randrange(30):60 + draw.randrange(30)] + letters(draw.randrange(40)) for _ in range(12)] + ["ab" * 90, "x" + "ab" * 60]
    seen, expected = {}, {}
    for i, t in enumerate(texts):
        gone = {j for p in range(len(t) - 49) if seen.setdefault(t[p:p + 50], i) < i for j in range(p, p + 50)}
        expected[i] = "".join(c for j, c in enumerate(t) if j not in gone)
    got = repeated_strings.remove_earlier_strings(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 50)
    assert {r.doc_id: bytes(r.kept).decode() for r in got.collect()} == expected
