"""Phrases against a plain count over all texts, with shards and ranges small enough that every path is taken."""

import collections
import random
import re

import numpy as np
import pytest

from betlake.llm import collocations

SCHEMA = "doc_id int, lang string, text string, n int, word string"  # the last two clash with inner names


def plain_phrases(rows, least, share, top):
    out = []
    counts, n = collections.defaultdict(collections.Counter), collections.Counter()
    for _, lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = collections.Counter()
        for p, a in candidates.items():
            if len(p) == 3:
                for inner in (p[:2], p[1:]):
                    around[inner] = max(around[inner], a)
        found = []
        for p, a in candidates.items():
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not 100 * around[p] >= share * a:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = ["the", "The", "en", "New", "york", "é", "中文", "a-b", "x"] + [f"w{i}" for i in range(30)]
    def text(n):
        return "".join(rng.choice(words[:rng.choice([4, 9, 39])]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", " "]) for _ in range(n))
    texts = [text(rng.randint(0, 90)) for _ in range(150)] + [None, "", " \n", "one", "the en " * 400, text(3000), "New York city. " * 20]
    return [(i, rng.choice(["en", "en", "en", "fr", "", None]), t, i, None) for i, t in enumerate(texts + texts[:9])]


@pytest.mark.parametrize("shard, hold, top", [(1 << 20, 1 << 20, 2000), (500, 300, 40), (3, 1000, 5)])
def test_phrases_match_a_plain_count(spark, monkeypatch, rows, shard, hold, top):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    monkeypatch.setattr(collocations, "RANGE_WORDS", hold)
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard)
    got = sorted(tuple(r) for r in collocations.find_phrases(docs, 10, 50, top).collect())
    assert got == plain_phrases(rows, 10, 50, top) and len(got) > 15


def test_no_texts_give_no_phrases(spark):
    assert collocations.find_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.find_phrases(spark.createDataFrame([(1, None, None, 1, None)], SCHEMA)).count() == 0


def test_automata_keep_and_sum_every_sequence(monkeypatch):
    rng = np.random.default_rng(3)
    total, automata = collections.Counter(), []
    monkeypatch.setattr(collocations, "SHARD_WORDS", 50)
    for _ in range(6):
        codes, joined = rng.integers(1, 6, 200), rng.random(200) < 0.8
        joined[-1] = False
        rows = collocations.shard_sequences(codes, joined, 200)
        total.update({k: int(n) for *k, n in zip(*(c.tolist() for c in rows)) for k in [tuple(k)]})
        automata.append(collocations.Automaton.from_bytes(collocations.Automaton.build(rows).to_bytes()))
    united = collocations.unite(automata, 9)
    kept = {k: n for k, n in total.items() if n >= 9}
    assert {tuple(k): n for *k, n in zip(*(c.tolist() for c in united.sequences()))} == kept
    parts = sorted((a, b) for a in range(7) for b in range(7))
    assert united.weight_of(*np.array(parts).T).tolist() == [kept.get((*p, 0), 0) for p in parts]
