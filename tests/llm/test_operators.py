"""Every operator against a plain version of itself, on small texts made up for the tests, odd rows included."""

import collections
import hashlib
import math
import random

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from betlake.llm import (decontamination, language_model, main_text, near_duplicates, packing, quality, repeated_passages,
                         repeated_strings, spot_signatures, token_counts)

SCHEMA = "doc_id bigint, text string, at string, k1 int, score string"  # the last three clash with inner names


def words(rng, n, kinds=400):
    return " ".join(f"w{rng.randrange(kinds)}é" if rng.random() < 0.1 else f"W{rng.randrange(kinds)}," for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    shared, long = words(rng, 60), words(rng, 4000)
    texts = [words(rng, rng.randint(1, 200)) for _ in range(30)]
    texts += [None, "", " \n\t ", "one", "a a a a a " * 30, long, "head " + shared + " tail", words(rng, 9) + "\n" + shared, shared, shared,
              long[:-3] + "xyz", "<|endoftext|> it's 12 ½ 中文 ́x", texts[0], texts[1] + " more"]
    return [(i, t, None if i % 2 else "x", i, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_are_the_tokenizers(docs, rows, empty):
    source = token_counts.read_tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(source)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, source, 512).collect()}
    for i, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (len((text or "").encode()), n, n > 512)
    assert token_counts.count_tokens(empty, source, 512).count() == 0


def test_packing_gives_every_token_back_in_full_sequences(docs, rows, empty):
    source = packing.read_tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(source)
    pieces = packing.pack(docs, source, end_id=1, length=64)
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(int)
    for p in sorted(pieces.collect(), key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_sequence[p.sequence_id] and len(p.ids) == 4 * p.length
        by_sequence[p.sequence_id] += p.length
        by_doc[p.doc_id].append(p)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    assert all(n == 64 for s, n in by_sequence.items() if s < max(by_sequence))
    for i, text, *_ in rows:
        ids = np.frombuffer(b"".join(p.ids for p in by_doc[i]), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = packing.assemble(pieces).collect()
    assert sum(len(s.ids) for s in sequences) == 4 * sum(by_sequence.values())
    assert packing.pack(empty, source, 1).count() == 0


def test_unigram_scores_are_exact_and_the_model_knows_its_texts(docs, rows, empty):
    model, known = language_model.train(docs)
    got = {r.doc_id: r for r in language_model.score(docs, model, known).collect()}
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t, *_ in rows}
    counts = collections.Counter(t for ts in tokens.values() for t in ts)
    room = sum(counts.values()) + len(counts) + 1
    for i, ts in tokens.items():
        assert (got[i].n_tokens, got[i].n_known) == (len(ts), len(ts))
        assert math.isclose(got[i].base_score, sum(math.log10((counts[t] + 1) / room) for t in ts), rel_tol=1e-9)
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())
    model, known = language_model.train(empty)
    assert language_model.score(empty, model, known).count() == 0


@pytest.mark.parametrize("bits, words_fit, pairs_fit", [(100, True, True), (400, True, False), (3_200, False, False)])
def test_no_pair_or_word_is_too_rare_for_the_score(monkeypatch, docs, rows, bits, words_fit, pairs_fit):
    monkeypatch.setattr(language_model, "FILTER_BYTES", 1 << 19)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 50)
    monkeypatch.setattr(language_model, "BITS_PER_ENTRY", bits)
    monkeypatch.setattr(language_model, "SMOOTHING", 3.0)  # so that a single pair shows
    trained = [r for r in rows if r[0] % 3]
    model, counts = language_model.train(docs.where("doc_id % 3 > 0"))
    assert (model.least_word == 1, model.pair_parts == 1) == (words_fit, pairs_fit)
    got = {r.doc_id: r.score for r in language_model.score(docs, model, counts).collect()}
    tokens = {i: [None, *(t or "").encode().lower().split(), None] for i, t, *_ in rows}
    alone = collections.Counter(t for i, *_ in trained for t in tokens[i][1:])
    together = collections.Counter(p for i, *_ in trained for p in zip(tokens[i], tokens[i][1:]))
    room, weight = sum(alone.values()) + len(alone) + 1, language_model.SMOOTHING
    # The filter keeps counts up to 20 exactly and larger ones within a twentieth.
    for i, ts in tokens.items():
        expected = sum(math.log10((together[a, b] + weight * (alone[b] + 1) / room) / (alone[a] + weight)) for a, b in zip(ts, ts[1:]))
        assert math.isclose(got[i], expected, abs_tol=0.03 * len(ts))


@pytest.mark.parametrize("length", [5, 9, 35])
def test_repeated_passages_match_brute_force(docs, rows, empty, length):
    texts = {i: (t or "").encode().split() for i, t, *_ in rows}
    seen = collections.Counter(tuple(w[i:i + length]) for w in texts.values() for i in range(len(w) - length + 1))
    got = {r.doc.doc_id: (r.text, r.n_words, r.n_removed) for r in repeated_passages.remove_repeats(docs, length).collect()}
    for i, w in texts.items():
        gone = {j for p in range(len(w) - length + 1) if seen[tuple(w[p:p + length])] > 1 for j in range(p, p + length)}
        assert got[i] == (b" ".join(x for j, x in enumerate(w) if j not in gone).decode(), len(w), len(gone))
    assert repeated_passages.remove_repeats(empty, length).count() == 0


@pytest.mark.parametrize("length", [4, 20, 50, 100])
def test_earlier_strings_match_brute_force(docs, rows, empty, length):
    first, expected = {}, {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = {j for p in range(len(data) - length + 1) if first.setdefault(data[p:p + length], i) < i for j in range(p, p + length)}
        expected[i] = (bytes(b for j, b in enumerate(data) if j not in gone), len(data), len(gone), sum(j - 1 not in gone for j in gone))
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeated_strings.remove_earlier_strings(docs, length).collect()}
    assert got == expected
    assert repeated_strings.remove_earlier_strings(empty, length).count() == 0


@pytest.mark.parametrize("level", [1, 2, 3])
def test_any_two_positions_reach_the_sample_by_the_same_step(level):
    cover = repeated_strings.sample(level)
    n = len(cover)
    assert n == 3 ** level and cover.sum() == 2 ** level
    assert all(any(cover[(i + step) % n] and cover[(j + step) % n] for step in range(n)) for i in range(n) for j in range(n))


def plain_simhash(text, shingle):
    w = text.lower().split()
    parts = [b" ".join(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_duplicate_groups_match_brute_force(docs, rows, empty):
    fps = {i: plain_simhash((t or "").encode(), 4) for i, t, *_ in rows}
    group = {i: i for i in fps}
    for _ in fps:
        group = {i: min(group[j] for j in fps if (fps[i] ^ fps[j]).bit_count() <= 4) for i in fps}
    got = near_duplicates.group_near_duplicates(docs, 4, 4).collect()
    assert {r.doc_id: r.fp % (1 << 64) for r in got} == fps
    assert {r.doc_id: r.component_id for r in got} == group
    assert near_duplicates.group_near_duplicates(empty, 4, 4).count() == 0


def near_and_lone_fingerprints(rng, centres):
    """Random fingerprints, each with six others one to four bits away."""
    fps = rng.integers(0, 1 << 63, centres, dtype=np.uint64) * np.uint64(2) + rng.integers(0, 2, centres, dtype=np.uint64)
    flips = [np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, (n, centres), dtype=np.uint64)) for n in (1, 2, 3, 4, 4, 4)]
    return np.unique(np.concatenate([fps] + [fps ^ f for f in flips]))


@pytest.mark.parametrize("total, trees", [(1_000_000, 5), (1_000_000_000, 15), (10_000_000_000, 35)])
def test_trees_lose_no_pair(total, trees):
    """Every near pair meets in some leaf, whether trees take one, two or three blocks of bits."""
    fps = near_and_lone_fingerprints(np.random.default_rng(5), 150)
    masks = near_duplicates.agreeing_bits(total, 4)
    assert len(masks) == trees
    met = set()
    for mask in masks:
        tree = near_duplicates.grow_tree(fps, len(fps), mask, 40)
        assert len(near_duplicates._leaves(tree)) > 3
        for _, there in near_duplicates.route(tree, fps):
            for a in there:
                met |= {frozenset((int(a), int(b))) for b in there[np.bitwise_count(there ^ a) <= 4]}
    assert {frozenset((int(a), int(b))) for a in fps for b in fps[np.bitwise_count(fps ^ a) <= 4]} <= met


@pytest.mark.parametrize("leaf, cell", [(1 << 16, 1 << 10), (60, 20), (5, 3)])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, leaf, cell):
    """Over leaves in one piece, in several, and so small that their blocks visit each other."""
    monkeypatch.setattr(near_duplicates, "LEAF_SIZE", leaf)
    monkeypatch.setattr(near_duplicates, "CELL_SIZE", cell)
    fps = near_and_lone_fingerprints(np.random.default_rng(6), 60)
    links = near_duplicates.near_links(spark.createDataFrame([(int(f),) for f in fps.view(np.int64)], "fp bigint"), 4).collect()
    def components(edges):
        root = {int(f): int(f) for f in fps.view(np.int64)}
        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in edges:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return {x: find(x) for x in root}
    assert all((a ^ b).bit_count() <= 4 or ((a ^ b) % (1 << 64)).bit_count() <= 4 for a, b in map(tuple, links))
    near = [(int(a.view(np.int64)), int(b.view(np.int64))) for a in fps for b in fps[np.bitwise_count(fps ^ a) <= 4]]
    assert components(map(tuple, links)) == components(near)


def test_benchmark_items_are_found_and_clean_texts_left(spark, empty):
    rng = random.Random(8)
    item = words(rng, 40, 10_000).split()
    edited = item[:2] + ["changed"] + item[3:]
    before, after = words(rng, 30, 10_000), words(rng, 50, 10_000)
    texts = [f"{before} {' '.join(item)} {after}", f"{before}\n{' '.join(edited).upper()}", " ".join(item[:20]) + " " + after, after, None, "", " ".join(item)]
    docs = spark.createDataFrame([(i, t, None, i, None) for i, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame([(7, " ".join(item)), (8, words(rng, 20, 10_000)), (9, "too short"), (None, None), (7, " ".join(item))], "item_id bigint, text string")
    found = {(r.doc.doc_id, r.item_id): r for r in decontamination.find_items(docs, items).collect()}
    assert sorted(found) == [(0, 7), (1, 7), (6, 7)]
    assert (found[0, 7].start, found[0, 7].n_words, found[0, 7].similarity) == (30, 40, 1.0) and 0.8 <= found[1, 7].similarity < 1
    assert decontamination.find_items(empty, items).count() == 0 and decontamination.find_items(docs, items.limit(0)).count() == 0


def test_every_item_with_one_changed_word_is_found(spark):
    rng = random.Random(8)
    items = [(i, words(rng, 50, 10_000)) for i in range(400)]
    changed = [(i, " ".join(w if at != 25 else "other" for at, w in enumerate(text.split()))) for i, text in items]
    found = decontamination.find_items(spark.createDataFrame(changed, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert sorted((r.doc.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(400)]


def test_fingerprints_follow_the_text(docs, rows, empty):
    got = {r.doc_id: r for r in spot_signatures.compare_edited(docs).collect()}
    assert len(got) == len(rows)
    for (i, text, *_), (_, after, *_) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[38].fingerprint == got[39].fingerprint and got[38].near_next == 1
    assert spot_signatures.compare_edited(empty).count() == 0


def test_quality_is_learnt_from_labels(spark, empty):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(["river", "stone", "harbour", "walks", "under", "the", "old"]) for _ in range(60))
    bad = lambda: " ".join(rng.choice(["$$$", "WIN!!", "click", "%%%", "FREE"]) + str(rng.randrange(99)) for _ in range(60))
    docs = spark.createDataFrame([(i, good() if i % 3 else bad(), None, i, None) for i in range(600)] + [(900, None, None, 1, None), (901, "", None, 1, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(900, 1), (5, None)], "doc_id bigint, quality int")
    scores = {r.doc.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert len(scores) == 602 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(300, 600)]) > 0.97
    assert quality.score(empty, quality.fit(empty, labels)).count() == 0


def test_articles_survive_common_markup():
    """Left-out end tags, self-closed and unquoted markup, and articles without an element of their own."""
    paragraphs = ["First paragraph of the story, which is long enough to be an article of its own, told in a few plain words.",
                  "Second one, also with many words in it, so that nobody takes it for a menu or a footer."]
    menu, foot = '<nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav>', "<footer>&copy; 2026 Someone</footer>"
    plain = "".join(f"<p>{p}</p>" for p in paragraphs)
    model = main_text.train()
    for source in (f"<html><head><title>T</title><meta charset=utf-8><body>{menu}<article>{plain}</article>{foot}",
                   f"<html><body><svg/>{menu}<article>{plain}</article>{foot}",
                   f"<html><body>{menu}<article>{plain.replace('<p>', '<p data-a=don' + chr(39) + 't>')}</article>{foot}",
                   f"<html><body>{menu}{plain}{foot}", f"<html><body>{menu}<div>{plain}</div>{foot}"):
        page = main_text.parse(source)
        assert main_text.text_of(page, main_text.decode(page, model.log_odds(main_text.describe(page)))) == "\n".join(paragraphs)


def test_articles_are_extracted_from_unseen_layouts(spark):
    model = main_text.train(pages=300)
    page = ('<html><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav><article><h1>Title &amp; more</h1>'
            '<p>First  paragraph of the\nstory, which is long enough.<p>Second <b>one</b>, also with many words in it.</article>'
            '<div class="comments"><p>I liked this very much.</p></div><script>var a = "<p>no</p>";</script><footer>&copy; 2026 Someone</footer></body></html>')
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", None), (4, "u", "<p", None)], "page_id bigint, url string, html string, text string")
    assert main_text.extract(pages.limit(0), model).count() == 0
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract(pages, model).collect()}
    text = "Title & more\nFirst paragraph of the story, which is long enough.\nSecond one, also with many words in it."
    assert got[1] == (text, len(text)) and got[2] == got[3] == ("", 0) and 4 in got
    rng, right = random.Random(77), 0
    for _ in range(50):
        page, labels = main_text.known_parts(main_text.training_page(rng))
        kept = main_text.decode(page, model.log_odds(main_text.describe(page)))
        right += main_text.text_of(page, kept) == main_text.text_of(page, [label == "yes" for label in labels])
    assert right >= 45
