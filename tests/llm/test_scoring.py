"""Importance resampling, language-model scores and run detection against plain versions."""

import hashlib
import itertools
import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelake.llm import importance, language_model, runs
from cinelake.llm.words import letter_words
from test_documents import texts_of, words


def test_checksums_of_all_lengths():
    features = [b"", b"a", "é".encode(), b"x" * 5000, *(bytes(range(n)) for n in range(1, 200, 7)), b"a"]
    assert importance.crc32_of_each(features).tolist() == [zlib.crc32(f) for f in features]
    assert importance.crc32_of_each([]).tolist() == []


@pytest.mark.parametrize("longest_run", [1, 2])
def test_draw_follows_its_formula(spark, odd_docs, longest_run):
    def features(text):
        found = words(text)
        return [" ".join(found[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(found) - n + 1)]

    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % 100 for t in texts for f in features(t))

    docs = odd_docs.unionByName(odd_docs.withColumn("doc_id", F.col("doc_id") + 100))
    texts, wanted = texts_of(docs), ["word1 word2 the the", None, "MIT license"]
    target = spark.createDataFrame([(t, 1) for t in wanted], "text string, doc_id int")
    found = {r.doc_id: r for r in importance.draw_similar(spark, docs, target, 30, 20, 5, 100, longest_run).collect()}
    s, t = counts(texts.values()), counts(wanted)
    scale = (s.total() + 100) / (t.total() + 100)
    gain = {b: math.floor(1000 * math.log((t[b] + 1) / (s[b] + 1) * scale)) for b in range(100)}
    able = []
    for doc, text in texts.items():
        mine = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 100] for f in mine) // max(len(mine), 1)
        h = int(hashlib.sha256(f"5:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        assert (found[doc].n_features, found[doc].weight, found[doc].score) == (len(mine), weight, score)
        if len(words(text)) >= 20:
            able.append((-score, doc))
    drawn = {doc: rank for rank, (_, doc) in enumerate(sorted(able)[: len(able) * 30 // 100], 1)}
    assert {doc: r.rank for doc, r in found.items() if r.rank} == drawn and drawn


def test_draw_from_or_towards_nothing(spark, odd_docs, no_docs):
    assert importance.draw_similar(spark, no_docs, odd_docs).count() == 0
    assert importance.draw_similar(spark, odd_docs, no_docs).count() == odd_docs.count()
    twice = odd_docs.union(odd_docs).where("doc_id in (6, 12)")
    ranks = importance.draw_similar(spark, twice, odd_docs, percent=100).select("rank").toPandas()["rank"]
    assert sorted(ranks) == [1, 2, 3, 4]


def test_words_inside_tasks_are_the_same(odd_docs):
    assert all([w.decode() for w in letter_words((t or "").encode())] == words(t) for t in texts_of(odd_docs).values())


def test_forward_recursion_sums_over_all_state_paths():
    model = language_model.starting_model(np.array([0.5, 0.3, 0.2]), 2, seed=4)
    model.first = np.array([0.7, 0.3])
    classes, lengths = np.array([0, 2, 1, 1, 2, 0, 0]), np.array([2, 5])
    for text, found in zip((classes[:2], classes[2:]), language_model.log_likelihoods(model, classes, lengths)):
        total = 0.0
        for path in itertools.product((0, 1), repeat=len(text)):
            chance = model.first[path[0]] * np.prod([model.emit[c, s] for c, s in zip(text, path)])
            total += chance * np.prod([model.follow[a, b] for a, b in itertools.pairwise(path)])
        assert found == pytest.approx(math.log(total))


def test_expected_counts_match_all_state_paths():
    model = language_model.starting_model(np.array([0.5, 0.3, 0.2]), 2, seed=4)
    texts = [[0, 2], [1, 1, 2, 0], [2]]
    first, follow, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for text in texts:
        paths = list(itertools.product((0, 1), repeat=len(text)))
        chances = np.array([
            model.first[p[0]] * np.prod([model.emit[c, s] for c, s in zip(text, p)]) * np.prod([model.follow[a, b] for a, b in itertools.pairwise(p)])
            for p in paths
        ])
        for path, share in zip(paths, chances / chances.sum()):
            first[path[0]] += share
            for a, b in itertools.pairwise(path):
                follow[a, b] += share
            for c, s in zip(text, path):
                emit[c, s] += share
    found = language_model.expected_counts(model, np.concatenate(texts), np.array([*map(len, texts)]))
    assert np.allclose(found.first, first) and np.allclose(found.follow, follow) and np.allclose(found.emit, emit)


def test_base_scores_and_held_out_texts(spark, odd_docs, no_docs):
    held = F.col("doc_id") % 3 == 1
    found = {r.doc_id: r for r in language_model.score_texts(spark, odd_docs, held, states=2, classes=16, passes=2).collect()}
    tokens = {d: (t or "").encode().lower().split() + [None] for d, t in texts_of(odd_docs).items()}
    seen = Counter(w for d, t in tokens.items() if d % 3 != 1 for w in t)
    for doc, mine in tokens.items():
        row = found[doc]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (doc % 3 == 1, len(mine), seen.total())
        assert row.n_known == sum(seen[w] > 0 for w in mine)
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in mine))
        assert row.score < 0
    assert language_model.score_texts(spark, no_docs, held).count() == 0
    assert language_model.score_texts(spark, odd_docs.limit(3), F.lit(True)).where("score > 0 or base_score <> 0").count() == 0


def test_hidden_states_tell_topics_apart(spark):
    # Made-up texts from two vocabularies; knowing the topic halves the choice of words.
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{w}" for w in rng.integers(0, 50, 80))) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    scored = language_model.score_texts(spark, docs, F.col("doc_id") % 7 < 2, states=4, classes=512).where("held_out")
    base, model, tokens = scored.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert (model - base) / tokens > 0.8 * math.log10(2)


def plain_runs(text, shortest):
    found = {}
    for period in range(1, len(text) // 2 + 1):
        start = None
        for i in range(len(text) - period + 1):
            if i + period < len(text) and text[i] == text[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(shortest, 2 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_a_plain_search():
    rng = np.random.default_rng(1)
    for trial in range(200):
        texts, shortest = [], (12, 4)[trial % 2]
        for _ in range(rng.integers(1, 5)):
            text = rng.integers(1, rng.integers(2, 30), rng.integers(0, 150))
            if len(text):
                start = rng.integers(0, len(text))
                text = np.append(text[:start], np.resize(text[start : start + 1 + rng.integers(0, 40)], len(text) - start))
            texts.append(text)
        found = [tuple(map(int, r)) for r in zip(*runs.find_runs(texts, shortest))]
        assert found == [(k, s, n, p) for k, t in enumerate(texts) for s, n, p in sorted(plain_runs(t.tolist(), shortest), key=lambda r: (r[0], r[2]))]


def test_repeats_are_cut_after_their_first_period(spark, odd_docs, no_docs):
    extra = spark.createDataFrame([(50, "x " + "a b c " * 5 + "d"), (51, "a " * 12)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(extra)
    rows = {r.doc_id: r for r in runs.collapse_runs(docs).collect()}
    assert rows[50].collapsed == "x a b c d" and [tuple(r) for r in rows[50].runs] == [(1, 15, 3)]
    assert rows[12].collapsed == "The" and [tuple(r) for r in rows[12].runs] == [(0, 60_000, 1)]
    for doc, text in texts_of(docs).items():
        mine, dropped = (text or "").encode().split(), set()
        if len(mine) < 1000:
            found = plain_runs(mine, 12)
            for start, length, period in found:
                dropped.update(range(start + period, start + length))
            assert [tuple(r) for r in rows[doc].runs] == found
            assert rows[doc].collapsed.encode() == b" ".join(w for i, w in enumerate(mine) if i not in dropped)
    told = {r.doc_id: r for r in runs.describe_runs(runs.collapse_runs(docs)).collect()}
    assert tuple(told[50])[1:6] == (1, 1, 15, 3, 5000) and told[50].runs_sha256 == hashlib.sha256(b"1,15,3\n").hexdigest()
    assert tuple(told[0])[1:] == (0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)
    assert runs.collapse_runs(no_docs).count() == 0
