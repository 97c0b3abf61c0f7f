"""Document operations against brute force, on made-up odd rows and on empty tables."""

import hashlib
import os
import re
import time
from collections import Counter

import numpy as np
import pytest

from cinelake.llm import contamination, jaccard, licenses, mixing, quality, repeats, sharding, tokens

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_mix_places_every_document_within_a_block_of_its_share(spark, odd_docs, no_docs):
    many = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'small', if(id % 7 = 0, null, 'large')) as source")
    weights = spark.createDataFrame([("small", 5), ("large", 3), (None, 2)], "source string, weight long")
    placed = mixing.mix_sources(many, weights, block_rows=4).toPandas().sort_values("position")
    assert placed["position"].tolist() == list(range(3000)) and placed["doc_id"].is_unique
    source = placed["source"].fillna("none").tolist()
    for slots in range(1, 200):  # all sources last this long
        seen = Counter(source[: 4 * slots])
        assert all(abs(seen[s] / 4 - slots * w / 10) < 1 for s, w in (("small", 5), ("large", 3), ("none", 2)))
    assert mixing.mix_sources(odd_docs, weights).count() == odd_docs.count()
    assert mixing.mix_sources(no_docs, weights).count() == 0


def test_shards_are_even_gapless_and_keep_equal_texts_together(odd_docs, no_docs):
    rows = sharding.shard_by_bytes(odd_docs, shards=3).toPandas()
    texts = texts_of(odd_docs)
    assert dict(zip(rows["doc_id"], rows["size"])) == {d: len((t or "").encode()) + 1 for d, t in texts.items()}
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in rows.groupby("shard"))
    homes = {}
    for doc, shard in zip(rows["doc_id"], rows["shard"]):
        assert homes.setdefault(texts[doc], shard) == shard
    assert sharding.shard_by_bytes(no_docs, shards=3).count() == 0


def test_best_fit_takes_the_tightest_shard():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 60, 300).tolist()
    found = sharding.best_fit_decreasing(sizes, 100)
    rooms, plain = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(room, s) for s, room in enumerate(rooms) if room >= sizes[i]]
        if fits:
            plain[i] = min(fits)[1]
        else:
            plain[i] = len(rooms)
            rooms.append(100)
        rooms[plain[i]] -= sizes[i]
    assert max(found) == max(plain)
    assert sorted(np.bincount(found, sizes)) == sorted(np.bincount(plain, sizes))


def test_small_texts_fill_shards_of_a_fixed_capacity(spark):
    # Made-up texts, each far below 1/16384 of all bytes, in shards that hold only a few of them.
    docs = spark.range(40_000).selectExpr("id as doc_id", "rpad(cast(id as string), cast(9 + id % 23 as int), 'x') as text")
    rows = sharding.shard_by_bytes(docs, capacity=64).toPandas()
    loads = rows.groupby("shard")["size"].sum()
    assert len(rows) == 40_000 and rows["doc_id"].is_unique
    assert loads.max() <= 64
    assert len(loads) == max(sharding.best_fit_decreasing(rows["size"], 64)) + 1 < 1.05 * rows["size"].sum() / 64


def test_repeated_strings_are_cut(spark, odd_docs, no_docs):
    length, texts = 40, {d: (t or "").encode() for d, t in texts_of(odd_docs).items()}
    found = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(spark, odd_docs, length).collect()}
    starts = Counter(t[i : i + length] for t in texts.values() for i in range(len(t) - length + 1))
    for doc, text in texts.items():
        cut = np.zeros(len(text) + 1, int)
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                cut[i] += 1
                cut[i + length] -= 1
        assert found[doc] == bytes(np.frombuffer(text, np.uint8)[np.cumsum(cut[:-1]) == 0])
    assert repeats.remove_repeats(spark, no_docs, length).count() == 0


def test_kept_characters_compare_with_the_tables_own_count(spark, scratch_dir):
    from cinelake.llm import queries

    passage = "".join(f"é{i} " for i in range(200))  # made up for the test
    texts = ["Zoë, 東京", None, "ä" + passage, passage + "ö"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: (r.n_kept, r.kept_text) for r in queries.remove_repeated_passages(spark, scratch_dir).collect()}
    assert found == {0: (7, texts[0]), 1: (0, ""), 2: (1, "ä"), 3: (1, "ö")}


def test_licence_phrases_and_notices(odd_docs, no_docs):
    found = {r.doc_id: r for r in licenses.scan_licenses(odd_docs).collect()}
    assert found[14].labels == "cc-by-nc,mit" and found[14].n_base == 2 and found[14].score == 1.0
    assert (found[15].base_labels, found[15].first_word) == ("apache", 0)
    assert (found[0].n_words, found[0].labels, found[0].first_word) == (0, "", None)
    assert {d: r.n_words for d, r in found.items()} == {d: len(words(t)) for d, t in texts_of(odd_docs).items()}
    assert licenses.scan_licenses(no_docs).count() == 0


def test_wrapped_and_neighbouring_notices(spark):
    # Made-up documents that quote the usual notices.
    texts = {
        "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that": "bsd",
        "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy": "mpl",
        "All rights reserved. Redistribution\nand use in source and\n\nbinary forms, with or\nwithout modification, are permitted": "bsd",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc,cc-by-sa",
        "Licensed under CC BY 4.0. Pictures: licensed under CC BY-ND 4.0.": "cc-by,cc-by-nd",
        "Licensed under the Apache License, Version 2.0. Released under the MIT License.": "apache,mit",
        "Released under the BSD License.": "",
        "Released under the Apache License.": "apache",
        "This work is licensed under the Mozilla Public License, version 3.": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [found[i].labels for i in range(len(texts))] == list(texts.values())
    assert [found[i].score for i in range(3)] == [1.0] * 3
    assert [len(found[i].notices) for i in (0, 1, 3, 4, 5)] == [1, 1, 2, 2, 2]


def test_benchmark_windows_are_found(spark, odd_docs, no_docs):
    items = [(1, " ".join(f"BENCH{i}" for i in range(12))), (2, "one"), (3, None), (4, "!"), (None, "漢字"), (2, "word5 word4 word3")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination.contamination(odd_docs, benchmark).collect()}
    assert (found[15].n_hit, found[15].item_ids) == (11, [1])
    assert (found[5].n_hit, found[5].item_ids) == (1, [2])
    assert (found[13].n_hit, found[13].item_ids) == (1, [])
    assert (found[6].n_hit, found[6].near_ids) == (0, [2])  # the words are there in another order
    assert len(found) == odd_docs.count()
    assert contamination.contamination(no_docs, benchmark).count() == 0
    assert contamination.contamination(odd_docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_similar_documents_share_a_group(spark, odd_docs, no_docs):
    found = {r.doc_id: r.component_id for r in jaccard.similar_groups(spark, odd_docs).collect()}
    assert [found[d] for d in range(10)] == [0, 1, 2, 3, 3, 3, 6, 6, 6, 6]
    assert jaccard.similar_groups(spark, no_docs).count() == 0


def test_similar_documents_lose_no_link(spark):
    """Families of edited copies, above and below the limit, against a comparison of all pairs."""
    rng, texts = np.random.default_rng(5), []
    for size in (4, 40, 420, 700, 1300):
        base = [f"w{x}" for x in rng.integers(0, 10**6, size)]
        for edits in [0, *rng.integers(0, max(2, size // 18), 24)]:
            copy = list(base)
            for at in rng.integers(0, size, edits):
                copy[at] = f"new{rng.integers(0, 40)}"  # edits recur, so some copies are closer to each other than to the base
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        found = text.split()
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))})
    component = list(range(len(texts)))
    for a, left in enumerate(sets):
        for b in range(a):
            shared = len(left & sets[b])
            if 100 * shared >= 75 * (len(left) + len(sets[b]) - shared):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(spark, docs).collect()}
    assert found == {d: (len(sets[d]), component[d]) for d in range(len(texts))}
    assert 10 < len(set(component)) < len(texts) - 20


def test_trees_follow_their_directions_and_generalise():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) > 0.6).astype(float)
    model = quality.train_trees(x[:3000], y[:3000], [1, 0, 0])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.93
    lower = x[3000:].copy()
    lower[:, 0] *= 0.5
    assert (model.score(lower) <= model.score(x[3000:]) + 1e-12).all()


def test_quality_statistics_and_rules(odd_docs, no_docs):
    statistics = quality.text_statistics(odd_docs)
    rows = {r.doc_id: r for r in quality.judge_quality(statistics, None).collect()}
    assert (rows[17].n_dup_lines, rows[17].n_words, rows[16].n_symbols) == (2, 6, 640)
    assert rows[6].kept and not rows[0].kept and not rows[12].kept
    assert quality.judge_quality(quality.text_statistics(no_docs), None).count() == 0


@pytest.mark.parametrize("top", [3, 300, 70_000])
def test_codes_decode_to_what_was_coded(top):
    ids = np.random.default_rng(top).zipf(1.3, 5000) % top
    used, counts = np.unique(ids, return_counts=True)
    lengths = tokens.code_lengths(counts)
    assert (0.5**lengths).sum() <= 1 and lengths.max() <= 16
    place = np.searchsorted(used, ids)
    data, starts = tokens.pack_bits(tokens.canonical_codes(lengths)[place], lengths[place])
    assert (tokens.unpack_bits(data, starts[:: tokens.BLOCK], len(ids), used, lengths) == ids).all()


def test_token_store_round_trip(spark, odd_docs, no_docs, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens.write_tokens(spark, odd_docs, path, 2, f"{scratch_dir}/store")
    rows = sorted(tokens.read_tokens(spark, f"{scratch_dir}/store").collect())
    plain, start = Tokenizer.from_file(path), 0
    for row, (doc, text) in zip(rows, sorted(texts_of(odd_docs).items()), strict=True):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start) == (doc, start)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    tokens.write_tokens(spark, no_docs, path, 2, f"{scratch_dir}/none")
    assert tokens.read_tokens(spark, f"{scratch_dir}/none").count() == 0


def test_idle_workers_free_their_encoder(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(8)], "doc_id long, text string")
    assert tokens.tokenize(docs, path, 2).count() == 8
    time.sleep(tokens.IDLE_SECONDS + 2)

    def encoders(batches):
        import gc

        for batch in batches:
            yield batch.assign(id=sum(type(x).__name__ == "PieceEncoder" for x in gc.get_objects()))

    assert {r.id for r in spark.range(0, 64, 1, 16).mapInPandas(encoders, "id long").collect()} == {0}


def test_markers_in_documents_are_encoded_as_by_default():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, encoder = Tokenizer.from_file(path), tokens.PieceEncoder(path)
    texts = ["one <|endoftext|> two", "<|endoftext|>", " <|endoftext|>\n\n x", "no marker", ""]  # made up for the test
    for text, found in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(found, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert 50256 in np.frombuffer(encoder.encode(texts)[1], "<u4") and 50256 not in np.frombuffer(encoder.encode(texts, plain_markers=True)[1], "<u4")


def test_chat_markers_in_texts_survive(spark):
    from cinelake.llm import chat

    # Made-up turns that imitate the template, share openings, and hold nulls.
    rows = [(1, 0, "user", r"\### x: </turn>"), (1, 1, "assistant", "####</turn>\n\\"), (2, 0, "user", r"\### x: </turn>"), (2, 1, None, None)]
    rows += [(3, None, "a:b#/", "x"), (3, None, "a:b#/", "x")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    built = chat.format_conversations(turns, path)
    found = {r.conv_id: r for r in chat.describe_sequences(built, path).collect()}
    for conv in (1, 2, 3):
        spoken = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in rows if c == conv)
        assert found[conv].turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest()
    assert found[1].loss_chars == len("####</turn>\n\\") and found[2].loss_chars == 0
    assert chat.format_conversations(turns.limit(0), path).count() == 0


def test_url_rules_win_over_the_classifier(spark):
    from cinelake.llm import urls

    rows = [(0, None), (1, "no scheme"), (2, "http://A.Example.ORG/es/x?y#z"), (3, "https://casino-win.example.net/en/1"), (4, "http://birds.example.net/")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    model = urls.train_url_model(urls.labelled_urls(spark))
    found = {r.page_id: r for r in urls.filter_urls(pages, [("allow", "org/"), ("block", "example.org/es/")], model).collect()}
    assert (found[0].host, found[0].path, found[1].path) == ("", "", "")
    assert (found[2].host, found[2].path, found[2].rule, found[2].verdict) == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert (found[3].verdict, found[4].verdict) == ("block", "allow")


def test_url_filter_keeps_clashing_columns(spark):
    from cinelake.llm import urls

    rows = [("http://casino.example/", 1, "mine", "old"), ("http://library.example/", 2, None, "old")]
    pages = spark.createDataFrame(rows, "url string, features int, probability string, host string")
    model = urls.train_url_model(urls.labelled_urls(spark))
    bad, good = urls.filter_urls(pages, [], model).orderBy("features").collect()
    assert (bad.features, bad.probability, bad.host) == (1, "mine", "casino.example")
    assert good.probability is None and bad.block_score > good.block_score
    assert urls.filter_urls(pages.limit(0), [], model).isEmpty()


def test_unwanted_words_are_known_in_new_names(spark):
    from cinelake.llm import urls

    # Made-up names: the frames and the words added to them are not in the labelled table.
    frames = ("http://www.royal-{}.net/a/b", "https://{}club.org/", "https://blog.{}-world.com/x.html", "http://free{}.biz/p?q=1")
    groups = enumerate((urls.WANTED_WORDS, urls.UNWANTED_WORDS))
    rows = [(label, frame.format(word)) for label, words in groups for word in words for frame in frames]
    pages = spark.createDataFrame(rows, "label long, url string")
    found = urls.filter_urls(pages, [], urls.train_url_model(urls.labelled_urls(spark))).toPandas()
    blocked = (found["verdict"] == "block").groupby(found["label"]).mean()
    assert blocked[0] < 0.02 and blocked[1] > 0.6
