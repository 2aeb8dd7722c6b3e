"""The corpus operators against brute force, on small made-up texts with odd rows among them."""

import os
import random
import re
import uuid
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfprice.llm import (byte_pairs, decontaminate, jaccard_join, license_scan, line_dedup, nearest, page_text,
                            quality, repeated_text, token_files)
from shelfprice.llm.components import components
from shelfprice.llm.word_codes import SPLIT_PATTERN
from shelfprice.sources.storage import shared_dir

#: Made-up texts: empty, null, blank, repeated, without spaces, other scripts, control characters.
ODD = [None, "", " ", "\n\n", "  two  spaces \n and\ttabs ", "Olá, naïve façade — 東京 😀 x", "a" * 700, "it's we'll 42x",
       "\x00\x1f null\x0b", "same text here", "same text here", "<|endoftext|> stays text"]


def words(draw, n, names=400):
    return " ".join(f"w{draw.randrange(names)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, random texts, exact and near copies; extra columns carry names that operators use inside."""
    draw = random.Random(3)
    base = [words(draw, draw.choice([3, 8, 40, 90])) for _ in range(60)]
    near = []
    for text in base[:25]:
        for _ in range(3):
            changed = text.split(" ")
            changed[draw.randrange(len(changed))] = "changed"
            near.append(" ".join(changed))
    lined = ["\n".join(draw.choice(base[:9])[:60].upper() + " " for _ in range(5)) for _ in range(20)]
    rows = [(i, text, "x", i, "y") for i, text in enumerate(ODD + base + near + base[:10] + lined)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n long, dropped string")


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pairs_match_tiktoken_and_decode_to_the_text(docs, texts, nothing):
    path = tokenizer("byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(path),
                              special_tokens={})
    for row in byte_pairs.encode_texts(docs, path).collect():
        assert row.ids == plain.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]
    assert byte_pairs.encode_texts(nothing, path).count() == 0
    with pytest.raises(ValueError):
        byte_pairs.byte_pairs(path).decode(np.array([10**6], np.int32), np.array([0, 1]))


def test_token_files_round_trip_and_open_only_what_is_asked(spark, docs, texts, nothing):
    folder = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    path = tokenizer("byte_bpe_50k.json")
    manifest = token_files.write_token_files(docs, path, folder, end_id=2)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    start = 0
    for row in token_files.read_token_files(spark, folder, manifest).orderBy("doc_id").collect():
        ids = plain.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.tokens, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert [r.doc_id for r in token_files.read_token_files(spark, folder, manifest, [7]).collect()] == [7]
    none = token_files.write_token_files(nothing, path, f"{folder}-empty", end_id=2)
    assert token_files.read_token_files(spark, f"{folder}-empty", none).count() == 0


def test_token_frames_are_independent_and_checked(tmp_path):
    with open(tmp_path / "t", "wb") as stream:
        writer = token_files.FrameWriter(stream, frame_bytes=64)
        for i in range(40):
            writer.add(i, np.arange(i))
        writer.finish()
    from pyarrow import fs

    with fs.LocalFileSystem().open_input_file(str(tmp_path / "t")) as file:
        reader = token_files.FrameReader(file)
        (_, start, data), = reader.documents({33})
        assert start == sum(range(33)) and np.frombuffer(data, "<u4").tolist() == list(range(33))
        assert reader.opened == 2  # the directory and one frame
    content = bytearray((tmp_path / "t").read_bytes())
    content[20] ^= 1  # damage the first frame on purpose
    (tmp_path / "t").write_bytes(content)
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "t")) as file, pytest.raises(Exception):
        list(token_files.FrameReader(file).documents())


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80), (2, 50)])
def test_jaccard_components_lose_no_link(docs, texts, nothing, size, percent):
    sets = {}
    for i, text in texts.items():
        w = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in jaccard_join.jaccard_components(docs, size, percent).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}
    assert jaccard_join.jaccard_components(nothing, size, percent).count() == 0


def test_edited_versions_of_one_text_are_not_all_paired(spark, monkeypatch):
    draw = random.Random(8)

    def edited(text, n):
        text = list(text)
        for at in draw.sample(range(0, len(text), 5), n):
            text[at] = f"new{at}.{draw.randrange(3)}"  # a few versions share each edit
        return text

    # made-up texts: most versions are linked to the first text only, some to a version that isn't linked to it
    first = [f"word{i}" for i in range(400)]
    versions = [first] + [edited(first, 4 + i % 4) for i in range(150)]
    for _ in range(5):
        versions.append(edited(first, 12))
        versions.append(edited(versions[-1], 2))
    sets = [{tuple(v[k:k + 4]) for k in range(len(v) - 3)} for v in versions]
    label = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    assert label.count(0) > 150 and len(set(label)) > 5

    paired, most_shared = [], jaccard_join._most_shared
    monkeypatch.setattr(jaccard_join, "_most_shared",
                        lambda pairs, bitmaps: paired.append(pairs.count()) or most_shared(pairs, bitmaps))
    texts = spark.createDataFrame([(i, " ".join(v)) for i, v in enumerate(versions)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.jaccard_components(texts, 4, 85).collect()}
    assert got == dict(enumerate(label))
    assert sum(paired) < 10 * len(versions)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(5, 60)] + [(90, 80), (80, 80)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {**{i: 5 for i in range(6, 61)}, 90: 80}


def test_repeated_strings_go_everywhere(docs, texts, nothing):
    length = 30
    data = {i: t.encode() for i, t in texts.items()}
    seen = {}
    for b in data.values():
        for k in range(len(b) - length + 1):
            seen[b[k:k + length]] = seen.get(b[k:k + length], 0) + 1
    for row in repeated_text.drop_repeats(docs, length, batches=5).collect():
        b = data[row.doc_id]
        gone = {j for k in range(len(b) - length + 1) if seen[b[k:k + length]] > 1 for j in range(k, k + length)}
        assert bytes(row.kept) == bytes(x for j, x in enumerate(b) if j not in gone)
        assert (row.n_bytes, row.n_removed) == (len(b), len(gone))
        assert row.n_spans == sum(j - 1 not in gone for j in gone)
    assert repeated_text.drop_repeats(nothing, length).count() == 0


def test_repeats_that_break_off_at_many_places_go_whole(spark):
    draw, length = random.Random(5), 200
    passage = "".join(draw.choices("abcdefgh", k=700))
    cuts = [(a, a + draw.randint(205, 450)) for a in (draw.randint(0, 240) for _ in range(60))]
    # made-up texts: parts of one passage between other letters, some of them several times
    texts = ["".join(draw.choices("xyz", k=draw.randint(0, 9))) + passage[a:b] + "".join(draw.choices("xyz", k=i % 4))
             for i, (a, b) in enumerate(cuts + cuts[:9])]
    seen = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    gone = {i: len({j for k in range(len(t) - length + 1) if seen[t[k:k + length]] > 1 for j in range(k, k + length)})
            for i, t in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in repeated_text.drop_repeats(docs, length).collect()} == gone


def test_only_strings_near_the_ends_of_repeats_are_compared_alone(spark, monkeypatch):
    draw = random.Random(3)
    passages = ["".join(draw.choices("abcdefgh", k=400)) for _ in range(20)]
    # made-up texts: the same passages, each time with another character after them
    docs = spark.createDataFrame([(i, "".join(p + str(i) for p in passages)) for i in range(4)], "doc_id long, text string")
    compared, strings = [], repeated_text._strings
    monkeypatch.setattr(repeated_text, "_strings", lambda *args: compared.append(strings(*args)) or compared[-1])
    assert {r.n_removed for r in repeated_text.drop_repeats(docs, 200).collect()} == {400 * 20}
    assert sum(c.count() for c in compared) < 4 * 20 * 2 * repeated_text.BLOCK


def test_lines_stay_in_their_first_document(docs, texts, nothing):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    owner = {}
    for i in sorted(texts):
        for line in texts[i].split("\n"):
            owner.setdefault(key(line), i)
    for row in line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs)).collect():
        lines = texts[row.doc_id].split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    same = line_dedup.keep_first_lines(docs)
    assert same.columns == docs.columns and same.count() == len(texts)
    assert line_dedup.keep_first_lines(nothing).count() == 0


def test_benchmark_items_are_found_with_edits(spark, docs, nothing):
    draw = random.Random(5)
    items = [(i, words(draw, draw.randrange(12, 60), 5000)) for i in range(40)]
    rows, want = [], set()
    for i, text in items:
        for edits in (0, 1, 2):
            passage = text.split(" ")
            for at in draw.sample(range(len(passage)), min(edits, len(passage) // 10)):
                passage[at] = "edited"
            doc_id = 1000 + len(rows)
            rows.append((doc_id, f"{words(draw, 30, 5000)}\n{' '.join(passage).upper()} {words(draw, 30, 5000)}"))
            want.add((doc_id, i))
    held = spark.createDataFrame(rows, "doc_id long, text string").union(docs.select("doc_id", "text"))
    benchmark = spark.createDataFrame(items + [(98, None), (99, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_items(held, benchmark).collect()}
    assert found <= want and len(found) >= 0.95 * len(want)
    clean = decontaminate.drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert decontaminate.find_items(nothing, benchmark).count() == 0
    assert decontaminate.find_items(docs, benchmark.limit(0)).count() == 0


def test_passages_with_all_edits_reach_the_recall(spark):
    draw = random.Random(8)
    items = [(i, words(draw, draw.randrange(10, 90), 50000)) for i in range(1500)]
    rows = []
    for i, text in items:
        passage = text.split(" ")
        for at in draw.sample(range(len(passage)), len(passage) // 10):
            passage[at] = draw.choice(["", "edited", f"{passage[at]} added"])
        rows.append((i, f"{words(draw, 9, 50000)} {' '.join(passage)} {words(draw, 9, 50000)}"))
    held = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    found = decontaminate.find_items(held, spark.createDataFrame(items, "item_id long, text string"))
    assert found.where("doc_id = item_id").count() >= decontaminate.RECALL * len(items)


def test_passages_that_lack_a_tenth_are_found(spark):
    draw = random.Random(9)
    items = [(i, words(draw, draw.randrange(20, 200), 50000)) for i in range(400)]
    rows = []
    for i, text in items:
        w = text.split(" ")
        tenth = len(w) // 10
        for part, gap in enumerate([0, (len(w) - tenth) // 2, len(w) - tenth]):
            rows.append((10 * i + part, f"{words(draw, 9, 50000)} {' '.join(w[:gap] + w[gap + tenth:])} {words(draw, 9, 50000)}"))
    found = decontaminate.find_items(spark.createDataFrame(rows, "doc_id long, text string").repartition(8),
                                     spark.createDataFrame(items, "item_id long, text string"))
    found = found.where("doc_id div 10 = item_id").groupBy((F.col("doc_id") % 10).alias("part")).count().collect()
    assert len(found) == 3 and all(r["count"] >= decontaminate.RECALL * len(items) for r in found)


def test_items_without_spaces_and_short_texts(spark):
    # made-up questions in scripts without spaces
    items = [(1, "光合作用主要发生在植物细胞的哪一个部分？"), (2, "one two three four five"), (3, "月の満ち欠けはなぜ起こるのですか")]
    rows = [(1, "前言。光合作用主要发生在植物细胞的哪一个部分？答案"), (2, "x one two three four five"), (3, "one two three four 5"),
            (4, "a月の満ち欠けはなぜ起こるのですか b"), (5, "光合作用"), (6, "光合作用主要发生在动物细胞的哪一个部分？")]
    found = decontaminate.find_items(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.first_word, r.edits) for r in found.collect()) == [
        (1, 1, 3, 0), (2, 2, 1, 0), (4, 3, 1, 0), (6, 1, 0, 1)]


def test_license_notices_are_found(spark, docs):
    # made-up documents around public license notices
    rows = [(1, "Some words. Released under the MIT license. More words."), (2, "released under another license"),
            (3, "x " * 50 + license_scan.NOTICES[3][1] + " y" * 50), (4, None), (5, "")]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, r.first_word) for r in sorted(found)] == [(1, "MIT", 2), (3, "GPL-3.0", 50)]
    assert license_scan.find_licenses(docs).count() == 0


def test_licenses_have_the_version_that_the_text_names(spark):
    # made-up documents around public license notices
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "as published by the Free Software Foundation; either version {} of the License, or any later version.")
    full = dict(license_scan.full_texts())
    want = [
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("This work is licensed under the GNU General Public License, version 3.", {"GPL-3.0"}),
        (header.format("General Public License", 2), {"GPL-2.0"}),
        (header.format("Lesser General Public License", 2.1), {"LGPL-2.1"}),
        ("This text is licensed under CC BY-SA 4.0.", {"CC-BY-SA-4.0"}),
        ("Licensed under CC BY 4.0. Licensed under CC BY-NC 3.0.", {"CC-BY-4.0", "CC-BY-NC-3.0"}),
        ("Released under the ISC License.", {"ISC"}),
        ("Ann has waived all copyright and related or neighboring rights to this work.", {"CC0-1.0"}),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
         "the following conditions are met: 1. Redistributions in binary form must reproduce this", {"BSD-2-Clause"}),
        ("x\n// SPDX-License-Identifier: (MIT OR GPL-2.0-or-later)\nint x;", {"MIT", "GPL-2.0"}),
        (full["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL", 1), {"AGPL-3.0"}),
        *[(text, {name}) for name, text in full.items()],
    ]
    rows = [(i, f"Some words first. {text}") for i, (text, _) in enumerate(want)]
    found = {}
    for r in license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    assert found == {i: names for i, (_, names) in enumerate(want)}


def test_quality_ranking_separates_held_out_documents(spark, data_dir, docs, nothing):
    root = os.path.join(data_dir, "sf0.1")
    documents, labels = (spark.read.parquet(f"{root}/{n}.parquet") for n in ("documents", "labels"))
    model = quality.fit_quality(documents, labels.where("doc_id % 4 != 2"))
    held = labels.where("doc_id % 4 = 2").join(quality.score_quality(documents, model), "doc_id")
    right, n = held.agg(F.count_if((F.col("score") >= quality.THRESHOLD) == (F.col("quality") == 1)),
                        F.count("*")).first()
    assert right >= 0.98 * n
    scores = [r.score for r in quality.score_quality(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    unlabelled = quality.fit_quality(docs, labels.limit(0))
    assert quality.keep_good(docs, unlabelled).count() == docs.count()
    assert quality.keep_good(nothing, model).count() == 0


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 24))
    x = centres[draw.integers(12, size=1500)] + 0.6 * draw.normal(size=(1500, 24))
    x[:200] = x[0]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(4999, [9.0] * 3), (5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5004, [])]
    base = nearest.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    assert base.count() == 1501  # one is shorter than the others
    found = {}
    for r in nearest.nearest_neighbours(base, base.where("id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
    hits = 0
    for q, ids in found.items():
        scores = (x * x[q]).sum(1)
        scores[q] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
    assert len(found) == 75 and hits >= 0.9 * 750
    assert nearest.nearest_neighbours(base.limit(0), base).count() == 0


def test_lists_hand_on_only_vectors_that_can_be_among_the_nearest():
    draw = np.random.default_rng(4)
    x = draw.normal(size=(3000, 32))
    x[500:560] = x[500]  # a group of equal vectors is given up as a whole, or not at all
    ids, rotation = np.arange(3000), np.linalg.qr(draw.normal(size=(32, 32)))[0]
    lists = nearest.Lists(x[:1], rotation, ids[:1000], x[:1000], 1)
    borders = lists.borders(ids[:100], x[:100], np.zeros((100, 1), int), 10)
    scores = x[:100] @ x.T
    scores[ids[:100], ids[:100]] = -np.inf
    best = np.lexsort((np.broadcast_to(ids, scores.shape), -scores))[:, :10]
    assert (np.sort(scores)[:, -10] >= borders).all()
    found, handed_on = set(), np.zeros(100, int)
    for at in range(0, 3000, 100):
        query, near, _ = nearest.scan(x[:100], ids[:100], borders, ids[at : at + 100], x[at : at + 100], rotation, 10)
        found |= set(zip(query.tolist(), near.tolist()))
        handed_on += np.bincount(query, minlength=100)
    assert len(found & {(q, i) for q in range(100) for i in best[q].tolist()}) >= 0.97 * 1000
    assert handed_on.min() >= 10 and handed_on.sum() < 5 * 1000  # each list's ten best would be 30 times as many as the answers
    few = nearest.Lists(x[:1], rotation, ids[:5], x[:5], 1)
    assert (few.borders(ids[:100], x[:100], np.zeros((100, 1), int), 10) == -np.inf).all()


def test_texts_above_the_size_of_a_slice(spark):
    draw = random.Random(5)
    lines = [f"line {i} {words(draw, 6)}" for i in range(60_000)]
    first, second = "\n".join(lines), "\n".join(["a line of its own", *lines[1:], "the end is near"])
    assert len(first) > 1 << 21
    long = spark.createDataFrame([(1, first), (2, second), (3, "short")], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.keep_first_lines(long).collect()}
    assert kept == {1: first, 2: "a line of its own\nthe end is near", 3: "short"}

    path = tokenizer("byte_bpe_50k.json")
    folder = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    plain = Tokenizer.from_file(path)
    manifest = token_files.write_token_files(long, path, folder, end_id=2)
    for row in token_files.read_token_files(spark, folder, manifest).collect():
        text = {1: first, 2: second, 3: "short"}[row.doc_id]
        assert np.frombuffer(row.tokens, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids + [2]

    groups = {r.doc_id: r.component_id for r in jaccard_join.jaccard_components(long).collect()}
    assert groups == {1: 1, 2: 1, 3: 3}


def test_spark_addresses_of_object_stores():
    assert token_files.arrow_address("s3a://bucket/tokens") == "s3://bucket/tokens"
    assert token_files.arrow_address("file:///data/s3a://x") == "file:///data/s3a://x"


def _page_texts(spark, rows):
    return {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_marked_articles_stay_whole(spark):
    # made-up pages
    page = ("<html><head><title>t</title><body><nav><a>Menu {0}</a></nav><div class='sideBar'>s{0}</div>"
            "<article><h1>Title {0}</h1><h2>Ingredients</h2><p class='related-work'>See {0}</p>"
            "<p class='share'>Share this page</p><div class='related'>More {0}</div><p>One &amp; two{0}<br>three"
            "<p>Four <b>five</b></p><div id='comments'><p>nice {0}</p></div></article><footer>f</footer></body></html>")
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(8)]
    rows += [(90, None, None), (91, "https://b.example", ""), (92, "https://b.example", "<p>Only   text"),
             (93, "https://b.example", page.format(93))]
    got = _page_texts(spark, rows)
    whole = "Title {0}\n\nIngredients\n\nSee {0}\n\n{1}One & two{0} three\n\nFour five"
    assert got[3] == whole.format(3, "")  # the pages show that the element named "share" is constant
    assert got[93] == whole.format(93, "Share this page\n\n")  # one page alone shows no template
    assert (got[90], got[91], got[92]) == ("", "", "Only text")


def test_comparing_pages_finds_menus_and_notices_without_names(spark):
    # made-up pages without article elements or telling class names; number 7 has a notice of its own
    page = ("<div><a>News {0}</a> <a>Sport {0}</a> <a>Weather {0}</a></div><div>{1}</div>"
            "<div><h1>Title {0}</h1><p>The story of day {0} begins.</p><h2>Background</h2>"
            "<p>It goes on {0} and on.</p>{2}</div><div>All rights reserved</div>")
    rows = [(i, "https://a.example/x", page.format(i, "Closed on Monday" if i == 7 else "We use your data",
                                                   "<p>An end that few have.</p>" if i < 3 else "")) for i in range(20)]
    rows += [(100 + i, "https://a.example/copy", rows[7][2]) for i in range(30)]  # copies count once
    got = _page_texts(spark, rows)
    story = "Title {0}\n\nThe story of day {0} begins.\n\nBackground\n\nIt goes on {0} and on."
    assert got[5] == story.format(5)
    assert got[2] == story.format(2) + "\n\nAn end that few have."
    assert got[7] == got[110] == "Closed on Monday\n\n" + story.format(7)
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_alignment_matches_a_plain_search():
    def plain(left, right):
        """The largest total size over all order-preserving matches of children, by trying them all."""
        if not left or not right:
            return 0
        best = max(plain(left[1:], right), plain(left, right[1:]))
        if left[0].kind == right[0].kind:
            best = max(best, min(left[0].size, right[0].size) + plain(left[1:], right[1:]))
        return best

    one = page_text.parse("<h1>a</h1><ul><li>1<li>2</ul><p>x</p><div><p>y</p></div>")
    other = page_text.parse("<ul><li>1</ul><div><p>y</p><p>z</p></div><h1>a</h1><p>x</p>")
    top = [(a, b) for a, b in page_text.align(one, other) if a in one.children]
    assert sum(min(a.size, b.size) for a, b in top) == plain(one.children, other.children)
    wide = page_text.parse("<p>x</p><i>y</i>" * 3000), page_text.parse("<i>y</i><b>z</b>" * 3000)
    assert sum(b.kind == wide[0].children[1].kind for _, b in page_text.align(*wide)) == 3000


@pytest.mark.parametrize("items", [30, 1500])
def test_a_moved_heading_costs_no_other_match(items):
    story = "<p>x</p><i>y</i>" * items
    one, other = page_text.parse(story + "<h3>t</h3>"), page_text.parse("<h3>t</h3>" + story)
    assert {(a.number, b.number) for a, b in page_text.align(one, other) if a in one.children} == {
        (a.number, b.number) for a, b in zip(one.children, other.children[1:])}


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    coded = corpus_pipeline.run(spark, root)
    assert 0 < coded.count() < docs.count()
    assert coded.join(docs, "doc_id", "left_anti").count() == 0
