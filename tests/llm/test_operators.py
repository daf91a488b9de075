"""Text operators against brute force, exact round trips and odd rows; all texts are made up for these tests."""

from __future__ import annotations

import os
import random
import time
from itertools import combinations

import numpy as np
import pytest

from ledgerflow.llm import (article_text, benchmark_passages, byte_pairs, chats, language, licences, near_copies, quality,
                            repeated_spans)

DOCS = "doc_id long, text string, bucket string, hashes int"


def _texts(seed: int, count: int = 40) -> list[tuple]:
    """Random word sequences with copies, edited copies, shared passages, nulls and empty texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    shared = [rng.choice(words) for _ in range(70)]
    texts = [None, "", "  \n ", "one", "one"]
    for _ in range(count):
        text = [rng.choice(words) for _ in range(rng.randint(5, 200))]
        if rng.random() < 0.3:
            text[3:3] = shared[rng.randint(0, 9):]
        if texts[-1] and rng.random() < 0.5:
            text = texts[-1].split()
            text[rng.randrange(len(text))] = "edited"
        texts.append(" ".join(text))
    return [(i * 3, text, None, i) for i, text in enumerate(texts)]


def test_near_copy_groups_equal_brute_force(spark):
    rows = _texts(1)
    sets = {i: {tuple(w[s:s + 3]) for s in range(max(1, len(w) - 2))} if (w := (t or "").split()) else set() for i, t, *_ in rows}
    group = {i: i for i in sets}
    for _ in rows:  # smallest labels spread over the links until they are stable
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, DOCS), shingle_words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_repeated_spans_equal_brute_force(spark):
    rows = _texts(2)
    first: dict[tuple, int] = {}
    for i, text, *_ in rows:
        words = (text or "").split()
        for s in range(len(words) - 19):
            first.setdefault(tuple(words[s:s + 20]), i)
    for r in repeated_spans.without_repeated_spans(spark.createDataFrame(rows, DOCS), window=20, carried=("bucket", "hashes")).collect():
        text = next(t for i, t, *_ in rows if i == r.doc_id)
        words = (text or "").split()
        cut = {s + k for s in range(len(words) - 19) if first[tuple(words[s:s + 20])] < r.doc_id for k in range(20)}
        assert (r.text or "").split() == [w for k, w in enumerate(words) if k not in cut]
        assert sum(s.end - s.start for s in r.spans) == len(cut) and r.n_words == len(words) and r.carried.hashes * 3 == r.doc_id


def test_benchmark_passages_in_any_case_and_spacing(spark):
    items = spark.createDataFrame([(1, "a b c d"), (2, "x"), (3, None), (4, "!!"), (5, "c d e f g")], "item_id int, text string")
    docs = spark.createDataFrame([(1, "z A-b  C d, e"), (2, "X xx x"), (3, None), (4, "b c d"), (5, "c d e f g")], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r.items) for r in benchmark_passages.benchmark_passages(docs, items, window=4).collect()}
    assert found == {1: (6, [(1, 5)], ["1"]), 2: (3, [(0, 1), (2, 3)], ["2"]), 3: (0, [], []), 4: (3, [], []), 5: (5, [(0, 5)], ["5"])}


def test_encoding_equals_the_public_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    texts = [None, "", "Hello, it's 2024!", "ΣΑΣ ÉCOLE é", "a<|endoftext|>b", "x" * 3000, "the the thereof\n\tunseenwordzz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in byte_pairs.decode(byte_pairs.encode(docs, path), path).collect():
        ids = reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == reference.decode(ids, skip_special_tokens=False)


def test_articles_and_differenced_pages(spark):
    marked = '<html><nav>Menu</nav><article><h1>T &amp; U</h1><p>One<b>two</b>\n three<br>four</p><div class="ad">buy</div></article><p>out</p>'
    pages = [(1, "http://h/a", marked), (2, "http://h/b/1", "<p>Menu<p>first<p>End"), (3, "http://h/b/2", "<p>Menu<p>second<p>End"), (4, "http://g/", "<p>alone"),
             (5, None, None)]
    found = article_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {1: "T & U Onetwo three four", 2: "first", 3: "second", 4: "alone", 5: ""}


def test_pages_with_a_marked_article_are_differenced_too(spark):
    page = "<div>Home</div><article><p>{}<p>copied</article><div>End</div>"
    pages = [(1, "http://h/a", page.format("one")), (2, "http://h/b", page.format("two")), (3, "http://h/c", "<p>Home<p>three<p>End")]
    found = article_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: (r.text, r.n_shared) for r in found.collect()} == {1: ("one copied", 1), 2: ("two copied", 1), 3: ("Home three End", 0)}


def test_only_maximal_chats_are_rendered(spark):
    turns = [(1, 0, "user", "hi"), (1, 1, "bot", "yes"), (2, 0, "user", "hi"), (2, 1, "bot", "yes"), (2, 2, "user", "more <|end|>"), (3, 0, "user", "hi"), (3, 0, "user", "hi"),
             (4, 0, "user", "other"), (5, 0, "user", "other"), (6, None, None, None), (None, 0, "user", "lost")]
    found = {r.conv_id: r for r in chats.maximal_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {2, 4, 6} and found[2].n_turns == 3 and found[2].text.endswith("<|user|>\nmore < |end|>\n<|end|>")


def test_languages_follow_the_text_and_texts_without_letters_have_none(spark):
    english, german = "the cat and the other thing with that ", "der hund und die andere sache mit dem "
    train = spark.createDataFrame([(english * 3, "en"), (german * 3, "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = language.language_model(train, languages=("en", "de"))
    texts = spark.createDataFrame([(1, english), (2, german), (3, "123 $$"), (4, None)], "doc_id long, text string")
    found = {r.id: r.language for r in language.identify_language(texts, model, languages=("en", "de")).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_licence_notices_with_small_changes(spark):
    docs = spark.createDataFrame([(1, "Text.\nLicensed under the Apache License Version 2.0"), (2, "no licence"), (3, None), (4, "All rights reserved. More text here.")],
                                 "doc_id long, text string")
    assert {r.doc_id: [n.licence for n in r.notices] for r in licences.licence_notices(docs).collect()} == {
        1: ["Apache-2.0"], 2: [], 3: [], 4: ["LicenseRef-reserved"]}


def test_quality_is_learnt_from_document_labels(spark):
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choice("aeiounrst") for _ in range(5)) + ("###" if i % 3 == 0 else "") for _ in range(150)), int(i % 3 != 0)) for i in range(150)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = quality.train_quality_model(docs.select("doc_id", "text"), docs.where("doc_id < 100").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, model).collect()}
    assert len(scores) == 152 and all((scores[i] > 0.5) == bool(label) for i, _, label in rows[100:])


def test_copies_of_copies_are_found_past_the_centre(spark):
    """A text too far from the centre of its bucket, but close to another text of that bucket."""
    original = [f"w{i}" for i in range(200)]

    def edited(*places: int) -> str:
        return " ".join("new" + word if i in places else word for i, word in enumerate(original))

    texts = spark.createDataFrame([(1, edited()), (2, edited(20, 50, 80)), (3, edited(20, 50, 80, 110, 140, 170)), (4, edited(5, 35, 65, 95, 125, 155))],
                                  "doc_id long, text string")
    members = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "class_id long")
    sets = near_copies._shingle_sets(members, texts, 3)
    stars = spark.createDataFrame([(1, 2, True), (1, 3, False), (1, 4, False)], "a long, b long, linked boolean")
    groups = spark.createDataFrame([(2, 1)], "node long, component long")
    found = near_copies._links_past_centres(stars, groups, sets, percent=85).collect()
    assert [sorted(link) for link in found] == [[2, 3]]


def test_links_in_a_crowded_bucket_do_not_depend_on_its_centres(spark, monkeypatch):
    """Excerpts of one text in one bucket: each of the first six is too far from all others, the last two are near copies."""
    rng = random.Random(7)
    texts = [(i, " ".join(f"p{p}w{k}" for p in range(40) if rng.random() < 0.65 for k in range(12))) for i in range(1, 8)]
    texts.append((8, texts[-1][1] + " edited"))
    members = spark.createDataFrame([(1, i, 10 - i) for i, _ in texts], "bucket long, class_id long, company long")
    monkeypatch.setattr(near_copies, "_shared_buckets", lambda classes: members)
    found = near_copies.near_copy_groups(spark.createDataFrame(texts, "doc_id long, text string"), shingle_words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: min(i, 7) for i, _ in texts}


def test_copies_of_copies_are_found_in_a_crowded_bucket(spark, monkeypatch):
    """Text 4 is close to text 3 only, which is in the centre's group through text 2 and not by itself."""
    edits = {1: range(0), 2: range(0, 5), 3: range(0, 8), 4: range(2, 10)}
    texts = [(i, " ".join(f"new{k}" if k % 20 == 10 and k // 20 in places else f"w{k}" for k in range(200))) for i, places in edits.items()]
    members = spark.createDataFrame([(1, 1, 9), (1, 2, 1), (1, 3, 1), (1, 4, 1), (2, 2, 1), (2, 3, 1)], "bucket long, class_id long, company long")
    monkeypatch.setattr(near_copies, "_shared_buckets", lambda classes: members)
    found = near_copies.near_copy_groups(spark.createDataFrame(texts, "doc_id long, text string"), shingle_words=3, percent=85, rounds=1).collect()
    assert {r.component_id for r in found} == {1}


@pytest.mark.parametrize("page, text", [
    ('<p class="notice">Text<p>Article', "Article"),
    ('<div><p class="notice">Text</div>Article', "Article"),
    ('<ul><li class="ad">buy<ul><li>this</ul><li>Article</ul>more', "Article more"),
    ('<div class="content no-sidebar"><p>Article</div>', "Article"),
    ('<main class="sidebar-left"><p>Article</main>', "Article"),
    ("<head><title>T</title><meta charset=utf-8><body><article>Article</article>", "Article"),
    ("<head><link rel=icon><p>Article", "Article"),
    ('<article><h2 id="social-history">Article</h2><section id="related-work">goes on</section><div class="related">no</div></article>',
     "Article goes on"),
    ('<div class="menu-open"><article>Article</article></div><div class="comments"><article>reply</article></div>', "Article"),
    ('<div class="ad"><div>buy</div>now</div>Article', "Article"),
])
def test_boilerplate_ends_before_the_article(page, text):
    assert " ".join(article_text.page_blocks(page)[1]) == text


@pytest.mark.parametrize("notice, licence", [
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
     "Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "GPL-2.0"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
     "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "AGPL-3.0"),
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution 3.0 International License.", None),
])
def test_licences_of_one_family_are_told_apart(notice, licence):
    found = licences.TemplateMatcher(licences.TEMPLATES, 0.8).notices(notice)
    assert [name for name, *_ in found] == [licence] * bool(licence)


@pytest.mark.parametrize("sign", ["", "# ", " * "])
def test_wrapped_licence_notices_are_found(sign):
    lines = ["Copyright 2020 The Authors", "Redistribution and use in source and binary forms, with or without", "modification, are permitted provided that the following conditions are met:",
             "1. Redistributions of source code must retain the above copyright notice.", "", "import os"]
    found = licences.TemplateMatcher(licences.TEMPLATES, 0.8).notices("\n".join(sign + line for line in lines))
    assert [name for name, *_ in found] == ["BSD-3-Clause"]


def test_deeply_nested_wrappers_are_read_once():
    """Twice the depth may take about twice the time, not four times; the bound leaves room for a busy machine."""
    page = '<div class="ad">' * 20_000 + "<article>Text</article>" + "</div>" * 20_000
    start = time.monotonic()
    assert article_text.page_blocks(page) == (True, ["Text"])
    assert time.monotonic() - start < 10


def test_shared_blocks_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(200):
        one, other = (rng.sample("abcdefgh", rng.randint(0, 8)) for _ in range(2))
        longest = max(n for n in range(9) for kept in combinations(one, n) if is_subsequence(kept, other))
        rest = article_text.unshared(one, other)
        shared = [block for block in one if block not in rest]
        assert is_subsequence(rest, one) and is_subsequence(shared, other) and len(shared) == longest


def is_subsequence(blocks, of) -> bool:
    places = iter(of)
    return all(block in places for block in blocks)


def test_benchmark_read_in_several_passes_finds_the_same(spark, monkeypatch):
    """Rows that repeat an id or have none stay rows of their own, whatever the size of the benchmark."""
    docs = spark.createDataFrame([(1, "x a b c"), (1, "d e f y"), (None, "a b c d e f"), (None, None), (2, "")], "doc_id long, text string")
    items = spark.createDataFrame([(f"i{n}", text) for n, text in enumerate(["a b c", "d e f", "c d e", "q r s", "", None])], "item_id string, text string")

    def found():
        rows = benchmark_passages.benchmark_passages(docs, items, window=3).collect()
        return sorted((str(r.doc_id), r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in rows)

    once = found()
    assert [row[1:] for row in once if row[0] == "1"] == [(4, [(0, 3)], ["i1"]), (4, [(1, 4)], ["i0"])] and len(once) == 5
    monkeypatch.setattr(benchmark_passages, "PASS_BYTES", 4)
    assert found() == once


def test_training_reads_every_passage(spark):
    """Only the last of 40 passages tells good documents from poor ones."""
    rng = random.Random(2)
    filler = "plain words again " * 1800
    texts = [(i, filler + ("".join(rng.choice("zqxj#") for _ in range(800)) if i % 2 else "calm prose here " * 50)) for i in range(120)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 = 0 AS INT) AS quality")
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, quality.train_quality_model(docs, labels)).collect()}
    assert min(s for i, s in scores.items() if i % 2 == 0) > max(s for i, s in scores.items() if i % 2)
