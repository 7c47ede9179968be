"""The corpus operators against brute force, round trips and held-out rows, with nulls, blanks, copies and no rows at all."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from sentencepiece import SentencePieceProcessor

from tidewater.llm import decontamination, licenses, line_quality, main_text, pieces, repeated_spans, rules, secrets, simhash, trust
from tidewater.llm.common import words

SCHEMA = "doc_id bigint, text string, label string, component_id string"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeghilmnorst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: copies, near copies, a shared passage, blanks, nulls, repeated rows and one long text."""
    rng = random.Random(3)
    base = [_words(rng, 120) for _ in range(12)]
    shared = _words(rng, 60)
    texts = [*base, base[0], base[1].replace(" ", "\n", 3), base[2] + " end", f"{base[3]} {shared}", f"{shared} {base[4]}",
             "", " \n\t ", None, "one two", _words(rng, 20_000), f"{shared} {shared}"]
    out = [(i, t, "x", "clash") for i, t in enumerate(texts)]
    return [*out, out[5], (None, base[6], None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, rows, nothing):
    prints = [simhash.fingerprint(t) & (2**64 - 1) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], first[g]) for r, g in zip(rows, group))
    assert Counter((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()) == expected
    assert simhash.near_duplicates(nothing).count() == 0


def test_dense_fingerprints_stay_connected(spark):
    """A group of fingerprints that differ in any of 12 bits is one component."""
    prints = spark.range(4096).selectExpr("id * 65537 AS fingerprint")
    values = [r[0] for r in prints.collect()]
    links = simhash.near_fingerprints(prints).collect()
    up = {v: v for v in values}

    def root(v):
        while up[v] != v:
            v = up[v]
        return v

    for a, b in links:
        assert ((a ^ b) & (2**64 - 1)).bit_count() <= 4
        up[root(a)] = root(b)
    assert len({root(v) for v in values}) == 1
    assert len(links) < 64 * len(values)


def test_repeated_words_are_removed_exactly(docs, rows, nothing):
    tokens = [words(t) for _, t, *_ in rows]
    seen = Counter(tuple(t[i:i + 35]) for t in tokens for i in range(len(t) - 34))
    expected = Counter()
    for (doc_id, *_), t in zip(rows, tokens):
        gone = {j for i in range(len(t) - 34) if seen[tuple(t[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc_id, len(t), len(gone), b" ".join(w for i, w in enumerate(t) if i not in gone).decode()] += 1
    assert Counter(map(tuple, repeated_spans.remove_repeated(docs).collect())) == expected
    assert repeated_spans.remove_repeated(nothing).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_equal_the_library(vocabulary):
    sp = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(1)
    signs = "aabbcde \t\n▁  éß门梦ﬁ　😀\x00.,!!--==__##**abcdefghijklmnopqrstuvwxyztheine  "
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(4000)]
    texts += [c * n for c in (" ", "a", "=-", "\n", "▁") for n in range(30)]
    texts += ["".join(rng.choices(letters, k=n)) for letters in ("aehinrst", "abcdefghijklmnopqrstuvwxyz") for n in (500, 200_000)]
    for text, got in zip(texts, vocabulary.encode(texts, {})):
        ids = np.frombuffer(got, "<u4")
        expected = [sp.bos_id(), *sp.encode(text), sp.eos_id()]
        assert ids.tolist() == expected, text
        assert vocabulary.decode(ids) == sp.decode(expected), text


def test_documents_survive_encoding(docs, rows, nothing, vocabulary):
    encoded = pieces.encode_documents(docs, vocabulary)
    assert set(encoded.columns) == {"doc_id", "label", "component_id", "piece_ids", "n_tokens"}
    back = pieces.decode_documents(encoded, vocabulary).select("doc_id", "text").collect()
    assert Counter(map(tuple, back)) == Counter((r[0], r[1] or "") for r in rows)
    assert pieces.encode_documents(nothing, vocabulary).count() == 0


def test_rules_count_and_judge(docs, rows, nothing):
    def repeated(t, n=8):
        seen = Counter(tuple(t[i:i + n]) for i in range(len(t) - n + 1))
        return len({j for i in range(len(t) - n + 1) if seen[tuple(t[i:i + n])] > 1 for j in range(i, i + n)})

    got = rules.clean_documents(docs).collect()
    expected = Counter((r[0], len(words(r[1])), repeated(words(r[1]))) for r in rows)
    assert Counter((r["doc_id"], r["n_words"], r["n_repeat_words"]) for r in got) == expected
    assert rules.line_fails("Home | News | Sport | Contact") == "navigation"
    assert rules.line_fails("buy$$$ now!!! cheap###") == "punctuation"
    assert rules.line_fails("Please accept all cookies") == "boilerplate"
    assert rules.line_fails("An ordinary line of prose, as any text has it.") is None
    assert rules.clean_documents(nothing).count() == 0


def test_line_model_tells_good_from_bad_texts():
    rng = random.Random(5)
    bad = lambda: "\n".join(" ".join(w + rng.choice(["$$$", "***"]) for w in _words(rng, 12).split()) for _ in range(4))
    good = lambda: "\n".join(_words(rng, 14) + "." for _ in range(4))
    features, _, counts = line_quality.line_features([f() for _ in range(60) for f in (good, bad)])
    model = line_quality.fit_line_model(features, counts, np.tile([1, 0], 60))
    scores = line_quality.score_texts(model, [f() for _ in range(20) for f in (good, bad)])
    assert (scores[::2] > 0.9).all() and (scores[1::2] < 0.1).all()
    assert ((0 <= (odd := line_quality.score_texts(model, [None, "", "\n\n"]))) & (odd <= 1)).all()


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(2)
    counts = np.array([3, 1, 4])
    features = rng.normal(size=(8, line_quality.N_FEATURES)).astype(np.float32)
    model = line_quality.LineModel(rng.normal(size=line_quality.N_FEATURES) / 3, rng.normal(size=(2, 2)))
    found, _ = line_quality.forward_backward(model, features, counts)
    expected, at = [], 0
    for n in counts:
        score = features[at:at + n] @ model.weights
        total, good = 0.0, np.zeros(n)
        for labels in np.ndindex(*[2] * n):
            weight = np.exp(np.dot(labels, score) + sum(model.follow[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            good += weight * np.array(labels)
        expected += (good / total).tolist()
        at += n
    assert np.allclose(found, expected)


def test_benchmark_items_are_found(spark, docs, rows, nothing):
    items = spark.createDataFrame([(1, rows[3][1]), (2, " ".join(rows[4][1].split()[10:50]).upper() + "!"), (3, _words(random.Random(99), 40)),
                                   (4, None), (5, "..."), (6, " ".join(rows[21][1].split()[-30:]))], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_matches(docs, items).collect()}
    assert found == {(3, 1), (15, 1), (4, 2), (16, 2), (21, 6)}
    assert decontamination.benchmark_matches(nothing, items).count() == 0
    assert decontamination.benchmark_matches(docs, items.limit(0)).count() == 0


def test_items_with_swapped_halves_are_found(spark):
    """Also if another text has the same id, or none of them has one."""
    rng = random.Random(12)
    item = _words(rng, 50).split()
    swapped = " ".join([*_words(rng, 70).split(), *item[25:], *item[:25], *_words(rng, 70).split()])
    data = spark.createDataFrame([(1, swapped), (1, _words(rng, 200)), (None, swapped), (2, " ".join(item[:25]))], "doc_id int, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")
    found = {r["doc_id"]: (r["item_id"], r["start"], round(r["similarity"], 2)) for r in decontamination.benchmark_matches(data, items).collect()}
    assert found == {1: (7, 70, 0.84), None: (7, 70, 0.84)}


def test_secrets_of_every_kind(spark, nothing):
    """All keys here are made up for the test."""
    rng = random.Random(8)
    key = "".join(rng.choices("0123456789abcdef", k=40))
    name = "".join(rng.choices(secrets.ALPHABET[:62], k=38)) + "7a"
    ordinary = secrets.pair_counts([_words(rng, 1) for _ in range(5000)])
    ratio = secrets.log_ratio(secrets.pair_counts(secrets.random_strings(2000)), ordinary)
    text = f"é Token = \"{key}\" and AKIA{'Q7' * 8} or {name}, password: short"
    data = spark.createDataFrame([(1, text), (1, text), (2, None), (3, "")], "doc_id int, text string")
    first = next(r for r in secrets.scan_secrets(data, ratio).collect() if r["doc_id"] == 1)
    at = text.index("Token")
    base = [f"assign:{at}:{text.index(key) + 40}", f"hex:{text.index(key)}:{text.index(key) + 40}", f"access:{text.index('AKIA')}:{text.index('AKIA') + 20}"]
    assert first["spans"].split(",") == [*base, f"random:{text.index(name)}:{text.index(name) + 40}"]
    assert first["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(data, ratio).collect()}
    assert masked[2] is None and masked[1].count("[secret]") == 3 and key not in masked[1]
    assert secrets.scan_secrets(nothing, ratio).count() == 0


def test_main_text_of_made_up_pages():
    trees = main_text.train_page_model()
    page = ("<html><body><nav><ul><li><a href='/'>Home</a></ul></nav><div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1>"
            "<p>First <b>bold<br>line<p>Second&nbsp;one</p><script>var t='</p>'</script></article><aside><p>Related things</p></aside>"
            "<section class='comments'><p>Nice read</p></section><form><p>Sign up</p></form><footer>Imprint</footer></body></html>")
    assert main_text.page_texts([page, None, ""], trees) == ["A & B\nFirst bold line\nSecond one", "", ""]


def test_inline_adverts_go_and_other_inline_elements_stay():
    trees = main_text.train_page_model()
    page = "<html><body><nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>A title</h1><p>Some words %s and more.<p>The end.</article></body></html>"
    for advert in ("<span class='ad sponsored'>Buy <span>this</span> now</span>", "<ins class='adsbygoogle'>Cheap shoes</ins>", "<a id=ad-1 href='/x'><b>Offer</a>"):
        assert main_text.page_texts([page % advert], trees) == ["A title\nSome words and more.\nThe end."], advert
    for part in ("<span class='highlight'>kept</span>", "<a class='external' href='/x'>kept</a>", "<code class=python>kept</code>", "<em>kept</em>"):
        assert main_text.page_texts([page % part], trees) == ["A title\nSome words kept and more.\nThe end."], part


def test_distrust_reaches_hosts_at_the_end_of_a_long_chain(spark):
    names = [f"h{i}.net" for i in range(45)]
    links = spark.createDataFrame([*zip(names, names[1:]), (names[-1], "bad.com")], "source string, target string")
    seeds = spark.createDataFrame([("bad.com", 0, 1)], "host string, allowed int, blocked int")
    got = {r["host"]: (r["trust"], r["distrust"]) for r in trust.spread_trust(links, seeds).collect()}
    assert set(got) == {*names, "bad.com"}
    for i, name in enumerate(reversed(names)):
        assert got[name] == (0.0, pytest.approx(0.15 * 0.85 ** (i + 1), rel=1e-9))


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    pages = spark.createDataFrame([("http://GOOD.org/a",), ("https://bad.com/de/x?y",), ("http://near.net/p#q",), ("ftp://spam.net",), ("nowhere",), (None,)], "url string")
    links = spark.createDataFrame([("good.org", "near.net"), ("spam.net", "bad.com"), ("near.net", None)], "source string, target string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in trust.judge_urls(pages, links).collect()}
    assert got == {
        "http://GOOD.org/a": ("good.org", "/a", "org/", "allow"), "https://bad.com/de/x?y": ("bad.com", "/de/x", "com/de/", "block"),
        "http://near.net/p#q": ("near.net", "/p", None, "allow"), "ftp://spam.net": ("spam.net", "", None, "block"),
        "nowhere": ("", "", None, "allow"), None: ("", "", None, "allow")}


def test_links_are_read_from_the_pages(spark, tmp_path):
    """Made-up pages: links with and without a host, in comments, scripts and attributes, and a page that moves its base."""
    page = ("<!-- <a href='http://no.net/'> --><script>'<a href=http://no.net/>'</script><A title='a > b' data-href=http://no.net HREF=\"//Near.net/x?a=1&amp;b=2\">"
            "<a href='/own'><a href=' http://bad.com/de/ '><a name=x><a href=http://near.net>")
    moved = "<base href='//far.net/c/'><base href='http://no.net'><a href=d><a href='mailto:x@no.net'><a " + "x='1' " * 20_000 + "href='http://near.net'>"
    pages = spark.createDataFrame([("https://good.org/a/b", page), ("http://moved.org", moved), (None, page), ("http://empty.org", None)], "url string, html string")
    assert sorted(map(tuple, trust.page_links(pages).collect())) == [
        ("good.org", "bad.com"), ("good.org", "near.net"), ("good.org", "near.net"), ("moved.org", "far.net"), ("moved.org", "near.net")]
    rows = [(1, "http://good.org/a", "<a href='http://near.net/'>"), (2, "http://near.net/p", "<a href='/q'>"), (3, "http://spam.net/p", "<a href='http://bad.com/x'>"),
            (4, "http://bad.com/de/x", None), (5, None, "<a href='http://bad.com/x'>"), (6, "http://alone.net/", "")]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r["page_id"]: (r["rule"], r["verdict"], r["trust"]) for r in trust.page_verdicts(spark, str(tmp_path)).collect()}
    assert {k: v[:2] for k, v in got.items()} == {1: ("org/", "allow"), 2: (None, "allow"), 3: (None, "block"), 4: ("com/de/", "block"), 5: (None, "allow"), 6: (None, "allow")}
    assert got[2][2] == pytest.approx(0.15 * 0.85) and got[6][2] is None


def test_licences_pass_down_to_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "plain text"), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0"),
        ("a/y.py", "All rights reserved."), ("z.py", None), (None, "")], "path string, text string")
    got = {r["path"]: (r["license"], r["origin"]) for r in licenses.scan_licenses(files).collect()}
    assert got == {"a/LICENSE": ("MIT", "notice"), "a/b/c/x.py": ("Apache-2.0", "folder"), "a/b/COPYING": ("Apache-2.0", "notice"),
                   "a/y.py": ("proprietary", "notice"), "z.py": (None, None), None: (None, None)}


MIT = """The MIT License

Copyright (c) 2020 A. Person
All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""
BSD = """Copyright (c) 2019, A. Person. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

* Redistributions of source code must retain the above copyright notice, this
  list of conditions and the following disclaimer.

* Redistributions in binary form must reproduce the above copyright notice,
  this list of conditions and the following disclaimer in the documentation
  and/or other materials provided with the distribution.
%s
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY.
"""
BSD_NAMES = """
* Neither the name of the copyright holder nor the names of its
  contributors may be used to endorse or promote products derived from
  this software without specific prior written permission.
"""
GPL_HEADER = """%s A tool for tests
%s Copyright (C) 2021 A. Person
%s
%s This program is free software: you can redistribute it and/or modify
%s it under the terms of the GNU %sGeneral Public License as published by
%s the Free Software Foundation, either version %s of the License, or
%s (at your option) any later version.

start()
"""


def test_licence_texts_and_headers_are_named(spark):
    header = lambda mark, kind, version: GPL_HEADER % (*[mark] * 5, kind, mark, version, mark)
    rows = [("m/LICENSE", MIT, "clash"), ("m/LICENSE", MIT, "clash"), ("b/COPYING", BSD % BSD_NAMES, None), ("s/LICENSE.txt", BSD % "", None),
            ("b/x.c", f"/*\n{MIT}*/\nint x;", None), ("m/g.py", header("#", "", "3"), None), ("m/h.js", header("//", "Lesser ", "2.1"), None),
            ("m/i.py", "start()\n" + header("#", "", "3"), None), ("m/j.py", "x = 1\n# All rights reserved.", None)]
    files = spark.createDataFrame(rows, "path string, text string, license string")
    got = Counter((r["path"], r["license"], r["origin"]) for r in licenses.scan_licenses(files).collect())
    assert got == Counter([
        ("m/LICENSE", "MIT", "notice"), ("m/LICENSE", "MIT", "notice"), ("b/COPYING", "BSD-3-Clause", "notice"), ("s/LICENSE.txt", "BSD-2-Clause", "notice"),
        ("b/x.c", "MIT", "notice"), ("m/g.py", "GPL-3.0", "notice"), ("m/h.js", "LGPL-2.1", "notice"), ("m/i.py", "MIT", "folder"),
        ("m/j.py", "proprietary", "notice")])
    assert licenses.scan_licenses(files.limit(0)).count() == 0


def test_counted_strings_do_not_depend_on_blocks(spark, docs, nothing, monkeypatch):
    whole = secrets.ordinary_counts(docs)
    monkeypatch.setattr(secrets, "COUNTED_CHARS", 50)
    assert (secrets.ordinary_counts(docs.repartition(7)) == whole).all() and whole.sum() > 0
    assert secrets.ordinary_counts(nothing).sum() == 0


def test_keys_joined_to_words_are_found():
    """All keys here are made up for the test."""
    rng = random.Random(9)
    names = re.findall("[A-Za-z]{3,}", " ".join(f.__doc__ for f in (np.ndarray, np.einsum, np.linalg.svd, np.pad, np.quantile)))
    ordinary = secrets.pair_counts([*names, *secrets.compound_names(names)])
    ratio = secrets.log_ratio(secrets.pair_counts(secrets.random_strings(2000)), ordinary)
    path = "the/other/one/in/that/order/" * 3
    for letters in (secrets.ALPHABET[:62], secrets.ALPHABET[:52]):
        for _ in range(20):
            key, other = ("".join(rng.choices(letters, k=32)) for _ in range(2))
            text = f"see {path}{key}/{path}{other} there"
            found = [(a, b) for a, _, b, _ in secrets.find_secrets(text, ratio)]
            assert all(any(a <= text.index(k) and text.index(k) + 32 <= b for a, b in found) for k in (key, other)), text
    assert secrets.find_secrets(f"see {path} there", ratio) == []


def test_pages_without_a_body_tag_keep_their_text():
    trees = main_text.train_page_model()
    pages = ["Plain text & no tag", "One <b>bold</b> word<br>and <a href='/'>a link</a>", "", "  <br> "]
    assert main_text.page_texts(pages, trees) == ["Plain text & no tag", "One bold word and a link", "", ""]
    inside = "Loose text<article><h1>A</h1><p>Paragraph</p></article>and the rest"
    whole = main_text.parse(f"<html><head><title>Name</title></head><body>{inside}</body></html>")
    for page in (f"<title>Name</title>{inside}", f"<head><title>Name</title>{inside}", f"<head><title>Name</title></head><body>{inside[:40]}</body>{inside[40:]}"):
        nodes, found = main_text.parse(page)
        tags = [n.tag for n in nodes if n.tag not in ("head", "title")]
        assert tags == [n.tag for n in whole[0] if n.tag not in ("head", "title")]
        assert all(node for node, _, s, _ in found if s.strip())
    assert main_text.page_texts([f"<title>Name</title>{inside}"], trees) == main_text.page_texts([f"<head><title>Name</title></head><body>{inside}</body>"], trees)


def test_a_common_phrase_does_not_fill_one_bucket(spark, docs, rows):
    rng = random.Random(14)
    phrase, twice = _words(rng, 30), _words(rng, 8)
    texts = [f"{_words(rng, 20)} {phrase} {_words(rng, 20)}" for _ in range(300)] + [f"{_words(rng, 9)} {phrase} {twice}" for _ in range(2)]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    largest = 10_000
    large = repeated_spans._large_buckets(data, 35, 8, largest)
    sent = repeated_spans._send(data, 35, 8, large).where("lines IS NOT NULL").collect()
    sizes = Counter()
    for r in sent:
        sizes[r["bucket"], r["part"]] += len(zstandard.decompress(r["lines"]))
    assert large and max(sizes.values()) < 2 * largest
    removed = {r["doc_id"]: r["n_removed"] for r in repeated_spans.remove_repeated(data, largest=largest).collect()}
    assert removed == {i: 38 * (i >= 300) for i in range(302)}
    whole, divided = (Counter(map(tuple, repeated_spans.remove_repeated(docs, largest=n).collect())) for n in (1 << 40, 20_000))
    assert whole == divided


def test_windows_match_brute_force(spark):
    """Copies of items with changed words, at the start, inside and at the end of texts."""
    rng = random.Random(21)
    items = {i: _words(rng, rng.choice([12, 30, 50])).split() for i in range(6)}
    texts = {}
    for n in range(60):
        copy = list(items[n % 6])
        for _ in range(rng.randint(0, 1)):
            copy[rng.randrange(len(copy))] = "other"
        copy = copy[:len(copy) - rng.randint(0, 3)]
        texts[n] = [*_words(rng, rng.choice([0, 20])).split(), *copy, *_words(rng, rng.choice([0, 20])).split()]

    def best(text, item):
        grams = lambda t: [tuple(t[i:i + 5]) for i in range(len(t) - 4)]
        a, b = grams(text), Counter(grams(item))
        found = []
        for start in range(len(a)):
            w = Counter(a[start:start + b.total()])
            found.append((w & b).total() / (w | b).total())
        return max(found, default=0)

    expected = {(n, i): round(s, 6) for n, t in texts.items() for i, item in items.items() if (s := best(t, item)) >= 0.8}
    data = spark.createDataFrame([(n, " ".join(t)) for n, t in texts.items()], "doc_id int, text string")
    known = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id int, text string")
    got = {(r["doc_id"], r["item_id"]): round(r["similarity"], 6) for r in decontamination.benchmark_matches(data, known).collect()}
    assert len(expected) > 20 and got == expected


def test_time_for_many_keys_grows_with_their_number():
    """Keys made up for the test."""
    rng = random.Random(2)
    flat = np.zeros((len(secrets.ALPHABET) + 1,) * 2)
    text = " ".join(f"token={''.join(rng.choices('abcdef0123456789', k=32))}" for _ in range(100_000))
    assert len(secrets.find_secrets(text, flat)) == 200_000
