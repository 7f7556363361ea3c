"""Text operators against brute force on small rows, odd ones included. All texts and credentials are made up for the tests."""

import hashlib
import random
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricetide.llm import (bpe, components, licences, near_dedup, packing, page_text, quality_model, quality_rules,
                           repeat_removal, secret_scan, vector_dedup)

ODD_TEXTS = [None, "", " \n\t ", "word", "It's  Ünï 漢字🎉 x\x1cy", "a" * 3000, "same text " * 40, "same text " * 40, "### $$ 12"]


def random_words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i if i != 3 else None, text, "clash") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_encoding_equals_the_whole_text_also_in_pieces(odd):
    tokenizer = bpe.load_tokenizer(bpe.vocabulary_path())
    expected = Counter(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in ODD_TEXTS)
    for piece_chars in (150, 100_000):
        got = bpe.decode_ids(bpe.encode_texts(odd, "doc_id", "text", piece_chars=piece_chars)).collect()
        assert Counter(tuple(r.ids) for r in got) == expected
        assert all(r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False) for r in got)


def test_digests_are_those_of_the_ids_and_the_decoded_text(odd):
    tokenizer = bpe.load_tokenizer(bpe.vocabulary_path())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = Counter()
    for text in ODD_TEXTS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[len(ids), digest(" ".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False))] += 1
    for piece_chars in (150, 100_000):
        assert Counter(tuple(r)[1:] for r in bpe.digest_texts(odd, "doc_id", "text", piece_chars=piece_chars).collect()) == expected


def test_main_text_is_the_article():
    page = ("<html><head><title>t</title></head><body><nav><ul><li><a>menu one</a></li></ul></nav><div class='ad'>buy this</div>"
            "<article><h1>Head</h1><p>First &amp; <b>second</b><br>line</p><script>x('</p>')</script><p>Last</p></article>"
            "<footer>the end of it</footer></body></html>")
    weights = page_text.learn_weights([page] * 3)
    assert page_text.main_text(page, weights) == "Head\nFirst & second line\nLast"
    assert page_text.main_text("", weights) == "" and page_text.main_text("<p>", weights) == ""


def test_inner_elements_do_not_cut_an_article():
    plain = "<body><div>menu</div><article><p>text</p></article><div>imprint</div></body>"
    weights = page_text.learn_weights([plain] * 600)
    page = ("<body><div>menu</div><article><p>First part</p><div>in a box</div><div class='ad'>buy this</div><p>Last part</p></article>"
            "<div>imprint</div></body>")
    assert page_text.main_text(page, weights) == "First part\nin a box\nLast part"
    advert = "<div>menu</div><p>First part</p><div class='ad'>buy this</div><p>Last part of it</p><div>imprint</div>"
    assert page_text.main_text(advert, weights) == "First part\nLast part of it"


def test_the_scan_finds_the_text_where_no_name_tells():
    rng = random.Random(7)
    words = lambda n: " ".join(random_words(rng, n))
    menu = "".join(f"<li><a href='/{i}'>item {i}</a></li>" for i in range(8))
    marked = [f"<body><nav><ul>{menu}</ul></nav><div class='ad'>{words(6)}</div><article><h1>{words(4)}</h1><p>{words(40)}</p></article>"
              f"<footer>{words(8)}</footer></body>" for _ in range(300)]
    weights = page_text.learn_weights(marked)
    head, first, last = words(5), words(60), words(12)
    page = (f"<body><div><ul>{menu}</ul></div><div><h1>{head}</h1><p>{first}</p><div class='ad'>buy this</div><p>{last}</p></div>"
            f"<div>{words(8)}</div></body>")
    expected = "\n".join([head, first, last])
    assert page_text.main_text(page, weights) == expected
    assert page_text.main_text(page, dict.fromkeys(weights, 0.0)) != expected


def test_tag_weights_come_from_all_pages(spark):
    first = "<body><div>menu</div><article><p>text</p></article></body>"
    later = "<body><ARTICLE><div>text</div></ARTICLE></body>"
    pages = spark.createDataFrame([(first,)] * 600 + [(later,)] * 600 + [(None,), ("<p>no article",)], "html string").coalesce(1)
    weights = page_text.weights_from(pages, "html")
    assert weights == page_text.learn_weights([first] * 600 + [later] * 600) and weights["div"] > -2


def test_packing_has_no_gap_and_loses_nothing(spark, odd):
    placed = packing.pack(packing.cut_pieces(odd, "doc_id", "text", capacity=64), 64, group_pieces=5).collect()
    assert sum(r.length for r in placed) == sum(r.length for r in packing.cut_pieces(odd, "doc_id", "text", capacity=64).collect())
    by_sequence = {}
    for r in placed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for members in by_sequence.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 64


def test_pieces_that_fit_no_other_end_the_rounds(spark):
    rows = [(i, 0, 0, 33 + i % 9, i) for i in range(200)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    placed = packing.pack(pieces, 64, group_pieces=10).collect()
    assert len({r.sequence_id for r in placed}) == 200 and sorted(r.doc_id for r in placed) == list(range(200))
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_exchanges_empty_a_sequence():
    lengths = np.array([6, 5, 4, 4, 3, 2])
    start = [[0, 2], [1, 3], [4, 5]]
    assert len(packing.improve(start, lengths, 12)) == 2


def test_weak_parts_count_only_near_what_completes_them(spark):
    key, access, url = "k" * 20 + "A1" * 10, "AKIA" + "Z9" * 8, "https://store.example.com/x"
    texts = [f"{access} {key} {url}", f"{key} {url}", f"{access} {'- ' * 600}{key}", None, "password: short", "token=abcdefghijklm"]
    rows = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "id", "text").collect()
    kinds = {r.id: [secret_scan.KINDS[s.kind] for s in r.spans] for r in rows}
    assert kinds == {0: ["access", "key", "endpoint"], 1: [], 2: ["access"], 3: [], 4: [], 5: ["assign"]}


def test_identifiers_and_endpoints_are_linked_with_secrets(spark):
    secret, key, database = "password=abcdefghijkl", "k" * 20 + "A1" * 10, "postgres://db.example.com:5432/sales"
    far = " - " * 300
    texts = [f"{database} {secret}", f"{database}{far}{secret}", f"client_id: web-17, {secret}", f"client_id: web-17{far}{secret}",
             f"user_name = 'jo' and {key}", "client_id: web-17", f"client_id: web-17 {database}", f"account_id=77 {key} {database}",
             f"account_id=77 {'/usr/share' * 5}"]
    rows = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "id", "text").collect()
    found = {r.id: [(secret_scan.KINDS[s.kind], texts[r.id][s.start:s.end]) for s in r.spans] for r in rows}
    assign = ("assign", secret)
    assert found == {0: [("endpoint", database), assign], 1: [assign], 2: [("identifier", "client_id: web-17"), assign], 3: [assign],
                     4: [("identifier", "user_name = 'jo"), ("key", key)], 5: [], 6: [],
                     7: [("identifier", "account_id=77"), ("key", key), ("endpoint", database)], 8: []}


def test_linking_equals_comparing_all_pairs(spark):
    rng = random.Random(8)
    spans = []
    for row in range(40):
        for _ in range(rng.randrange(2, 12)):
            start = rng.randrange(400)
            spans.append((row, rng.randrange(6), start, start + rng.randrange(1, 30)))
    spans = sorted(set(spans))
    got = secret_scan.linked_spans(spark.createDataFrame(spans, "row long, kind int, start int, end int"), reach=50).collect()

    def near(span, kinds):
        # Parts in the same tile of 50 characters are near; others if the gap between them is at most 50.
        return any(o[0] == span[0] and o[1] in kinds and (o[2] // 50 == span[2] // 50
                   or (span[2] - o[3] <= 50 if o[2] < span[2] else o[2] - span[3] <= 50)) for o in spans)

    expected = {s for s in spans if s[1] == 3 and near(s, {1, 5}) or s[1] == 5 and near(s, {0, 3})
                or s[1] == 4 and (near(s, {0}) or near(s, {1, 5}) and near(s, {3}))}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((6, 16))
    vectors = [(base[i % 6] + rng.standard_normal(16) * 0.05).tolist() for i in range(60)] + [[0.0] * 16, [float("nan")] * 16, None, []]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    got = vector_dedup.link_vectors(spark.createDataFrame(rows, "id long, v array<float>, l int"), "id", "v", "l", block_rows=4)
    got = {r.id: (r.n_links, r.component_id) for r in got.collect()}
    unit = np.array(vectors[:60]) / np.linalg.norm(vectors[:60], axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(60)[:, None] % 2 == np.arange(60) % 2)
    assert [got[i][0] for i in range(60)] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i] == (0, i) for i in range(60, 64))


@pytest.mark.parametrize("task_links", [7, 500_000])
def test_components_of_a_long_path(spark, monkeypatch, task_links):
    monkeypatch.setattr(components, "TASK_LINKS", task_links)
    edges = [(i, i + 1) for i in range(30)] + [(100, 101), (5, 5)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long").repartition(9)).collect()
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert {r.node: r.component for r in got} == {**dict.fromkeys(range(31), 0), 100: 100, 101: 100}


def test_counts_and_empty_table_of_the_quality_rules(spark, odd):
    assert quality_rules.text_counts("a b c d e\na b c d e\n# x")[:5] == (12, 12, 1, 1, 10)
    judged = quality_rules.judge_documents(odd, "text", ["ids"]).collect()
    assert len(judged) == len(ODD_TEXTS) and not any(r.kept for r in judged if r.n_words < 10)
    assert quality_rules.judge_documents(odd.limit(0), "text", ["ids"]).count() == 0


def test_one_repeated_sentence_does_not_reject_a_text(spark):
    rng = random.Random(5)
    texts = [" ".join(random_words(rng, 150)) for _ in range(300)]
    sentence = " ".join(random_words(rng, 12))
    texts.append(" ".join([sentence, *random_words(rng, 126), sentence]))
    texts.append(" ".join(w + "#$" for w in random_words(rng, 150)))
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "id int, text string, lang string")
    judged = {r.row.id: r for r in quality_rules.judge_documents(df, "text", ["lang"]).collect()}
    assert judged[300].n_repeat_words == 24 and judged[300].kept and not judged[301].kept


def test_a_small_source_has_an_estimate_of_its_own(spark):
    rng = random.Random(9)
    letters = str.maketrans("0123456789", "abcdefghij")
    plain = lambda: " ".join(random_words(rng, 150)).translate(letters)
    shouted = lambda: plain().upper()
    texts = [(plain(), "en", "news") for _ in range(400)] + [(shouted(), "en", "telegrams") for _ in range(150)]
    texts += [(shouted(), "en", "news"), (shouted(), "en", "lone"), (plain(), "en", None), (plain(), None, None)]
    df = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "id int, text string, lang string, source string")
    kept = {r.row.id: r.kept for r in quality_rules.judge_documents(df, "text", ["lang", "source"]).collect()}
    assert len(kept) == len(texts) and all(kept[i] for i in range(550))
    assert not kept[550] and kept[552] and kept[553]


def test_repeats_equal_brute_force(spark):
    rng = random.Random(2)
    shared = " ".join(random_words(rng, 40))
    texts = [" ".join(random_words(rng, 60)) + (shared[i:] if i % 2 else "") for i in range(12)] + ODD_TEXTS
    counts = Counter(t.encode()[i:i + 50] for t in texts if t for i in range(len(t.encode()) - 49))
    got = repeat_removal.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "text", length=50)
    for r in got.collect():
        data = (texts[r.row.id] or "").encode()
        covered = {j for i in range(len(data) - 49) if counts[data[i:i + 50]] > 1 for j in range(i, i + 50)}
        assert (r.n_bytes, r.n_removed) == (len(data), len(covered))


def test_copies_of_a_text_add_no_suffixes():
    text = " ".join(random_words(random.Random(6), 60))
    hits = [{"hash": int(h), "place": int(at << 16 | at - first << 8 | at - last)}
            for h, at, first, last in repeat_removal.find_anchors(text.encode(), 50)]

    def suffixes(copies):
        batch = pa.RecordBatch.from_pylist([{"node": 7, "text": text, "hits": hits}] * copies)
        return sum(len(row["numbers"]) // 56 for run in repeat_removal._runs(iter([batch, batch]), 1, 50) for row in run.to_pylist())

    assert suffixes(1) == suffixes(500) == len(hits)
    one = pa.RecordBatch.from_pylist([{"node": 7, "text": text}])
    assert sum(b.num_rows for b in repeat_removal._anchor_rows(iter([one] * 30), 50)) == len(hits)


def test_near_copies_are_grouped_and_others_stay(spark):
    rng = random.Random(3)
    words = random_words(rng, 300, 5000)
    changed = words[:100] + ["new"] + words[101:]
    texts = [" ".join(words), " ".join(changed), " ".join(random_words(rng, 300, 5000)), *ODD_TEXTS]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.id: r.component_id for r in near_dedup.document_groups(docs, "doc_id", "text").collect()}
    assert got[1] == 0 and got[2] == 2 and got[10] == got[9]
    kept = near_dedup.drop_near_copies(docs, "doc_id", "text")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(got.values())


def test_model_separates_held_out_texts(spark):
    rng = random.Random(4)
    text = lambda good: " ".join(w + ("" if good else "###") for w in random_words(rng, 50))
    rows = [(i, text(i % 4 != 0), int(i % 4 != 0)) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_model.fit_on(df.drop("quality"), df.drop("text"), "doc_id", "text", "quality", F.expr("id < 600"))
    scores = {r.id: r.score for r in quality_model.score_texts(df, "doc_id", "text", model).collect()}
    assert np.mean([(scores[i] >= 0.3) == bool(good) for i, _, good in rows[600:]]) > 0.95


def test_licences_come_from_the_nearest_directory(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x", "text"), (3, "a/b/LICENSE", "Licensed under CC BY-NC 4.0."),
            (4, "z/y", None), (5, None, "x"), (6, "a/q", "Licensed under the Apache License, Version 2.0.")]
    got = licences.find_licences(spark.createDataFrame(rows, "id int, p string, t string"), "id", "p", "t").collect()
    assert {r.id: r.licence for r in got} == {1: "MIT", 2: "CC-BY-NC-4.0", 3: "CC-BY-NC-4.0", 4: None, 5: None, 6: "Apache-2.0"}


GNU_NOTICE = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
              "Free Software Foundation; either version {} of the License, or (at your option) any later version.\n\n"
              "You should have received a copy of the GNU {} along with this program.")
NOTICES = [
    ("GPL-2.0", GNU_NOTICE.format("program", "General Public License", "2", "General Public License")),
    ("GPL-3.0", GNU_NOTICE.format("program", "General Public License", "3", "General Public License")),
    ("LGPL-2.1", GNU_NOTICE.format("library", "Lesser General Public License", "2.1", "Lesser General Public License")),
    ("LGPL-3.0", GNU_NOTICE.format("library", "Lesser General Public License", "3", "Lesser General Public License")),
    ("AGPL-3.0", GNU_NOTICE.format("program", "Affero General Public License", "3", "Affero General Public License")),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "Licensed under the GPLv2."), ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-or-later"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Copyright (c) 2020 Jo Doe\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software "
            'and associated documentation files (the "Software"), to deal in the Software without restriction, including without '
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
            "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", 'Copyright 2020 Jo Doe. All rights reserved.\nLicensed under the Apache License, Version 2.0 (the "License"); you may '
                   "not use this file except in compliance with the License."),
    ("BSD-3-Clause", "Copyright (c) 2020, Jo Doe. All rights reserved.\n\nRedistribution and use in source and binary forms, with or "
                     "without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Proprietary", "All rights reserved."), ("Proprietary", "Copyright (c) 2020 Jo Doe. All rights reserved."),
    (None, "The driver had no licence with them when the police stopped the car."),
]


@pytest.mark.parametrize("name, notice", NOTICES)
def test_common_notices_name_their_licence(name, notice):
    assert licences.own_licence("Some text.\n" + notice.replace("\n", " ") + "\nmore text")[0] == name
    for width in range(30, 100, 5):
        lines = [line for part in notice.split("\n") for line in textwrap.wrap(part, width) or [""]]
        assert licences.own_licence("\n".join(f"# {line}".rstrip() for line in lines))[0] == name, width
