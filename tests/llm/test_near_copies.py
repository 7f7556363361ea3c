"""Near copies that were edited are found, and those that an alignment accepts among real texts nearly all."""

import random
from collections import Counter

import numpy as np
import pytest

from pricetide.llm import near_dedup
from pricetide.llm.frames import roughly_in
from tests.support import data_dir


def plain_changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_pairs_are_accepted_as_by_a_full_alignment():
    rng = random.Random(1)
    for _ in range(300):
        a = [f"w{rng.randrange(12)}" for _ in range(rng.randrange(30))]
        b = [word if rng.random() > 0.12 else f"w{rng.randrange(12)}" for word in a if rng.random() > 0.06]
        got = near_dedup.near_copies(near_dedup.word_codes(" ".join(a)), near_dedup.word_codes(" ".join(b)))
        assert got == (plain_changes(a, b) <= int(0.2 * max(len(a), len(b)) + 1e-9))


def test_copies_with_changed_words_are_grouped(spark):
    rng, texts = random.Random(2), []
    for share in (0.02, 0.03, 0.05, 0.08):
        for _ in range(10):
            words = [f"w{rng.randrange(5000)}" for _ in range(400)]
            texts += [" ".join(words), " ".join(w if rng.random() > share else "new" for w in words)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.id: r.component_id for r in near_dedup.document_groups(docs, "doc_id", "text").collect()}
    assert sum(groups[i] == groups[i + 1] for i in range(0, len(texts), 2)) >= 39
    assert max(Counter(groups.values()).values()) == 2


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nine_in_ten_aligned_pairs_share_a_group(spark, scale):
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    groups = {r.id: r.component_id for r in near_dedup.document_groups(docs, "doc_id", "text").collect()}
    texts = {r.text: r.doc_id for r in docs.select("doc_id", "text").collect() if len((r.text or "").split()) >= 10}
    codes, ids = [near_dedup.word_codes(text) for text in texts], list(texts.values())
    vocabulary = np.unique(np.concatenate(codes))
    holds = np.zeros((len(ids), len(vocabulary)), np.float32)
    for row, words in zip(holds, codes):
        row[np.searchsorted(vocabulary, words)] = 1
    sizes = holds.sum(axis=1)
    close = np.argwhere(np.triu(holds @ holds.T >= 0.6 * np.maximum(sizes, sizes[:, None]), 1))
    aligned = [(a, b) for a, b in close if near_dedup.near_copies(codes[a], codes[b])]
    found = sum(groups[ids[a]] == groups[ids[b]] for a, b in aligned)
    assert len(aligned) > 50 and found >= 0.9 * len(aligned), (found, len(aligned))


def test_rough_filter_keeps_all_keys(spark):
    rows = spark.range(-20_000, 20_000).withColumnRenamed("id", "node").selectExpr("node", "'x' as text")
    keys = rows.filter("node % 50 = 0").select("node")
    got = {r.node for r in roughly_in(rows, "node", keys).collect()}
    assert {r.node for r in keys.collect()} <= got and len(got) < 1000
    assert roughly_in(rows, "node", keys.limit(0)).count() == 0
