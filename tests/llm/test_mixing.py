"""Mixing sources: targets against a plain computation, totals near them, the same mix for any partitioning."""

import random

import pytest

from pricetide.llm import mixing


def shared_out(sizes, weights, share, most):
    """Targets by handing out words, and handing out again what is above a source's limit."""
    targets, left, free = dict.fromkeys(sizes, 0.0), sum(sizes.values()) * share, {s for s in sizes if weights.get(s, 0)}
    while left > 1e-9 and free:
        unit = left / sum(weights[s] for s in free)
        for s in list(free):
            targets[s] += unit * weights[s]
            if targets[s] >= most * sizes[s]:
                targets[s] = most * sizes[s]
                free.remove(s)
        left = sum(sizes.values()) * share - sum(targets.values())
    return targets


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(3)
    rows = [(n, " ".join(["w"] * rng.choice([0, 1, 7, 7, 30, rng.randrange(400)])), rng.choice(["a", "a", "a", "a", "b", "c", None]))
            for n in range(3000)]
    # Odd rows: a null id, null and blank texts, a very long text, a repeated row, a source without a word.
    return rows + [(None, "one two", "b"), (9001, None, "b"), (9002, " \n ", None), (9003, "w " * 5_000, "a"), (9004, "x y", "c"),
                   (9004, "x y", "c"), (9005, "", "empty")]


def test_mix_meets_its_targets_in_any_order(spark, documents):
    weights = {"a": 1.0, "b": 5.0, "c": 2.0, None: 1.0, "empty": 3.0}
    weighed = spark.createDataFrame(list(weights.items()), "source string, weight double")
    runs = []
    for partitions, rows in ((3, documents), (7, documents[::-1])):
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(partitions).selectExpr(
            "*", "1 as size", "2 as block", "3 as chance")
        mixed = mixing.mix_sources(docs, "doc_id", "text", "source", weighed, block_rows=500)
        runs.append(sorted(mixed.collect(), key=repr))
    assert runs[0] == runs[1] and len(runs[0]) == len(documents)
    sources = {row[0]: row[2] for row in documents}
    sizes = dict.fromkeys(weights, 0)
    for _, text, source in documents:
        sizes[source] += len((text or "").split())
    targets = shared_out(sizes, weights, 1.5, 2)
    taken = dict.fromkeys(weights, 0)
    for row in runs[0]:
        source = sources[row.id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source])
        assert row.taken in (0, row.size, 2 * row.size)
        taken[source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] for s in weights), (taken, targets)


def test_settling_keeps_words_and_documents():
    rng = random.Random(5)
    sizes = sorted((rng.randrange(1, 500) for _ in range(999)), reverse=True)
    open_before = [rng.random() for _ in sizes]
    after = mixing.settle(sizes, open_before, False, rng)
    assert sum(0 < c < 1 for c in after) <= 2
    assert sum(after) == pytest.approx(sum(open_before))
    assert sum(c * s for c, s in zip(after, sizes)) == pytest.approx(sum(c * s for c, s in zip(open_before, sizes)))
    settled = mixing.settle(sizes, open_before, True, rng)
    assert set(settled) <= {0.0, 1.0}


def test_chances_are_kept_on_average():
    sizes, runs, times = [900, 50, 5, 5, 1], 4000, [0.0] * 5
    for seed in range(runs):
        chance = random.Random(seed)
        for unit, settled in enumerate(mixing.settle(sizes, mixing.settle_large(sizes, 0.3, chance), False, chance)):
            times[unit] += settled / runs
    assert times == pytest.approx([0.3] * 5, abs=0.04)


def test_no_documents_give_an_empty_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(docs, "doc_id", "text", "source", docs.selectExpr("source", "1 as weight")).collect() == []
