"""The Jaccard join against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from retail_spark.llm import similarity
from retail_spark.llm.similarity import linked_sets, near_duplicates


def shingles(text, size):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def all_pairs(sets, percent):
    root = {x: x for x in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root[a], root[b]))
                root = {k: x if v == y else v for k, v in root.items()}
    return root


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_classes_equal_all_pairs(spark, size, percent):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(60)]
    documents = []
    for _ in range(25):
        text = [rng.choice(words) for _ in range(rng.choice([1, 3, 8, 30, 120, 700]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, len(text) // 50])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            documents.append((len(documents), " ".join(copy).upper() if rng.random() < 0.3 else "\n".join(copy)))
    documents += [(900, None), (901, ""), (902, " \t"), (903, "long " * 60_000)]
    sets = {i: shingles(text, size) for i, text in documents}
    frame = spark.createDataFrame([(*x, "x") for x in documents], "doc_id long, text string, key string")
    rows = near_duplicates(frame, size, percent).collect()
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(x) for i, x in sets.items()}
    assert {r.doc_id: r.component_id for r in rows} == all_pairs(sets, percent)
    assert len(rows) == len(documents)


def test_tree_search_equals_all_pairs():
    rng = np.random.default_rng(1)
    sets = {}
    for i in range(300):
        base = sets[int(rng.integers(i))] if i and rng.random() < 0.6 else set(rng.integers(0, 1 << 62, int(rng.integers(5, 400))).tolist())
        kept = [x for x in sorted(base) if rng.random() > 0.06]
        sets[i] = set(kept) | {int(rng.integers(1 << 62))}
    root = linked_sets([np.array(sorted(x), np.uint64) for x in sets.values()], 85)
    expected = all_pairs(sets, 85)
    assert {(i, j) for i in sets for j in sets if root[i] == root[j]} == {(i, j) for i in sets for j in sets if expected[i] == expected[j]}


def test_empty_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicates(frame).collect()] == [(1, 1, 1)]
    assert near_duplicates(frame.limit(0)).count() == 0


def test_signature_trees_lose_no_link_near_the_limit():
    rng = np.random.default_rng(5)
    common = rng.integers(1, 1 << 62, 100, dtype=np.uint64)
    sets = [np.unique(np.append(rng.choice(common, rng.integers(60, 100), replace=False), rng.integers(1, 1 << 62, rng.integers(0, 25), dtype=np.uint64))) for _ in range(300)]
    for percent in (80, 90):
        expected = list(range(len(sets)))
        for i, x in enumerate(sets):
            for j in range(i):
                shared = len(np.intersect1d(x, sets[j], assume_unique=True))
                if 100 * shared >= percent * (len(x) + len(sets[j]) - shared):
                    a, b = sorted((expected[i], expected[j]))
                    expected = [a if r == b else r for r in expected]
        assert len(set(expected)) > 1
        assert linked_sets(sets, percent).tolist() == expected


def test_long_chains_are_compared_band_by_band(spark, monkeypatch):
    # Each document shares a band with the next one only, so all are linked through each other.
    met = spark.createDataFrame([(i, 10, key, key) for key in range(1000) for i in (key, key + 1)], "id long, n long, key long, hub long")
    near = spark.createDataFrame([(i, 0) for i in range(1001)], "id long, component long")
    assert similarity._neighbour_groups(met, near).select("group").distinct().count() == 1
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 100)
    groups = similarity._neighbour_groups(met, near).groupBy("group").count()
    assert [r["count"] for r in groups.collect()] == [2] * 1000


@pytest.mark.parametrize("size", [3, 40])
def test_classes_do_not_depend_on_the_size_of_blocks(spark, monkeypatch, size):
    rng = random.Random(size)
    texts = [[f"w{rng.randrange(12)}" for _ in range(rng.randint(size, 2 * size))] for _ in range(20)]
    texts += [[*text[:at], *text[at + 1 :]] for text in texts for at in (0, len(text) - 1)]
    frame = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    expected = all_pairs({i: shingles(" ".join(text), 2) for i, text in enumerate(texts)}, 80)
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 10 * size)
    assert {r.doc_id: r.component_id for r in near_duplicates(frame, 2, 80).collect()} == expected
