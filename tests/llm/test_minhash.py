"""MinHash near-duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from retail_spark.llm import minhash
from retail_spark.llm.minhash import fewest_equal, linked_sets, minhash_duplicates


def shingles(text, size):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def all_pairs(sets, percent):
    root = {x: x for x in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root[a], root[b]))
                root = {k: x if v == y else v for k, v in root.items()}
    return root


def invented(rng, families, words):
    """Families of texts that differ from each other by a few words."""
    texts = []
    for _ in range(families):
        text = [rng.choice(words) for _ in range(rng.choice([1, 2, 4, 6, 9, 30, 120, 500]))]
        for _ in range(rng.choice([1, 2, 12])):
            text = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, len(text) // 40])):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text).upper() if rng.random() < 0.3 else "\n".join(text))
    return texts


@pytest.mark.parametrize(("size", "block"), [(2, 1_000_000), (2, 5000), (5, 1_000_000)])
def test_classes_equal_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    rng = random.Random(size)
    texts = invented(rng, 25, [f"w{i}" for i in range(80)])
    base = [f"v{i}" for i in range(200)]
    # A chain of many near copies fills several of the small blocks.
    texts += [" ".join(base[i : i + 150]) for i in range(50)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(900, None, ""), (901, "", ""), (902, " \t", ""), (903, "long " * 60_000, "")]
    sets = {i: shingles(t, size) for i, t, _ in rows}
    found = minhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string, key string"), size).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(x) for i, x in sets.items()}
    assert {r.doc_id: r.component_id for r in found} == all_pairs(sets, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_sets_near_the_limit():
    rng = np.random.default_rng(5)
    common = rng.integers(1, 1 << 62, 100, dtype=np.uint64)
    sets = [np.unique(np.append(rng.choice(common, rng.integers(60, 100), replace=False), rng.integers(1, 1 << 62, rng.integers(0, 25), dtype=np.uint64))) for _ in range(300)]
    bounds = np.cumsum([0, *map(len, sets)])
    root = linked_sets(np.concatenate(sets), bounds, np.arange(len(sets)), 80, 1e-9)
    expected = all_pairs({i: frozenset(x.tolist()) for i, x in enumerate(sets)}, 80)
    assert 1 < len(set(expected.values())) < len(sets)
    assert all((root[i] == root[j]) == (expected[i] == expected[j]) for i in range(len(sets)) for j in range(i))


def test_fewer_agreements_are_asked_for_at_a_smaller_miss_probability():
    strict, loose = fewest_equal(80, 1e-3), fewest_equal(80, 1e-9)
    assert strict[0] == loose[0] == 0
    assert (strict >= loose).all() and strict[160] > loose[160] > 80
    assert 110 < strict[160] < 128


def test_repeated_ids_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    assert sorted(map(tuple, minhash_duplicates(frame, 2).collect())) == [(1, 3, 1, True), (2, 3, 1, False)]
    assert minhash_duplicates(frame.limit(0)).count() == 0
