"""Periodic runs against a direct search over all periods."""

import random
import re

import numpy as np
import pytest

from retail_spark.llm.periodic_runs import collapse_runs, periodic_runs


def all_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end + period - start >= least:
                found.setdefault((start, end + period), period)
            start = end + 1
    return [(a, b - a, p) for (a, b), p in sorted(found.items(), key=lambda x: (x[0][0], x[1]))]


def invented(rng):
    """Words with runs inside runs: nested powers, their neighbours and single changes."""
    letters = rng.choice(["ab", "abc", "abcdefgh", "abcdefghijklmnopqrstuvwxyz"])
    text = [rng.choice(letters) for _ in range(rng.randrange(1, 12))]
    for _ in range(rng.randrange(1, 7)):
        kind = rng.random()
        if kind < 0.5:
            text = text * rng.randrange(2, 5) + text[: rng.randrange(len(text))]
        elif kind < 0.7:
            text[rng.randrange(len(text))] = rng.choice(letters)
        else:
            text = [rng.choice(letters) for _ in range(rng.randrange(30))] + text + text[rng.randrange(len(text)) :]
        text = text[: rng.choice([150, 400, 900])]
    return text


@pytest.mark.parametrize("seed", range(8))
def test_finds_every_run(seed):
    rng = random.Random(seed)
    texts = [invented(rng) for _ in range(60)] + [[], ["x"]]
    values = {x: np.random.default_rng(ord(x)).integers(1 << 62) for x in "abcdefghijklmnopqrstuvwxyz"}
    words = np.array([values[x] for t in texts for x in t], np.uint64)
    found = periodic_runs(words, np.cumsum([0, *map(len, texts)]))
    for i, text in enumerate(texts):
        runs = [tuple(x) for x in found[found[:, 0] == i][:, 1:].tolist()]
        assert sorted(runs, key=lambda x: (x[0], x[2])) == all_runs(text, 4), " ".join(text)


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "Ha ha " * 9, "no run here", "long " * 60_000, "é " * 11, "é\t" * 12]
    texts += ["".join(x + rng.choice([" ", "  ", "\n"]) for x in invented(rng)) for _ in range(60)]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "a b " * 6, 0), (3, texts[3], 0)]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(r"[^ \t-\r]+", "a b " * 6 if row.doc_id is None else texts[row.doc_id] or "")
        runs = [(0, 60_000, 1)] if row.doc_id == 5 else all_runs(words, 12)
        assert [tuple(x) for x in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_empty_table(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
