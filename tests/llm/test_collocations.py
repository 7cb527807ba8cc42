"""Collocations against counts of all phrases in plain Python."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from retail_spark.llm import collocations as module
from retail_spark.llm.collocations import collocations


def brute_force(rows, max_words, min_count):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, max_words + 1):
                counts.update((lang, tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    often = {x: n for x, n in counts.items() if n >= min_count}
    inside = set()
    for (lang, words), n in often.items():
        for size in range(2, len(words)):
            inside |= {(lang, words[i : i + size]) for i in range(len(words) - size + 1) if often[lang, words[i : i + size]] == n}
    out = set()
    for (lang, words), a in often.items():
        if len(words) > 1 and (lang, words) not in inside:
            cuts = []
            for k in range(1, len(words)):
                left, right = counts[lang, words[:k]], counts[lang, words[k:]]
                cuts.append((1000 * a * totals[lang] // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            out.add((lang, " ".join(words), a, left, right, totals[lang], score))
    return out


@pytest.mark.parametrize(("max_words", "min_count"), [(5, 8), (3, 5), (2, 20)])
def test_equals_counts_of_all_phrases(spark, max_words, min_count):
    rng = random.Random(max_words)
    words = ["Salt", "and", "PEPPER", "über", "the", "sea", "x'y", "a", "b", "Ünder", "𝛼"]
    phrases = ["salt and pepper", "the  sea\tsalt", "a b a b a b", "over the deep blue sea again", "once, twice"]
    rows = [(None, None), ("en", ""), ("en", " \t .,\n"), ("en", "a " * 3000), ("", "a b. a b")]
    for i in range(300):
        parts = [rng.choice(phrases) if rng.random() < 0.3 else rng.choice(words) + str(rng.choice(["", "", i])) for _ in range(rng.randrange(30))]
        rows.append((rng.choice(["en", "de", None]), "".join(x + rng.choice([" ", " ", "  ", "\t", ". ", "\n", " ; "]) for x in parts)))
    rows += rows[:40]
    frame = spark.createDataFrame([(*x, 1) for x in rows], "lang string, text string, phrase int")
    found = {tuple(r) for r in collocations(frame, max_words, min_count).collect()}
    assert found == brute_force(rows, max_words, min_count)
    assert len(found) > 3


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_rare_phrases_of_frequent_parts_are_not_written_out(spark, monkeypatch):
    """All triples of four words are frequent here, all longer phrases rare."""
    found = []
    monkeypatch.setattr(module, "checkpointed", lambda frame: found.append(frame) or frame)
    rng = random.Random(3)
    text = " ".join(rng.choice("abcd") for _ in range(4000))
    collocations(spark.createDataFrame([("en", text)], "lang string, text string"), min_count=40)
    assert max(len(r.phrase.split()) for r in found[0].collect()) == 3


def test_a_task_writes_a_repeated_phrase_once():
    def batch(phrases):
        return pa.record_batch([pa.array(["en"] * len(phrases)), pa.array(phrases), pa.array([2] * len(phrases))], ["lang", "phrase", "n"])

    merged = [row for part in module._merged(iter([batch(["a b", "c"])] * 50), most=10) for row in part.to_pylist()]
    assert sorted((r["phrase"], r["n"]) for r in merged) == [("a b", 100), ("c", 100)]
    different = [[f"{i} {k}" for k in range(4)] for i in range(50)]
    parts = list(module._merged(map(batch, different), most=10))
    assert max(map(len, parts)) <= 12  # rows leave once too many are held
    assert sorted(r["phrase"] for x in parts for r in x.to_pylist()) == sorted(sum(different, []))
