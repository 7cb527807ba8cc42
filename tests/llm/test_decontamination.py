"""Shared benchmark passages against a direct search of every word run."""

import random
import re

from retail_spark.llm.decontamination import benchmark_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(documents, items):
    out = {}
    for doc_id, text in documents:
        words, covered, found = split(text), set(), set()
        for item_id, item in items:
            item = split(item)
            n = min(10, len(item))
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    covered.update(range(i, i + n))
                    found.add(item_id)
        out[doc_id] = (len(words), covered, sorted(found))
    return out


def test_matches_equal_a_direct_search(spark):
    rng = random.Random(5)
    vocabulary = ["The", "the", "cat", "Été", "x1", "ran", "off", "b", "c", "d"]
    text = lambda n: " ".join(rng.choice(vocabulary) + rng.choice(["", ",", ".\n"]) for _ in range(n))
    items = [(i, text(rng.randint(10, 30))) for i in range(12)] + [(20, "Off b"), (21, "zebra"), (22, ""), (23, None), (24, "the " * 12)]
    documents = [(i, text(rng.randint(0, 60))) for i in range(60)]
    documents += [(100 + i, text(5) + " " + items[i][1] + "! " + text(9)) for i in range(12)]
    documents += [(200, None), (201, ""), (202, "ZEBRA"), (203, "the " * 3000), (204, "-- !!")]
    result = benchmark_matches(
        spark.createDataFrame([(a, b, "x") for a, b in documents], "doc_id long, text string, h1 string"),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    expected = brute_force(documents, items)
    rows = {r.doc_id: r for r in result.collect()}
    assert rows.keys() == expected.keys()
    for doc_id, (n_words, covered, found) in expected.items():
        spans = [(s.start, s.stop) for s in rows[doc_id].spans]
        assert rows[doc_id].n_words == n_words
        assert {w for a, b in spans for w in range(a, b)} == covered
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
        assert rows[doc_id]["items"] == found


def test_empty_tables_and_repeated_rows(spark):
    documents = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    rows = benchmark_matches(documents, nothing).collect()
    assert sorted((str(r.doc_id), r.n_words, r.spans, r["items"]) for r in rows) == [("1", 3, [], []), ("None", 3, [], [])]
    assert benchmark_matches(documents.limit(0), nothing).count() == 0
