"""Removed passages against a direct search of every string."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.pandas.group_ops import PandasGroupedOpsMixin

from retail_spark.llm import repeats
from retail_spark.llm import textblocks as tb
from retail_spark.llm.repeats import remove_repeats


def brute_force(documents, span=50):
    seen, out = set(), {}
    for doc_id, text in sorted(documents):
        data = (text or "").encode()
        strings = [data[i : i + span] for i in range(len(data) - span + 1)]
        gone = {j for i, x in enumerate(strings) if x in seen for j in range(i, i + span)}
        out[doc_id] = (len(data), gone, bytes(c for i, c in enumerate(data) if i not in gone))
        seen.update(strings)
    return out


def test_removed_bytes_equal_a_direct_search(spark):
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = [text(n) for n in (45, 49, 50, 51, 80, 300)]
    documents = [(i, text(rng.randint(0, 90)) + rng.choice(shared) + text(rng.randint(0, 200)) + rng.choice(shared)) for i in range(60)]
    documents += [(100, None), (101, ""), (102, "a" * 400), (103, "a" * 60), (104, documents[3][1]), (105, "ab" * 50_000)]
    frame = spark.createDataFrame([(*x, "x") for x in documents], "doc_id long, text string, kept string").repartition(5)
    rows = remove_repeats(frame).collect()
    expected = brute_force(documents)
    assert len(rows) == len(documents)
    for r in rows:
        n, gone, kept = expected[r.doc_id]
        assert (r.n_bytes, {i for s in r.spans for i in range(s.start, s.stop)}, bytes(r.kept)) == (n, gone, kept)
        assert all(a.stop < b.start for a, b in zip(r.spans, r.spans[1:]))
    assert remove_repeats(frame.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [1, 1 << 16])
def test_no_task_holds_all_copies_of_a_passage(spark, monkeypatch, parts):
    def whole_group(*_):
        raise AssertionError("a group of equal strings would have to fit in memory")

    monkeypatch.setattr(PandasGroupedOpsMixin, "applyInPandas", whole_group)
    monkeypatch.setattr("retail_spark.llm.repeats.FREQUENT_PARTS", parts)
    passage = "One short passage that every third document repeats in full."
    documents = [(i, passage if i % 3 == 0 else f"{i} " * 30) for i in range(900)]
    expected = brute_force(documents)
    rows = remove_repeats(spark.createDataFrame(documents, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == {i: kept for i, (_, _, kept) in expected.items()}


def test_strings_are_dealt_out_in_pieces():
    """Every string lies in one piece, equal strings have equal names, and there are far fewer pieces than strings."""
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = text(3000)
    texts = [text(500) + shared + text(40), "", shared[7:], text(49), text(50)]
    (block,) = tb.blocks(pa.array(texts))
    owner, start, n, names = repeats._pieces(block, block.prefix_hashes(), 50)
    strings = [(o, a + i - block.starts[o], name) for o, a, size, name in zip(owner, start, n, names) for i in range(size)]
    assert sorted((o, a) for o, a, _ in strings) == [(o, a) for o, x in enumerate(texts) for a in range(len(x) - 49)]
    named = {}
    for o, a, name in strings:
        assert named.setdefault(texts[o][a : a + 50], name) == name
    assert len(n) * 10 < len(strings)


@pytest.mark.parametrize("rows", [1, 7])
def test_pieces_of_a_name_may_fill_many_batches(spark, monkeypatch, rows):
    monkeypatch.setattr(repeats, "FREQUENT_PARTS", 0)  # no copy is compared where it stands
    rng = random.Random(rows)
    text = lambda n: "".join(rng.choice("xyz ") for _ in range(n))
    passages = [text(90) for _ in range(4)]
    documents = [(f"{i % 50:02}", text(30) + passages[i % 4][i % 3 :] + "-" * (40 + i % 50) + passages[i % 3]) for i in range(50)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
    try:
        found = remove_repeats(spark.createDataFrame(documents, "doc_id string, text string")).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {r.doc_id: bytes(r.kept) for r in found} == {i: kept for i, (_, _, kept) in brute_force(documents).items()}


def test_only_shortened_texts_are_moved(spark, monkeypatch):
    """What is found is kept for texts that lose something, and for no others."""
    kept = []
    monkeypatch.setattr(repeats, "checkpointed", lambda frame, keep=repeats.checkpointed: kept.append(keep(frame)) or kept[-1])
    passage = "A passage that only two of all these documents have in common."
    documents = [(i, f"{i * i} is a square. " * 9 + passage * (i in (3, 5))) for i in range(20)]
    result = remove_repeats(spark.createDataFrame(documents, "doc_id long, text string"))
    expected = brute_force(documents)
    assert {r.doc_id: bytes(r.kept) for r in result.collect()} == {i: x for i, (_, _, x) in expected.items()}
    assert {r.id for r in kept[-1].collect()} == {i for i, (_, gone, _) in expected.items() if gone}
