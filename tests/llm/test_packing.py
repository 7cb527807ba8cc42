"""Packing against direct tokenisation and the rules a packing must keep."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from retail_spark.llm.packing import pack, plan_sequences, token_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_and_places(spark):
    rng = random.Random(3)
    words = ["Été", "don't", "x1y22", "the", "of", "naïve—yes", "a b", "🙂🙂", "I'LL", "…", "éa", "́z"]
    documents = [(i, " ".join(rng.choice(words) + rng.choice(["", "\n", " \t"]) for _ in range(rng.choice([1, 5, 60, 300])))) for i in range(150)]
    documents += [(200, None), (201, ""), (202, "word " * 9000), (203, " \n "), (204, "same text"), (204, "same text"), (205, "a <|endoftext|>b")]
    frame = spark.createDataFrame([(*x, 0) for x in documents], "doc_id long, text string, length int").repartition(5)
    rows = pack(token_pieces(frame, MODEL, capacity=512), capacity=512).collect()
    tokenizer = Tokenizer.from_file(MODEL)
    expected = []
    for doc_id, text in documents:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(doc_id, i, s, len(ids[s : s + 512]), zlib.crc32(ids[s : s + 512])) for i, s in enumerate(range(0, len(ids), 512))]
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    total = sum(x[3] for x in expected)
    assert len(sequences) <= -(-total // 512) * 1.05 + 1


def test_two_pieces_replace_the_smallest():
    # Greedy takes 6 and 3 of 10; 6 with 2 and 2 fills it.
    plan, sequences = plan_sequences({6: 1, 3: 1, 2: 2}, 10)
    assert sequences == 2
    assert {tuple(x) for x in plan.tolist()} == {(6, 0, 1, 0, 0), (2, 0, 2, 6, 0), (3, 0, 1, 0, 1)}


def test_plan_places_every_piece():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 40): rng.randint(1, 50) for _ in range(rng.randint(1, 15))}
        plan, sequences = plan_sequences(counts, 40)
        ends = np.zeros(sequences, int)
        placed = defaultdict(int)
        for length, rank, uses, offset, first in plan.tolist():
            following = [r for n, r, *_ in plan.tolist() if n == length and r > rank]
            number = min(following, default=counts[length]) - rank
            placed[length] += number
            ends[first : first + number // uses] += length * uses
        assert placed == counts and ends.max() <= 40 and ends.min() > 0


def test_empty_table(spark):
    assert pack(token_pieces(spark.createDataFrame([], "doc_id long, text string"), MODEL)).count() == 0
