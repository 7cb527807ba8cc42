"""Baseline scores against direct counting; the byte model against its own rules."""

import random
from collections import Counter
from math import exp, isclose, lgamma, log, log1p, log10, pi

from pyspark.sql import functions as F

from retail_spark.llm.context_trees import END, count_strings, price_strings
from retail_spark.llm.scoring import score_texts


def test_scores(spark):
    rng = random.Random(8)
    words = ["The", "the", "river", "Été", "runs", "x1"] + [f"rare{i}" for i in range(300)]
    text = lambda n: " ".join(rng.choice(words[:6] if rng.random() < 0.8 else words) for _ in range(n))
    documents = [(i, text(rng.randint(1, 80))) for i in range(200)] + [(300, None), (301, ""), (302, "new " * 60_000)]
    frame = spark.createDataFrame([(*x, 1) for x in documents], "doc_id long, text string, n long")
    rows = {r.doc_id: r for r in score_texts(frame, F.col("doc_id") < 150).collect()}
    tokens = lambda x: ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in (x or "").split()] + [None]
    counts = Counter(w for i, x in documents if i < 150 for w in tokens(x))
    total = counts.total()
    for i, x in documents:
        own = tokens(x)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert isclose(rows[i].base_score, sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
    assert rows[300].score == rows[301].score < -1
    held_out = [(rows[i].score, len(x.encode())) for i, x in documents if 150 <= i < 200]
    assert -sum(s for s, _ in held_out) / sum(n for _, n in held_out) < 0.5 * log10(256)
    nothing = score_texts(frame.where("doc_id = 0"), F.lit(False)).first()
    assert isclose(nothing.score, -(len(documents[0][1].encode()) + 1) * log10(256)) and nothing.train_tokens == 0
    assert score_texts(frame.limit(0), F.lit(True)).count() == 0


def prices(spark, corpus, strings=()):
    """The price of every string of a corpus, and of others."""
    counted = count_strings(spark.createDataFrame([(x, True) for x in corpus], "text string, learn boolean"))
    if strings:
        others = spark.createDataFrame([(x, 0, 1) for x in strings], "string long, n long, seen long")
        counted = counted.union(others).groupBy("string").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))
    return {r.string: r.price for r in price_strings(counted).collect()}


def test_probabilities_of_all_next_bytes_sum_to_one(spark):
    contexts = (b"the r", b"zzzzz", b"s pas")
    strings = [[int.from_bytes(context + bytes([b]), "big") for b in range(256)] for context in contexts]
    found = prices(spark, ["the river runs past the reeds " * 20], sum(strings, []))
    for own in strings:
        assert isclose(sum(10 ** found[x] for x in own), 1, rel_tol=1e-9)


def weighted(strings, depth=0):
    """Log probability of counted bits under plain context-tree weighting; contexts are given nearest byte first."""
    zero, one = (sum(n for _, bit, n in strings if bit == b) for b in (0, 1))
    own = lgamma(zero + 0.5) + lgamma(one + 0.5) - lgamma(zero + one + 1) - log(pi)
    if depth == 5:
        return own
    longer = {}
    for x in strings:
        longer.setdefault(x[0][depth], []).append(x)
    split = sum(weighted(x, depth + 1) for x in longer.values())
    return max(own, split) + log1p(exp(-abs(own - split))) - log(2)


def test_prices_equal_plain_context_tree_weighting(spark):
    frame = spark.createDataFrame([("abracadabra, a bare bar; " * 3 + "abba", True), ("a cab", True)], "text string, learn boolean")
    counts = {r.string: r.n for r in count_strings(frame).collect()}
    found = prices(spark, [r.text for r in frame.collect()])
    for string in list(counts)[::7]:
        total = 0.0
        for k in range(8):
            bits = lambda x: (tuple(x >> 8 * i & 255 for i in range(1, 6)), x >> 7 - k & 1)
            same = [(*bits(x), n) for x, n in counts.items() if (x & 255) >> 8 - k == (string & 255) >> 8 - k]
            total += weighted([*same, (*bits(string), 1)]) - weighted(same)
        assert isclose(found[string], total / log(10), rel_tol=1e-4)


def test_strings_count_however_rare_they_are(spark):
    common, rare = "abcdefgh" * 600_000, "qzxwvk"
    code = int.from_bytes(rare.encode(), "big")
    assert prices(spark, [common, rare])[code] > prices(spark, [common, rare[:-1]], [code])[code] + 1


def test_texts_of_all_lengths_share_one_probability(spark):
    """A text that ends where the corpus never does costs more than one that ends where it always does."""
    corpus = [(i, "one two.") for i in range(50)] + [(50, "one two."), (51, "one tw"), (52, "")]
    rows = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(corpus, "doc_id long, text string"), F.col("doc_id") < 50).collect()}
    assert rows[50] > rows[51] + 1 and rows[50] > rows[52] + 1
    assert sum(10 ** rows[i] for i in (50, 51, 52)) < 1
    end = int.from_bytes(b" two." + bytes([END]), "big")
    assert prices(spark, ["one two."] * 50)[end] > log10(0.9)


def test_rare_and_frequent_strings_add_up_alike(spark, monkeypatch):
    """Repeated rows give one row, whether their strings are looked up or joined."""
    texts = [(i, f"text {i % 7} of some {i * 37 % 11} words") for i in range(40)] + [(3, "text 3 of some 1 words")] * 2
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    results = []
    for parts in (1 << 23, 20):
        monkeypatch.setattr("retail_spark.llm.scoring.FREQUENT_STRING_PARTS", parts)
        monkeypatch.setattr("retail_spark.llm.scoring.FREQUENT_PARTS", parts)
        results.append(sorted(map(tuple, score_texts(frame, F.col("doc_id") < 30).collect())))
    assert len(results[0]) == len(results[1]) == len(set(texts))
    for a, b in zip(*results):
        assert a[:4] == b[:4] and isclose(a[4], b[4], rel_tol=1e-9) and isclose(a[5], b[5], rel_tol=1e-9)
