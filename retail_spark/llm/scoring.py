"""Score texts with a context-tree model beside a plain word-frequency baseline."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_spark.llm import textblocks as tb
from retail_spark.llm.context_trees import byte_strings, count_strings, price_strings
from retail_spark.session import checkpointed

END = 1
"""Stands for the end of a text among the word hashes."""
FREQUENT_PARTS, FREQUENT_STRING_PARTS = 1 << 18, 1 << 23


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [tb.words(b, tb.NOT_SPACE).hashes for b in tb.blocks(batch.column(0))]
        words, n = np.unique(np.concatenate([np.full(batch.num_rows, END, np.uint64), *hashes]), return_counts=True)
        yield pa.record_batch([pa.array(tb.signed(words)), pa.array(n)], ["word", "n"])


def _find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where values stand in a sorted table, and which of them it holds."""
    at = np.minimum(np.searchsorted(table, wanted), max(0, len(table) - 1))
    return at, table[at] == wanted if len(table) else np.zeros(len(wanted), bool)


def _prices(table: np.ndarray, prices: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The price of each string of up to 48 bits, NaN where the sorted table lacks it."""
    found = np.empty(len(codes))
    for first in range(0, len(codes), 1 << 16):
        part = codes[first : first + (1 << 16)]
        # One sort of strings and places together is much faster than an indirect one.
        both = np.sort(part << np.uint64(16) | np.arange(len(part), dtype=np.uint64))
        strings = tb.signed(both >> np.uint64(16))
        new = np.flatnonzero(np.diff(strings, prepend=-1))
        at, known = _find(table, strings[new])
        each = np.full(len(new), np.nan)
        each[known] = prices[at[known]]
        found[first + (both & np.uint64(0xFFFF)).astype(np.int64)] = np.repeat(each, np.diff(new, append=len(both)))
    return found


def score_texts(documents: DataFrame, learn_from: Column, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of each whole text, learnt from rows where ``learn_from`` holds.

    Returns the id, ``n_tokens`` (words between ASCII white space, A-Z lower-cased,
    and one end), ``n_known`` (those that the corpus has), ``train_tokens``,
    ``base_score`` (words by add-one smoothed frequency) and ``score`` (bytes and
    one end by context-tree weighting), one row per distinct id and text. Null texts
    are empty. Without a corpus, all symbols are equally likely. Other columns are
    ignored.

    Words that make up at least one part in ``2**18`` of the corpus, and byte strings
    that make up one in ``2**23`` of all texts, so at most as many, are looked up in
    the tasks; only the rarer ones are joined.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(document_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    corpus = documents.where(learn_from).select(F.coalesce(text, F.lit("")).alias("text"))
    counts = checkpointed(corpus.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    prices = checkpointed(price_strings(count_strings(documents.select(text, F.coalesce(learn_from, F.lit(False))))))
    symbols = prices.agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
    often, often_string = F.col("n") * FREQUENT_PARTS >= total, F.col("seen") * FREQUENT_STRING_PARTS >= symbols
    frequent = counts.where(often).toArrow().sort_by("word")
    strings = prices.where(often_string).select("string", "price").toArrow().sort_by("string")
    model = spark.sparkContext.broadcast([t[c].to_numpy() for t, c in ((frequent, "word"), (frequent, "n"), (strings, "string"), (strings, "price"))])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n, strings, prices = model.value
        for batch in batches:
            for block in tb.blocks(batch.column(1), 1 << 22):
                size, table = len(block), tb.words(block, tb.NOT_SPACE)
                owners = np.concatenate([table.owners(), np.arange(size)])
                hashes = tb.signed(np.concatenate([table.hashes, np.full(size, END, np.uint64)]))
                at, known = _find(words, hashes)
                base = np.bincount(owners[known], np.log10(n[at[known]] + 1.0), size).astype(float)

                codes = byte_strings(block)
                each = _prices(strings, prices, codes)
                text_of = np.repeat(np.arange(size), block.ends - block.starts + 1)
                joined = np.isnan(each)
                scores = np.bincount(text_of, np.where(joined, 0, each), size).astype(float)
                digest = tb.signed(tb.span_hashes(block.prefix_hashes(), block.starts, block.ends))
                ids = batch.column(0)[block.first : block.first + size]
                columns = [table.counts + 1, np.bincount(owners[known], minlength=size), base, scores]
                yield pa.record_batch([ids, *map(pa.array, (digest, *columns)), pa.nulls(size, pa.int64())], names)

                owner = np.concatenate([owners[~known], text_of[joined]])
                rare = np.concatenate([hashes[~known], ~tb.signed(codes[joined])])
                for first in range(0, len(rare), 1 << 17):
                    part = slice(first, first + (1 << 17))
                    own = owner[part]
                    empty = [pa.nulls(len(own), kind) for kind in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                    yield pa.record_batch([ids.take(pa.array(own)), pa.array(digest[own]), *empty, pa.array(rare[part])], names)

    names = ["id", "digest", "n_tokens", "n_known", "base", "score", "rare"]
    kind = documents.schema[document_id].dataType.simpleString()
    # One row for each text, and one for each rare word or string in it.
    scored = texts.mapInArrow(score, f"id {kind}, digest long, n_tokens long, n_known long, base double, score double, rare long")
    each = scored.withColumn("key", F.coalesce("rare", F.xxhash64("id", "digest")))
    # Strings have negative keys, apart from the end among the words.
    known = counts.where(~often).select(F.col("word").alias("key"), F.log10(F.col("n") + 1).alias("word_score"), F.lit(None).cast("double").alias("price"))
    known = known.union(prices.where(~often_string).select(F.bitwise_not("string"), F.lit(None).cast("double"), "price"))
    rare = lambda c: F.when(F.col("rare").isNotNull(), F.col(c))
    copies = F.count("n_tokens")
    found = each.join(known, "key", "left").groupBy("id", "digest").agg(
        F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.count(rare("word_score")) / copies).cast("long").alias("n_known"),
        (F.max("base") + F.coalesce(F.sum(rare("word_score")), F.lit(0.0)) / copies).alias("base"),
        (F.max("score") + F.coalesce(F.sum(rare("price")), F.lit(0.0)) / copies).alias("score"),
    )
    return found.select(
        F.col("id").alias(document_id),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        "score",
    )
