"""The operators applied to the tables of a data folder.

Every function takes the session and the folder, reads whole tables, and
returns one compact row per document, vector or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_spark.llm.collocations import collocations
from retail_spark.llm.decontamination import benchmark_matches
from retail_spark.llm.language import predict_language
from retail_spark.llm.minhash import minhash_duplicates
from retail_spark.llm.neighbours import nearest_neighbours
from retail_spark.llm.packing import pack, token_pieces
from retail_spark.llm.periodic_runs import collapse_runs
from retail_spark.llm.pseudonyms import pseudonymise
from retail_spark.llm.repeats import remove_repeats
from retail_spark.llm.scoring import score_texts
from retail_spark.llm.similarity import near_duplicates
from retail_spark.llm.toxicity import fit_toxicity, score_toxicity
from retail_spark.llm.url_filter import judge_pages
from retail_spark.sources.tables import read_table

EXAMPLE_KEY = b"for tables of invented people only"
"""Stands in for a secret key; pass your own for real data."""

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def in_fold(column: str, folds: int, fold: int) -> Column:
    """Whether an id falls into one of ``folds`` fixed parts of a table."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == fold, F.lit(False))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and whose."""
    found = benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    n_hit = F.expr("aggregate(spans, 0L, (n, x) -> n + x.stop - x.start)")
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def sequence_places(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens go in training sequences of 4096 tokens.

    ``tokenizer_dir`` holds the tokenizer files; by default TOKENIZER_DIR names it.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(documents, model))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return sequence_places(read_table(spark, sf_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, sf_dir: str, key: bytes = EXAMPLE_KEY) -> DataFrame:
    """The documents with personal values replaced, and how many each had."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonymise(documents, key, count="n_replaced")


def shingle_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=3, percent=90)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the address rules allow or block, aliases included."""
    return judge_pages(read_table(spark, sf_dir, "pages"), URL_RULES)


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    held_out = in_fold("doc_id", 4, 2)
    found = predict_language(read_table(spark, sf_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from four fifths of the labels."""
    held_out = in_fold("doc_id", 5, 0)
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_table(spark, sf_dir, "labels").where(~held_out))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    found = remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        F.expr("aggregate(spans, 0L, (n, x) -> n + x.stop - x.start)").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is under models of six sevenths of them."""
    held_out = in_fold("doc_id", 7, 2)
    found = score_texts(read_table(spark, sf_dir, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def ranked_collocations(spark: SparkSession, sf_dir: str, most: int = 2000) -> DataFrame:
    """The strongest collocations of each language, best first."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = collocations(read_table(spark, sf_dir, "documents")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Each document's periodic runs: how many, the longest, and digests of all and of the collapsed text."""
    found = collapse_runs(documents)
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x.start, x.length, x.period), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda x: F.struct(x.length.alias("length"), (-x.start).alias("start"), (-x.period).alias("period"))))
    found = found.withColumns({"longest": longest, "lines": F.array_join(lines, "")})
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def word_pair_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes of documents that share four fifths of their word pairs, and which of each to keep."""
    return minhash_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=2, percent=80)
