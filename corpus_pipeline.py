"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_spark.llm.decontamination import benchmark_matches
from retail_spark.llm.jobs import EXAMPLE_KEY, sequence_places
from retail_spark.llm.pseudonyms import pseudonymise
from retail_spark.llm.similarity import near_duplicates
from retail_spark.llm.toxicity import fit_toxicity, score_toxicity
from retail_spark.session import new_output_dir
from retail_spark.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document as struct ``doc`` with a ``row`` number of its own, since ids may repeat or be null.

    The numbers follow from the places of the rows in the Parquet files of ``docs``, so every read gives the same ones.
    """
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = fit_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    score = "toxicity" + "_" * max(map(len, docs.columns))  # longer than any column's name
    return score_toxicity(docs, model, score=score).where(F.col(score) < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates: that with the smallest id, null last."""
    rows = _numbered(docs)
    classes = near_duplicates(rows.select("row", "doc.text"), shingle_words=5, percent=80, document_id="row")
    copies = classes.where("row != component_id")
    members = copies.select("row", "component_id").union(copies.select("component_id", "component_id").distinct())
    named = members.join(rows.select("row", "doc.doc_id"), "row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    dropped = members.join(first.select("component_id", F.col("first.row").alias("kept")), "component_id").where("row != kept")
    return rows.join(dropped.select("row"), "row", "left_anti").select("doc.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    rows = _numbered(docs)
    found = benchmark_matches(rows.select("row", "doc.text"), read_table(spark, sf_dir, "benchmark"), document_id="row").where(F.size("spans") > 0)
    return rows.join(found.select("row"), "row", "left_anti").select("doc.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str, key: bytes = EXAMPLE_KEY) -> DataFrame:
    """Replace personal values by pseudonyms of the same format. Only a secret ``key`` keeps them from being restored."""
    return pseudonymise(docs, key)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4096."""
    return sequence_places(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, key: bytes = EXAMPLE_KEY) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again.

    ``key`` is the secret behind the pseudonyms; the default one is public.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        options = {"key": key} if stage is replace_personal_data else {}
        stage(spark, docs, sf_dir, **options).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
