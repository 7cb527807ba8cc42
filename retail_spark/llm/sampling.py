"""Bounded, repeatable samples of labelled documents, such as landmarks to compare others with."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 256


def labelled_sample(documents: DataFrame, labels: DataFrame, rows_per_label: int) -> DataFrame:
    """The texts of at most ``rows_per_label`` documents of each label.

    ``documents`` has ``id`` and ``text``, ``labels`` has ``id`` and ``label``;
    rows with a null id or label are left out. Ids are chosen by their hash, so
    the choice doesn't depend on order or partitions. Only ids are ranked; the
    chosen ones, few by construction, are then sent to the scan of the texts.
    """
    hashed = labels.where("id is not null and label is not null").withColumn("hash", F.xxhash64("id"))
    # Each slice keeps what may be chosen, so the ranking of a label is of bounded size.
    slices = Window.partitionBy("label", F.pmod("hash", F.lit(SLICES))).orderBy("hash", "id")
    ranked = Window.partitionBy("label").orderBy("hash", "id")
    chosen = (
        hashed.withColumn("rank", F.row_number().over(slices))
        .where(F.col("rank") <= rows_per_label)
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= rows_per_label)
        .select("id", "label")
    )
    return documents.join(F.broadcast(chosen), "id").select("id", "label", "text")
