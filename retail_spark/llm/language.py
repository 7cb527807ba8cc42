"""Language identification with a string kernel.

Two texts are as similar as the share of character n-grams (of one to three
bytes, lower-cased) that both contain, however often: a blended-spectrum presence
kernel. A Nyström approximation compares each text with a few landmark texts
only, and one-versus-rest kernel ridge regression turns those similarities into
a score per language. Scoring is two matrix products for a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_spark.llm import textblocks as tb
from retail_spark.llm.sampling import labelled_sample

SLOT_BITS = 14
GRAM_BYTES = (1, 2, 3)
UNKNOWN = "und"


def gram_presence(block: tb.Block) -> np.ndarray:
    """Rows of 0 and 1, scaled to length 1: which n-grams each text has.

    N-grams share 2**SLOT_BITS columns by their hash.
    """
    found = np.zeros((len(block), 1 << SLOT_BITS), np.float32)
    flat = found.reshape(-1)
    row = np.repeat(np.arange(len(block), dtype=np.int64) << SLOT_BITS, block.ends - block.starts + 1)
    code = np.zeros(len(block.data), np.uint32)
    for n in range(1, max(GRAM_BYTES) + 1):
        code = code[: len(code) - (n > 1)] * np.uint32(257) + block.data[n - 1 :] + np.uint32(1)
        if n in GRAM_BYTES:
            slot = (code * np.uint32(2654435761)) >> np.uint32(32 - SLOT_BITS)
            inside = np.ones(len(code), bool)
            for back in range(n - 1):  # these would reach into the next text
                at = block.ends - back
                inside[at[(at >= 0) & (at < len(code))]] = False
            flat[(row[: len(code)] + slot)[inside]] = 1
    return found / np.sqrt(found.sum(axis=1, keepdims=True))


class KernelRidge:
    """One-versus-rest ridge regression on similarities to landmark texts."""

    def __init__(self, texts: list[str], weights: dict[str, float]):
        """``weights``: what a document of each language counts."""
        self.labels, self.row_weights = sorted(weights), np.array([weights[x] for x in sorted(weights)])
        self.landmarks = np.concatenate([gram_presence(b) for b in tb.blocks(pa.array(texts, pa.string()))]).T.copy()
        values, vectors = np.linalg.eigh(self.landmarks.T.astype(float) @ self.landmarks)
        keep = values > 1e-6 * values[-1]
        self.whiten = vectors[:, keep] / np.sqrt(values[keep])

    def products(self, block: tb.Block, labels: list[str]) -> np.ndarray:
        """The features' products with each other and with the targets, summed over labelled texts."""
        features = np.hstack([gram_presence(block) @ self.landmarks @ self.whiten, np.ones((len(block), 1))])
        code = np.searchsorted(self.labels, labels)
        target = np.where(code[:, None] == np.arange(len(self.labels)), 1.0, -1.0)
        return (features * self.row_weights[code, None]).T @ np.hstack([features, target])

    def solve(self, products: np.ndarray, ridge: float) -> None:
        """Set the weights from the products of all texts."""
        size = len(products)
        solved = np.linalg.solve(products[:, :size] + ridge * np.eye(size), products[:, size:])
        self.weights, self.bias = (self.whiten @ solved[:-1]).astype(np.float32), solved[-1]

    def scores(self, block: tb.Block) -> np.ndarray:
        return gram_presence(block) @ self.landmarks @ self.weights + self.bias


def fit_languages(texts: DataFrame, rows_per_language: int, landmarks: int, ridge: float) -> KernelRidge | None:
    """Learn from all rows of ``id``, ``label`` and lower-cased ``text``; only the landmarks are a sample."""
    texts = texts.where("id is not null and label is not null and text is not null")
    counts = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if not counts:
        return None
    drawn = labelled_sample(texts.select("id", "text"), texts.select("id", "label"), rows_per_language)
    drawn = drawn.toArrow().sort_by([("label", "ascending"), ("id", "ascending")])
    drawn = drawn["text"].to_pylist()[:: max(1, len(drawn) // landmarks)]
    model = KernelRidge(drawn, {x: min(1.0, rows_per_language / n) for x, n in counts.items()})
    sent = texts.sparkSession.sparkContext.broadcast(model)
    shape = model.whiten.shape[1] + 1, model.whiten.shape[1] + 1 + len(counts)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            labels = batch["label"].to_pylist()
            for block in tb.blocks(batch["text"]):
                total += sent.value.products(block, labels[block.first : block.first + len(block)])
        yield pa.record_batch([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.reshape(-1))], ["place", "value"])

    found = texts.select("text", "label").mapInArrow(multiply, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    products = np.zeros(shape)
    products.reshape(-1)[found["place"].to_numpy()] = found["value"].to_numpy()
    model.solve(products, ridge)
    return model


def predict_language(
    documents: DataFrame,
    learn_from: Column,
    document_id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    rows_per_language: int = 400,
    landmarks: int = 128,
    ridge: float = 10.0,
) -> DataFrame:
    """The language of each document's whole text.

    Learns from all documents where ``learn_from`` holds; a language weighs as much
    as ``rows_per_language`` of its documents, if it has more. Returns the id, ``lang_pred`` and
    ``score`` (0 to 1, how clearly), one row per input row. A text that is null
    or has no letter is ``und`` with score 0, and so is every text if there is
    nothing to learn from. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(document_id).alias("id"), F.lower(text).alias("text"))
    known = documents.where(learn_from).select(F.col(document_id).alias("id"), F.col(language).cast("string").alias("label"), F.lower(text).alias("text"))
    model = fit_languages(known, rows_per_language, landmarks, ridge)
    model = spark.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in tb.blocks(batch.column(1)):
                rows = slice(block.first, block.first + len(block))
                lettered = np.array([bool(x and any(map(str.isalpha, x))) for x in batch.column(1)[rows].to_pylist()])
                names, best = np.full(len(block), UNKNOWN, object), np.zeros(len(block))
                if model.value and lettered.any():
                    scores = model.value.scores(block)
                    names = np.where(lettered, np.array(model.value.labels, object)[scores.argmax(axis=1)], UNKNOWN)
                    best = np.where(lettered, (1 + np.clip(scores.max(axis=1), -1, 1)) / 2, 0)
                yield pa.record_batch([batch.column(0)[rows], pa.array(names, pa.string()), pa.array(best, pa.float64())], ["id", "lang_pred", "score"])

    kind = documents.schema[document_id].dataType.simpleString()
    return texts.mapInArrow(read, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", document_id)
