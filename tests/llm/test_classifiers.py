"""Language and toxicity predictions on held-out rows, and on odd input."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_spark.llm import toxicity
from retail_spark.llm.language import predict_language
from retail_spark.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from retail_spark.sources.tables import read_table


def held_out(column, parts, part):
    return F.crc32(F.col(column).cast("string")) % parts == part


def test_language_of_held_out_rows(spark, data_dir):
    documents = read_table(spark, f"{data_dir}/sf0.01", "documents")
    predicted = predict_language(documents, ~held_out("doc_id", 4, 2)).withColumnRenamed("doc_id", "id")
    tested = documents.where(held_out("doc_id", 4, 2) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    right = tested.join(predicted, F.col("doc_id") == F.col("id")).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")))
    assert right.first()[0] > 0.95


def test_language_of_odd_rows(spark):
    rows = [(1, "der die und nicht", "de"), (2, "the of and with", "en"), (3, None, "en"), (4, "12 !?", None), (4, "½ ² ٣", None), (5, "und " * 90_000, None), (None, "the and of", "en")]
    frame = spark.createDataFrame([(*x, 1.5) for x in rows], "doc_id long, text string, lang string, score double")
    found = predict_language(frame, F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [(0, "en"), (1, "de"), (2, "en"), (3, "und"), (4, "und"), (4, "und"), (5, "de")]
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in predict_language(frame, F.lit(False)).collect()} == {"und"}
    assert predict_language(frame.limit(0), F.lit(True)).count() == 0


def made_up_texts():
    """Invented sentences; every third holds an invented insult."""
    rng = random.Random(4)
    words = ["the", "river", "runs", "past", "green", "hills", "and", "stone", "houses", "2024", "good"]
    texts = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(30)]
        if i % 3 == 0:
            text[rng.randrange(30)] = rng.choice(["blorgface", "snarkweed"])
        texts.append(" ".join(text))
    return texts, np.array([int(i % 3 == 0) for i in range(600)])


def test_disguised_words_are_restored_and_scored():
    model = ToxicityModel.fit(*made_up_texts())
    restored = {"bl0rgf4ce": "blorgface", "s n a r k w e e d": "snarkwed", "blooooorgface": "blorgface", "$n@rkweed": "snarkweed", "good hills": "good hills", "in 2024": "in 2024"}
    for disguised, plain in restored.items():
        found = model.decoder.text(disguised)
        assert found.replace("ee", "e") == plain.replace("ee", "e")
        assert (model.scores([f"the river {disguised} runs"])[0] >= 0.5) == (plain[0] in "bs")


def test_words_inside_spaced_strings_are_found():
    """Made-up disguised text: an article before the insult, and a whole sentence letter by letter."""
    texts, labels = made_up_texts()
    model = ToxicityModel.fit([f"{x} past a good house" for x in texts], labels)
    assert model.decoder.text("past a s n a r k w e e d house") == "past a snarkweed house"
    sentence = "the river runs past a snarkweed and good stone houses"
    spaced = " ".join(sentence.replace(" ", ""))
    assert model.decoder.text(spaced) == sentence and model.scores([spaced])[0] >= 0.5
    assert model.decoder.text(" ".join(sentence.replace(" ", "") * 500)) == " ".join([sentence] * 500)


def test_toxicity_of_held_out_rows(spark, data_dir):
    documents, labels = (read_table(spark, f"{data_dir}/sf0.1", x) for x in ("documents", "labels"))
    model = fit_toxicity(documents, labels.where(~held_out("doc_id", 5, 0)))
    tested = score_toxicity(documents.join(labels.where(held_out("doc_id", 5, 0)), "doc_id"), model)
    right = tested.groupBy("toxic").agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("toxic")).cast("double")).alias("right"))
    right = {r.toxic: r.right for r in right.collect()}
    assert right[0] > 0.97 and right[1] > 0.8  # some 300 toxic documents to learn from


def test_toxicity_of_odd_rows(spark):
    texts, labels = made_up_texts()
    frame = spark.createDataFrame([(i, x, 9.0) for i, x in enumerate(texts)] + [(1000, None, None), (1001, "", None), (1001, "", None), (1002, "good " * 90_000, None)], "doc_id long, text string, score double")
    marks = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels)] + [(1000, None), (None, 1), (1001, 7)], "doc_id long, toxic int")
    scored = score_toxicity(frame, fit_toxicity(frame, marks))
    assert scored.columns == ["doc_id", "text", "score"] and scored.count() == 604
    assert all(0 <= r.score < 0.5 for r in scored.where("doc_id >= 1000").collect())
    assert fit_toxicity(frame, marks.where("toxic = 1")) is None
    assert {r.score for r in score_toxicity(frame, None).collect()} == {0.0}
    assert score_toxicity(frame.limit(0), None).count() == 0


def test_toxicity_learns_from_every_labelled_document(spark):
    """Made-up texts: each rare word stands in two documents, and is known only if both are read."""
    rare = ["word".join(chr(97 + i // 26**k % 26) for k in range(3)) for i in range(1100)]
    frame = spark.createDataFrame([(i, f"good {rare[i // 2]}") for i in range(2200)] + [(i, "blorgface") for i in range(2200, 2210)], "doc_id long, text string")
    model = fit_toxicity(frame, frame.select("doc_id", (F.col("doc_id") >= 2200).cast("int").alias("toxic")))
    assert set(model.decoder.words) == {"good", "blorgface", *rare}
    assert model.scores(["blorgface"])[0] > 0.5 > model.scores([f"good {rare[0]}"])[0]


def test_languages_learn_from_every_labelled_document(spark):
    """Made-up labels: the one English document that is drawn as a landmark holds a German text."""
    first = spark.range(40).orderBy(F.xxhash64("id")).first().id
    rows = [(i, "wort" if i == first else "the of", "en") for i in range(40)] + [(i, "wort", "de") for i in range(40, 80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predict_language(frame, F.lit(True), rows_per_language=1, ridge=0.01).collect()
    assert {(r.doc_id, r.lang_pred) for r in found} == {(i, "en" if text == "the of" else "de") for i, text, _ in rows}


@pytest.mark.parametrize("id_bits", [64, 1 << 26])
def test_only_texts_with_unclear_labels_are_joined(spark, monkeypatch, id_bits):
    """Made-up labels, some repeated, contradictory or for no text; with few slots most ids share theirs."""
    monkeypatch.setattr(toxicity, "ID_BITS", id_bits)
    moved = []
    monkeypatch.setattr(toxicity, "checkpointed", lambda frame: moved.append(frame) or frame)
    texts = [(i, f"text {i}") for i in range(300)] + [(7, "again"), (None, "no id")]
    marks = [(i, i % 2) for i in range(0, 400, 3)] + [(3, 1), (6, 0), (6, 0), (None, 1)]
    frame, known = spark.createDataFrame(texts, "id long, text string"), spark.createDataFrame(marks, "id long, label int")
    found = toxicity._labelled(frame, known)
    expected = sorted((i, text, label) for i, text in texts for j, label in marks if i is not None and i == j)
    assert sorted(map(tuple, found.collect())) == expected
    assert id_bits == 64 or {r.id for r in moved[0].collect()} == {3, 6}


def test_labels_are_attached_where_texts_are_read(spark, monkeypatch):
    """No task needs a second Python process, which would keep its memory."""
    kept = []
    monkeypatch.setattr(toxicity, "checkpointed", lambda frame, keep=toxicity.checkpointed: kept.append(frame) or keep(frame))
    frame = spark.createDataFrame([(i, "blorgface" if i % 2 else "good") for i in range(40)], "doc_id long, text string")
    fit_toxicity(frame, frame.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    for read in kept:
        plan = read._jdf.queryExecution().optimizedPlan().toString().splitlines()
        depths = [len(line) - len(line.lstrip(" :+-")) for line in plan if "MapInArrow" in line]
        assert len(set(depths)) <= 1  # side by side, never one upon another
