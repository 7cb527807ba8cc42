"""The corpus pipeline: what each stage keeps and takes away. All texts are made up."""

import corpus_pipeline

WORDS = "river stone green hill house road bridge lake winter summer bread music window garden paper silver".split()


def sentence(seed, n=60):
    return " ".join(WORDS[(seed * 7 + i * i * (seed + 3) + i // 5) % len(WORDS)] + str((seed * i) % 11) for i in range(n))


def test_stages_take_effect(spark, tmp_path):
    texts = {i: sentence(i) + (" blorgface snarkweed" if i % 4 == 0 else "") for i in range(1, 80)}
    leaked = sentence(500, 20)
    texts |= {101: texts[1], 102: texts[2] + " end", 103: sentence(103) + " " + leaked, 104: sentence(104) + " 4111 1111 1111 1111", 105: None, 106: "bl0rgface sn4rkweed " + sentence(106)}
    rows = [(i, x, "en", "web", len(x or "")) for i, x in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1, 80)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "packing" or docs.columns == columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = {i for i in texts if i != 106 and (i > 80 or i % 4)}
    assert kept["toxicity"] == clean
    assert kept["near duplicates"] == clean - {101, 102}
    assert kept["benchmark decontamination"] == kept["personal data"] == kept["packing"] == clean - {101, 102, 103}
    changed = spark.read.parquet(f"{tmp_path}/personal data").where("doc_id = 104").first().text
    assert "4111 1111 1111 1111" not in changed and len(changed) == len(texts[104])


def test_repeated_and_missing_ids(spark, tmp_path):
    leaked = sentence(500, 20)
    rows = [(1, sentence(1)), (1, sentence(1)), (2, sentence(1)), (None, sentence(1)), (None, sentence(2)), (None, sentence(2)), (3, sentence(3)), (3, sentence(4)), (None, sentence(5) + leaked), (None, None), (None, None)]
    spark.createDataFrame([(*x, "own") for x in rows], "doc_id long, text string, row string").write.parquet(f"{tmp_path}/docs")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    want = [(1, sentence(1)), (None, sentence(2)), (3, sentence(3)), (3, sentence(4)), rows[8], (None, None), (None, None)]
    order = lambda found: sorted(((x[0], x[1]) for x in found), key=str)
    assert order(kept.collect()) == order(want) and kept.columns == docs.columns
    clean = corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path))
    assert order(clean.collect()) == order(x for x in rows if x != rows[8])
