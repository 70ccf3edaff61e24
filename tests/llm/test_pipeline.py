"""The stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline


def test_mixing_replaces_columns_of_the_same_name(spark, tmp_path):
    clean, toxic = "a calm report about the river and its bridges", "grobnik snarfel you utter grobnik"
    texts = [clean, toxic, clean, None, ""]
    docs = spark.createDataFrame([(i, texts[i % 5], "x", -1, "en") for i in range(1000)], "doc_id long, text string, rate string, copies int, lang string")
    spark.createDataFrame([(i, 1, int(i % 5 == 1)) for i in range(1000) if i % 5 < 3], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = corpus_pipeline.mix_by_quality(spark, docs, str(tmp_path))
    assert sorted(got.columns) == ["copies", "doc_id", "lang", "rate", "text"]
    rows = got.collect()
    taken = lambda kind: sum(r["copies"] for r in rows if r["text"] == kind)
    assert all(r["copies"] > 0 and r["rate"] > 0 for r in rows) and taken(clean) > 10 * taken(toxic)
