"""Language identification: held-out accuracy, and texts that have no language."""

from __future__ import annotations

from pyspark.sql import functions as F

from captionprep.llm.language_id import fit_profiles, identify_languages, predict_language


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = identify_languages(spark, sf001).where("held_out").join(labels, "doc_id")
    right, n = found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double")), F.count("*")).first()
    assert n > 150 and right > 0.97


def test_texts_without_letters_and_odd_rows(spark):
    rows = [("the cat and the dog", "en", 1), ("le chat et le chien", "fr", 2), (None, "en", 3),
            ("no label", None, 4), ("", "fr", 5), ("12 34!", "en", 6)]
    docs = spark.createDataFrame(rows, "text string, lang string, score int")
    profiles = fit_profiles(docs)
    assert set(profiles) == {"en", "fr"}
    found = docs.select("text", predict_language("text", profiles).alias("p")).collect()
    by_text = {r.text: (r.p.lang, r.p.score) for r in found}
    assert by_text["the cat and the dog"][0] == "en"
    assert by_text["le chat et le chien"][0] == "fr"
    assert by_text[None] == by_text[""] == by_text["12 34!"] == ("und", 0.0)
    assert all(0 <= r.p.score <= 1 for r in found)


def test_no_labelled_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert fit_profiles(empty) == {}
    docs = spark.createDataFrame([("some text",)], "text string")
    assert docs.select(predict_language("text", {}).alias("p")).first().p.lang == "und"
