from itertools import islice, product

from pyspark.sql import functions as F

from folders import data_dir
from holdfast.llm import language
from holdfast.llm.language import identify_languages, predict_language, train_language_model
from holdfast.sources.tables import read_table


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    found = identify_languages(spark, folder)
    known = read_table(spark, folder, "documents").select("doc_id", "lang").where("lang is not null")
    row = found.join(known, "doc_id").where("held_out and lang_pred <> 'und'").agg(
        F.count("*").alias("n"), F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right")
    ).first()
    assert row.n > 100 and row.right > 0.97


def test_words_first_then_shorter_grams(spark):
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("xyz", None), ("", "de")]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ("de", "en")
    texts = ["THE dog", "und", "hundchen", "catz", None, "", "123 !?", "the " * 5, "q", "ß" * 3_000_000 + " der"]
    table = spark.createDataFrame([(t, 1.0) for t in texts], "text string, score double").coalesce(1)
    got = [tuple(r[0]) for r in table.select(predict_language(model, spark, F.col("text"))).collect()]
    assert [g[0] for g in got] == ["en", "de", "de", "en", "und", "und", "und", "en", "de", "de"]
    assert all(0 <= g[1] <= 1 for g in got) and got[4][1] == 0


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = train_language_model(empty)
    got = spark.createDataFrame([("a b",)], "text string").select(predict_language(model, spark, F.col("text")).alias("f")).first()
    assert got.f.lang == "und" and got.f.score == 0


def test_rare_words_stay_known_beside_a_large_language(spark):
    many = ["".join(w) for w in islice(product("abcdefghijklmnopqrstuvwxyz", repeat=4), 250_000)]
    rows = [(" ".join(many), "large"), (" ".join(many), "large"), ("zzzzz", "small")]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert len(model.features[0]) == len(many) + 1


def test_rare_features_are_left_to_shorter_ones(spark, monkeypatch):
    monkeypatch.setattr(language, "KNOWN_SHARE", 0.01)
    rows = [("common " * 300 + " ".join("x" + chr(97 + k) for k in range(20)), "large"), ("seldom", "small")]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert len(model.features[0]) == 2
