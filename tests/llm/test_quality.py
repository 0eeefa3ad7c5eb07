import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from folders import data_dir
from holdfast.llm.quality import fit_network, pool, quality_score, score_quality, train_quality_model
from holdfast.sources.tables import read_table


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    rows = score_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    assert len(bad) > 30 and (good.predicted == 1).mean() > 0.98 and (bad.predicted == 0).mean() > 0.85
    assert ((rows.score - rows.quality) ** 2).mean() < 0.02


def test_repetition_and_order_of_long_texts():
    vectors = np.random.default_rng(1).normal(size=(1 << 14, 32)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    same, mixed, none, null, long = pool(pa.array(["a a a a", "a b c d", " ", None, "a " * 200_000]), vectors)
    assert np.isclose(same[-2], 1) and mixed[-2] < 0.9
    assert not none.any() and not null.any()
    assert np.allclose(long[:33], same[:33], atol=1e-5) and np.isclose(long[-2], 1, atol=1e-3)


def test_few_labels_empty_tables_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, "a b", 0.5), (1, "a b", 0.5), (2, None, None), (None, "", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 1), (None, 0, 0)], "doc_id long, quality int, score int")
    model = train_quality_model(docs, labels)
    scores = [r[0] for r in docs.select(quality_score(model, spark, F.col("text"))).collect()]
    assert len(scores) == 4 and len(set(scores)) == 1 and 0 < scores[0] < 1
    assert train_quality_model(docs.limit(0), labels).score(pa.array(["x"]))[0] == 0.5


def test_temperature_calibrates_noisy_labels():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 5))
    chance = 1 / (1 + np.exp(-x[:, 0]))
    network = fit_network(x, (rng.random(4000) < chance).astype(int))
    assert np.abs(network.probabilities(x) - chance).mean() < 0.12
