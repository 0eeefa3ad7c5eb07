import shutil

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_benchmark_copies, hide_live_secrets, keep_one_of_each_group, run
from folders import data_dir
from holdfast.llm.byte_bpe import decode_tokens, default_vocabulary
from holdfast.sources.tables import read_table


def test_decisions_take_effect(spark, tmp_path):
    """Clean documents of the small tables stay; what each stage is for goes."""
    folder = data_dir("sf0.001")
    docs = read_table(spark, folder, "documents")
    item = read_table(spark, folder, "benchmark").where("length(text) > 100").first().text
    body = " ".join(f"the thing number {k} of it was" for k in range(40))
    # Made-up documents, one for each stage.
    planted = spark.createDataFrame(
        [
            (9_000_001, "the%%% it*** was&&& " * 60, "en", "p1", 0),
            (9_000_002, body + " first", "en", "p1", 0),
            (9_000_003, body + " second", "en", "p2", 0),
            (9_000_004, body[:700][::-1] + " " + item, "en", "p1", 0),
            (9_000_005, 'and with this of the token = "q8Zt5Lw2Xn7Rb4Kc" it was', "en", "p3", 0),
            (9_000_006, None, None, None, None),
        ],
        docs.schema,
    )
    docs.union(planted).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        shutil.copy(f"{folder}/{name}.parquet", tmp_path)
    out = run(spark, str(tmp_path))
    assert out.columns == ["doc_id", "lang", "source", "n_chars", "token_ids"] and len(STAGES) == 5
    kept = {r.doc_id: bytes(r.text).decode() for r in out.select("doc_id", decode_tokens(F.col("token_ids"), default_vocabulary()).alias("text")).collect()}
    assert 9_000_002 in kept and 9_000_003 not in kept and 9_000_004 not in kept
    assert "q8Zt5Lw2Xn7Rb4Kc" not in kept[9_000_005] and "<secret>" in kept[9_000_005]
    assert len(kept) > 0.6 * docs.count()


def test_stages_keep_odd_rows_and_other_columns(spark):
    """Made-up documents without an id or with one in common, and a column named like a stage's own."""
    folder = data_dir("sf0.001")
    item = read_table(spark, folder, "benchmark").where("length(text) > 100").first().text
    body = " ".join(f"word{k}" for k in range(50))
    rows = [(None, body), (None, body), (5, body), (5, "another text"), (5, f"{body[::-1]} {item}"), (None, item), (6, None), (6, None)]
    schema = "doc_id long, text string, source string, n_chars long, secrets string"
    docs = spark.createDataFrame([(*r, "s", 1, "kept") for r in rows], schema)
    texts = lambda found: sorted(r.text or "" for r in found.collect())
    assert texts(keep_one_of_each_group(spark, docs, folder)) == sorted([body, "another text", f"{body[::-1]} {item}", item, "", ""])
    assert texts(drop_benchmark_copies(spark, docs, folder)) == sorted([body] * 3 + ["another text", "", ""])
    hidden = hide_live_secrets(spark, docs, folder)
    assert hidden.columns == docs.columns and texts(hidden) == texts(docs) and {r.secrets for r in hidden.collect()} == {"kept"}
    for stage in (keep_one_of_each_group, drop_benchmark_copies, hide_live_secrets):
        assert stage(spark, docs.limit(0), folder).count() == 0
