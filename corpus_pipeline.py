"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables; its result is stored and read again by the next.  All but
the last return the columns of the documents they got, whatever else those are.

Rows are told apart by their place, not by their id: those without an id, or with
one that others have, are documents like all others.  A null text counts as empty.
An empty table goes through all stages and stays empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.byte_bpe import default_vocabulary, encode_documents
from holdfast.llm.decontaminate import find_benchmark_passages
from holdfast.llm.near_duplicates import near_duplicates
from holdfast.llm.quality import ACCEPTED, quality_score, train_on_labelled
from holdfast.llm.secret_scan import find_secrets, mask_secrets
from holdfast.session import materialize
from holdfast.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in ``_row``.

    A stage's input is a stored table, so a row has the same place, and with it the same
    number, every time it is read.
    """
    return docs.withColumn("_row", F.monotonically_increasing_id())


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Numbered documents but those whose number is in ``rows``."""
    return docs.join(rows.select("_row").distinct(), "_row", "leftanti").drop("_row")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; a null text is judged like an empty one."""
    model = train_on_labelled(spark, docs, folder)
    return docs.where(quality_score(model, spark, F.col("text")) >= ACCEPTED)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, repeated rows included.

    Empty texts have no duplicates.  A document without an id stays only if none of its
    group has one.
    """
    docs = _numbered(docs)
    found = near_duplicates(docs.select(F.col("_row").alias("doc_id"), "text"))
    groups = found.select(F.col("doc_id").alias("_row"), "component_id").join(docs.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first"))
    return _without(docs, groups.join(first.select("first._row"), "_row", "leftanti"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark item; with an empty benchmark, all of them."""
    docs = _numbered(docs)
    texts = docs.select(F.col("_row").alias("doc_id"), "text")
    found = find_benchmark_passages(texts, read_table(spark, folder, "benchmark"))
    return _without(docs, found.withColumnRenamed("doc_id", "_row"))


def hide_live_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of each live secret; ``n_chars`` follows the text."""
    whole = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_document"))
    found = find_secrets(whole, keep=("_document",))
    text = mask_secrets(F.col("_document.text"), F.col("secrets"))
    found = found.select("_document.*", text.alias("_masked")).withColumn("text", F.col("_masked")).drop("_masked")
    return found.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the texts; a null text has none."""
    return encode_documents(docs, default_vocabulary()).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", hide_live_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
