"""Cleans a corpus for language-model training and turns it into token ids.

``STAGES`` lists the steps. Each takes ``(spark, docs, root)``, where ``root`` is the folder of the corpus
tables, works on what its predecessor kept, and returns the columns of ``documents``; the last one returns
ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.contamination import find_contamination
from folio.llm.passages import remove_repeated_passages
from folio.llm.sentencepiece import encode_texts
from folio.llm.similar import similar_documents
from folio.llm.text import store
from folio.llm.toxicity import fit_toxicity, toxicity

#: Documents with at least this score are rejected.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that a model trained on the labelled ones takes for toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(toxicity(docs, model) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of similar ones, with the smallest id, and one row of each that is repeated."""
    groups = store(similar_documents(docs).select("doc_id", "text_hash", "first"))

    def among(rows: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(rows["doc_id"]) & (F.xxhash64(docs["text"].cast("string")) == rows["text_hash"])

    gone = groups.where("not first").distinct()
    kept = docs.join(gone, among(gone), "left_anti")
    again = groups.where("first").groupBy("doc_id", "text_hash").count().where("count > 1")
    if not again.isEmpty():
        again = store(again)
        once = kept.join(again, among(again), "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(again, among(again), "left_anti").union(once)
    return kept


def clear_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes passages that occur more than once out of the texts."""
    others = F.struct(F.lit(0).alias(""), *(name for name in docs.columns if name not in ("doc_id", "text", "n_chars"))).alias("others")
    rest = remove_repeated_passages(docs.select("doc_id", "text", others), keep=["others"])
    return rest.select("doc_id", "text", "others.*", F.length("text").cast("long").alias("n_chars")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that hold a passage of a benchmark item."""
    # rows are told apart by id and text, since ids may be missing or shared
    row = F.xxhash64(docs["doc_id"].isNull(), docs["doc_id"], docs["text"])
    found = find_contamination(docs.select(row.alias("doc_id"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    found = found.where(F.size("hits") > 0).select(F.col("doc_id").alias("found")).distinct()
    return docs.join(found, row == found["found"], "left_anti")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return encode_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", clear_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``root``. Each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, root))
    return docs
