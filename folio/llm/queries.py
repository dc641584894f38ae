"""Every operator applied to the corpus tables of one folder.

Each function takes ``(spark, root)`` and returns the operator's result for all rows of its table.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.audit import audit_filters, failed_filters
from folio.llm.bytepair import decoded_bytes, encode_words, id_bytes, load_ranks
from folio.llm.contamination import find_contamination
from folio.llm.html import render_pages
from folio.llm.language import fit_languages, identify_languages
from folio.llm.licenses import scan_licenses
from folio.llm.manifest import fold_proof, merkle_manifest, proof_digest, record_digest
from folio.llm.neighbours import nearest
from folio.llm.packing import pack_texts
from folio.llm.passages import remove_repeated_passages
from folio.llm.sentencepiece import encode_texts
from folio.llm.similar import similar_documents
from folio.llm.toxicity import fit_toxicity, toxicity


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(folds: int) -> Column:
    """The part of the data that a document belongs to, from 0 to ``folds - 1``."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(folds))


def ids_digest(ids: Column) -> Column:
    """SHA-256 of ids sorted as strings and joined by commas."""
    return F.sha2(F.array_join(F.array_sort(ids.cast("array<string>")), ","), 256)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words and benchmark items found in each document, by passages of ten words."""
    found = find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        ids_digest(F.col("item_ids")).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents, with their coverage and place."""
    return scan_licenses(table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return render_pages(table(spark, root, "pages"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three of four parts of the documents."""
    docs = table(spark, root, "documents")
    found = identify_languages(docs, fit_languages(docs.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is left without passages of 35 words that also occur elsewhere."""
    rest = remove_repeated_passages(table(spark, root, "documents"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 between their four-word runs."""
    return similar_documents(table(spark, root, "documents"), width=4, percent=85)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from two of three parts of the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").where(fold(3) != 1).select("doc_id", "toxic")
    score = toxicity(docs, fit_toxicity(docs, labels))
    return docs.select("doc_id", (fold(3) == 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(table(spark, root, "embeddings"), "vec_id % 20 = 0", 20)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its exact text."""
    encoded = encode_texts(table(spark, root, "documents"), check=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "exact")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed training sequences of 2048 ids."""
    return pack_texts(table(spark, root, "documents"), 2048)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each source in every order, and the good and toxic texts among it.

    The filters are A too short, B repetitive, C many capitals, D symbols and E a copy of an earlier document.
    """
    marks = [F.max((F.col(name) == 1).cast("int")).alias(name) for name in ("quality", "toxic")]
    labels = table(spark, root, "labels").groupBy("doc_id").agg(*marks)
    rows = failed_filters(table(spark, root, "documents")).join(labels, "doc_id", "left")
    found = audit_filters(rows, "ABCDE", ["quality", "toxic"])
    return found.withColumnRenamed("quality_lost", "good_lost")


def document_word_pieces(spark: SparkSession, root: str) -> DataFrame:
    """How many byte-pair ids every document has, with digests of the ids and of the text decoded from them."""
    ranks = load_ranks()
    encoded = encode_words(table(spark, root, "documents"), ranks)
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return encoded.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        id_bytes(ids, digest=True).alias("ids_sha256"),
        decoded_bytes(spark, ids, ranks, digest=True).alias("decoded_sha256"),
    )


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle proof of every document, tried on a text whose capitals were lowered in about a fifth of them."""
    docs = table(spark, root, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    rows = docs.select(
        "doc_id",
        "source",
        record_digest(*fields, F.col("text")).alias("leaf"),
        F.when(tampered, record_digest(*fields, lowered)).alias("changed"),
    )
    found = merkle_manifest(rows, "source", "doc_id")
    found = found.withColumn("folded_root", fold_proof(F.coalesce("changed", "leaf"), F.col("proof")))
    return found.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(F.col("proof")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
