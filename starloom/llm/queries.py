"""Corpus operators with their production settings, each run on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding), ``pages`` (page_id, url) and ``benchmark`` (item_id, text).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    equal_null,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from starloom.llm.decontamination import find_contamination
from starloom.llm.frames import utf8_bytes
from starloom.llm.language import identify_language, train_language_model
from starloom.llm.licenses import scan_licenses
from starloom.llm.neighbours import build_index, nearest_neighbours
from starloom.llm.packing import pack_documents
from starloom.llm.quality import score_quality, train_quality
from starloom.llm.repeats import remove_repeats
from starloom.llm.simhash import near_duplicate_groups
from starloom.llm.toxicity import score_toxicity, train_toxicity
from starloom.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules

TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def default_tokenizer() -> str:
    """Return the URI of the tokenizer file in ``TOKENIZER_DIR`` on the submitting machine."""
    return f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).absolute()}"


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for rows in ``fold``, based on the CRC-32 of ``doc_id`` as a string. Null ids never match."""
    return equal_null(crc32(col("doc_id").cast("string")) % num_folds, lit(fold))


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels when training the rules."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(3, 1)
    model = train_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _select_predictions(score_quality(docs, model), held_out, 0.5)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out, 0.3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains 80% of the item's five-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash (four-word shingles) and near-duplicate group (Hamming distance <= 4)."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common licences detected in each document, with their coverage and spans."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "license", "coverage", "matches"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), default_tokenizer(), window=1024
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching rule in ``URL_RULES``. Unmatched URLs are allowed."""
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 200-byte substrings, with a digest of the remaining bytes."""
    num_bytes = length(utf8_bytes("text")).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents"), length=200).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
