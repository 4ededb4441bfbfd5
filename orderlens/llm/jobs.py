"""Training-data jobs over the tables of a data folder.

Each takes ``(spark, data_dir)``, reads whole Parquet tables under ``data_dir`` and
returns one operator's full result, with digests in place of texts and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import (
    chat_format, collocations, decontamination, lexical_search, mixing, near_duplicates,
    quality_model, quality_rules, repeated_passages, sharding, token_files, url_rules,
    vector_search,
)
from orderlens.session import join_path, scratch_path

URL_RULES = """VALUES ('org/', 'allow'), ('example.org/es/', 'block'),
    ('example.org/en/1', 'block'), ('com/fr/', 'allow'), ('com/de/', 'block')
    AS rules(rule, verdict)"""
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
GOOD_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the host and path rules allow."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"),
                                spark.sql(f"SELECT * FROM {URL_RULES}"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations for training and sums up what reads back from the result."""
    return chat_format.digest_conversations(chat_format.format_conversations(conversations))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that came before."""
    return repeated_passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_rules.judge_quality(read_table(spark, data_dir, "documents")).selectExpr(
        "row.doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for each document; a fifth of the labels is held out."""
    held_out = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0"
    labels = read_table(spark, data_dir, "labels").where(f"NOT {held_out}")
    scores = quality_model.score_quality(read_table(spark, data_dir, "documents"), labels)
    return scores.selectExpr("doc_id", f"{held_out} AS held_out", "score",
                             f"IF(score >= {GOOD_SCORE}, 1, 0) AS predicted")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return decontamination.find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark")).drop("text_key")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of each document in 16 shards of nearly equal bytes."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents")).selectExpr(
        "row.doc_id", "size", "crc32(CAST(coalesce(row.text, '') AS BINARY)) AS text_crc32",
        "'bytes' AS law", "shard", "slot", "CAST(NULL AS INT) AS grown_shard")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes, and into which shards."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents")).selectExpr(
        "row.doc_id", "size", "source_size", "target", "size * size(places) AS taken",
        "places.shard AS shards")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of each document, by shingles of three words."""
    return near_duplicates.near_duplicates(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.85)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and reports what reads back from them."""
    folder = scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), folder,
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID)
    return token_files.read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest in wording to each benchmark item."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"),
                                         read_table(spark, data_dir, "benchmark"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.highest_products(vectors, vectors.where("vec_id % 20 = 0"))


def collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents")).selectExpr(
        "lang", "CAST(rank AS LONG) AS rank", "phrase", "a", "l", "r", "n", "score")
