"""Queries that run each operator with fixed parameters, given a session and an input directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import bpe
from refinery.llm.chat import format_chats
from refinery.llm.lines import remove_similar_lines
from refinery.llm.minhash import MinMaxHashing, find_near_duplicate_groups
from refinery.llm.mixing import mix_sources
from refinery.llm.nn_descent import find_near_duplicate_vectors
from refinery.llm.quality import fit_quality, score_quality
from refinery.llm.search import top_k
from refinery.llm.substrings import remove_repeated_passages
from refinery.llm.toxicity import fit_chain, score_toxicity
from refinery.llm.vectors import is_finite
from refinery.sources.datasets import dataset_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Target a near-uniform source mix, with at most four epochs over any source.
TARGET_ENTROPY = 0.999
MAX_EPOCHS = 4

# DuckDB reference query that the tests compare ``inner_product_search`` against.
INNER_PRODUCT_SEARCH_SQL = """
WITH steps AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM steps AS asking JOIN steps AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(dataset_path(data_dir, name))


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at a cosine similarity threshold of 0.95, group and keep flag.

    ``audited_recall`` is the edge recall measured on a sample, and is the same for every row.
    """
    result = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.95
    )
    return result.vectors.withColumn("audited_recall", F.lit(result.recall))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and count the removed lines per document."""
    return remove_similar_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def inner_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches for every 100th vector, quantising components in 1/1024 steps."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    quantised = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = vectors.withColumn("embedding", F.when(is_finite(), quantised))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and keep flag, using four-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(documents, 0.8, MinMaxHashing(shingle_words=4))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from each document and report the removed spans."""
    documents = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(documents.select("doc_id", "text"))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with valid turns and report the repairs made."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents to a near-uniform source mix, with the input token count as the budget."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(
        documents, target_entropy=TARGET_ENTROPY, max_epochs=MAX_EPOCHS
    ).documents


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overall and per-category toxicity probability and predicted label."""
    documents = read_table(spark, data_dir, "documents")
    chain = fit_chain(documents, read_table(spark, data_dir, "labels"))
    scored_df = score_toxicity(documents, chain)
    category_cols = (
        F.col("category_scores")[name].alias(f"p_{name}")
        for name in chain.categories[:-1]
    )
    return scored_df.select("doc_id", "toxicity", "toxic", *category_cols)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out 20% of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return bpe.round_trip(
        documents, load_multilingual_vocabulary(), packed=True
    ).select(
        "doc_id",
        F.expr("octet_length(token_ids) DIV 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
