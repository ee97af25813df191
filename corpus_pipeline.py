"""Build a tokenised training dataset from raw documents.

The pipeline filters toxic documents, deduplicates lines and documents, resamples by source, and
tokenises the result. Each stage writes Parquet to the session's shared directory for the next to
read, which avoids recomputation and limits retries after an executor loss to that executor's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import bpe
from refinery.llm.batches import encode_utf8
from refinery.llm.lines import remove_similar_lines
from refinery.llm.minhash import drop_near_duplicates
from refinery.llm.mixing import mix_sources
from refinery.llm.queries import (
    MAX_EPOCHS,
    TARGET_ENTROPY,
    load_multilingual_vocabulary,
    read_table,
)
from refinery.llm.toxicity import fit_chain, score_toxicity
from refinery.scratch import release, store_as_table

# Output columns of every stage except the last. Extra input columns are dropped.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier chain fitted on the labelled data in ``sf_dir``.

    Documents with null or empty text are kept. If there are no labels, all documents are kept.
    """
    classifier_chain = fit_chain(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        score_toxicity(docs, classifier_chain)
        .where(~F.col("toxic"))
        .select(*DOCUMENT_COLUMNS)
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars`` for modified documents.

    Documents with all lines removed are dropped. Those already null or blank are left unchanged.
    """
    has_removed_lines = F.col("n_removed_lines") > 0
    return (
        remove_similar_lines(docs)
        .where(~has_removed_lines | (F.col("n_kept_lines") > 0))
        .withColumn(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(*DOCUMENT_COLUMNS)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping one row with the lowest id per group.

    Rows with no words or no id are always kept.
    """
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to balance sources at the same total size, returning one row per sample.

    A null source is treated as its own source. Sources with no words get zero weight.
    """
    mixture = mix_sources(docs, target_entropy=TARGET_ENTROPY, max_epochs=MAX_EPOCHS)
    return mixture.documents.select(*DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row and check that it decodes to the original text. Null text has no tokens."""
    return bpe.round_trip(docs, load_multilingual_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == encode_utf8("text")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mixing", mix),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in STAGES:
        stage_output = store_as_table(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        docs = stage_output.rows
        previous_outputs = [stage_output]
    return docs
