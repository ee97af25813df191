"""End-to-end pipeline tests using synthetic documents alongside the sample dataset."""

from __future__ import annotations

import shutil
from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from refinery.scratch import store_as_table
from tests.llm.support import (
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support.compare import collect_multiset, collect_by_key
from tests.support.rows import create_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def wrap_text(text, words_per_line):
    words = text.split()
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, len(words), words_per_line)
    )


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    rng = Random(0)
    original = random_text(rng, 300)
    footer = random_text(rng, 12)
    unique_text = random_text(rng, 40)
    texts = {
        1: f"{wrap_text(original, 100)}\n{footer}",
        2: f"{random_text(rng, 40)} idiot moron trash loser",
        3: f"{unique_text}\n{footer}",
        4: footer,
        5: wrap_text(replace_random_words(rng, original, 1), 30),
        6: None,
        7: "",
        None: random_text(rng, 20_000),
    }
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in [*texts.items(), (7, "")]
    ]
    docs_df, ids_by_stage = create_dataframe(DOCUMENTS_SCHEMA, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == create_dataframe(DOCUMENTS_SCHEMA, []).dtypes
        docs_df = store_as_table(
            stage(spark, with_conflicting_columns(docs_df), str(sample_dir))
        ).rows
        ids_by_stage[name] = {
            doc_id for (doc_id,) in collect_multiset(docs_df, "doc_id")
        }
        if name == "line_dedup":
            assert collect_by_key(docs_df.where("doc_id = 3"), "text", "n_chars") == {
                unique_text: len(unique_text)
            }

    assert {name: set(texts) - ids for name, ids in ids_by_stage.items()} == {
        "toxicity": {2},
        "line_dedup": {2, 4},
        "near_dedup": {2, 4, 5},
        "source_mixing": {2, 4, 5},
        "bpe": {2, 4, 5},
    }
    assert collect_multiset(docs_df, "round_trip") == {(True,): 6}


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    empty_table = pq.read_schema(sample_dir / "documents.parquet").empty_table()
    pq.write_table(empty_table, tmp_path / "documents.parquet")
    shutil.copy(sample_dir / "labels.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
