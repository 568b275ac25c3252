"""End-to-end tests that each pipeline stage processes the previous stage's output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderflow.llm.support.rows import (
    join_on_row_key,
    select_keyed_text_bytes,
    materialize_and_free_shuffles,
)
from tests.llm.corpora import make_edge_case_rows, generate_text
from tests.llm.test_jaccard import brute_force_jaccard
from tests.results import to_multiset

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, data_dir: str, output_dir: str) -> dict[str, list]:
    corpus_pipeline.run(spark, data_dir, output_dir=output_dir)
    return {
        name: spark.read.parquet(f"{output_dir}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES
    }


@pytest.fixture
def stored(spark, corpus, tmp_path):
    def write_inputs(documents: list[tuple], labels: list[tuple]) -> str:
        corpus(documents, DOCUMENTS_SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_applies_every_stage_to_sample(spark, sample_dir, sample, out):
    language_filtered, exact_deduplicated, near_deduplicated, mixed, pieces = run(
        spark, sample_dir, out
    ).values()

    def compute_english_share(rows: list) -> float:
        return sum(len(row.text.split()) for row in rows if row.lang == "en") / sum(
            len(r.text.split()) for r in rows
        )

    expected_components = brute_force_jaccard([row[:2] for row in exact_deduplicated])
    assert (
        set(sample)
        >= set(language_filtered)
        > set(exact_deduplicated)
        > set(near_deduplicated)
        > set(mixed)
    )
    assert len(language_filtered) >= 0.98 * len(sample)
    assert to_multiset(exact_deduplicated) == to_multiset(
        {row.text: row for row in sorted(language_filtered)}.values()
    )
    assert sorted(row.doc_id for row in near_deduplicated) == sorted(
        {component_id for _, _, component_id, _ in expected_components}
    )
    assert (
        abs(compute_english_share(mixed) - 0.52)
        < 0.04
        < compute_english_share(near_deduplicated) - 0.52
    )
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        {row.doc_id for row in mixed}
    )


def test_handles_edge_case_rows_and_preserves_columns(spark, stored, out):
    rows = [
        (doc_id, text, None if doc_id == 12 else "aa", None, None)
        for doc_id, text in make_edge_case_rows()
    ]
    labels = [(12, 1), (12, 1), (13, None), (None, 0), (99, 0)]

    *stage_outputs, pieces = run(
        spark,
        stored([*rows, (20, generate_text(1, 50, "bb"), "bb", "x", 1)], labels),
        out,
    ).values()

    assert [len(stage_rows) for stage_rows in stage_outputs] == [18, 15, 9, 9]
    assert len({tuple(stage_rows[0].__fields__) for stage_rows in stage_outputs}) == 1
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == Counter(
        row.doc_id for row in stage_outputs[-1]
    )


def test_empty_input_produces_empty_outputs(spark, stored, out):
    assert not any(run(spark, stored([], []), out).values())


def test_join_on_row_key_is_correct_with_saturated_id_bitmap(corpus, monkeypatch):
    monkeypatch.setattr("orderflow.llm.support.rows._BITMAP_WORDS", 1)
    docs_df = select_keyed_text_bytes(
        corpus([(None, "a"), (None, "b"), *((doc_id, "a") for doc_id in range(300))])
    )
    flagged_df = docs_df.filter("text = 'b' OR doc_id % 3 = 0").select(
        "doc_id", "row_key", F.lit(True).alias("found")
    )

    assert to_multiset(
        join_on_row_key(docs_df, flagged_df), "doc_id", "found"
    ) == to_multiset(
        [
            (None, None),
            (None, True),
            *((doc_id, doc_id % 3 == 0 or None) for doc_id in range(300)),
        ]
    )


def test_materialized_dataframe_is_readable_after_shuffle_cleanup(spark):
    shuffle_statuses = spark._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    initial_shuffle_ids = set(shuffle_statuses.keySet().mkString(" ").split())

    materialized_df = materialize_and_free_shuffles(
        spark.range(100).repartition(4).groupBy(F.col("id") % 10).count()
    )

    assert set(shuffle_statuses.keySet().mkString(" ").split()) <= initial_shuffle_ids
    assert to_multiset(materialized_df, "count") == to_multiset([(10,)] * 10)
