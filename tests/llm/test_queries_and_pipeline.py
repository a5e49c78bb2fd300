"""Tests for the corpus queries against reference SQL, and for each pipeline stage."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from mealclock.llm import queries, queries_sql
from mealclock.runtime import create_small_dataframe, store_columns
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    random_text,
    collect_sorted,
    sample,
    add_conflicting_columns,
)

REFERENCE_SQL = {
    queries.exact_dedup: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.near_dedup: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.decontamination: queries_sql.BENCHMARK_OVERLAP,
    queries.warc_archive: queries_sql.ARCHIVE_RECORDS,
}
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = random_text(100, 15)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark = create_small_dataframe(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(REFERENCE_SQL[query]).arrow())
    assert_same_rows(query(spark, sample_dir).toArrow(), expected)


def test_each_stage_removes_expected_content(cramped, data_dir):
    texts = {
        1: random_text(1, 200),
        2: "12345 ???",
        3: None,
        4: random_text(1, 200).replace(" ", "\n "),
        5: random_text(1, 195),
        6: f"{random_text(6, 50)} {BENCHMARK_ITEM}",
        7: f"{random_text(7, 60_000)} {BENCHMARK_ITEM}",
        8: "",
        None: random_text(9, 40),
    }
    rows = [
        (n, text, n and "xa", None, text and len(text) or 0)
        for n, text in texts.items()
    ]
    docs = input_docs = add_conflicting_columns(
        create_small_dataframe(cramped, [*rows, rows[0]], DOCUMENTS_SCHEMA)
    )
    expected_ids_by_stage = [[1, 1, 4, 5, 6, 7], [1, 5, 6, 7], [1, 6, 7], [1, 7]]
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (name, stage), expected_ids in zip(
        filter_stages, expected_ids_by_stage, strict=True
    ):
        docs = store_columns(stage(cramped, docs, data_dir), name)
        assert docs.dtypes == input_docs.dtypes
        actual = collect_sorted(docs, "doc_id", "row_key", "_salt")
        assert actual == [(n, "mine", "mine") for n in [*expected_ids, None]]
    decontaminated_text = f"{random_text(7, 60_000)} "
    assert collect_sorted(docs.where("doc_id = 7"), "text", "n_chars") == [
        (decontaminated_text, len(decontaminated_text))
    ]
    encoded = collect_sorted(encode(cramped, docs, data_dir), "doc_id", "round_trip")
    assert encoded == [(1, True), (7, True), (None, True)]


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, data_dir
):
    docs = create_small_dataframe(
        spark, [(1, "é", None, None, 1), (2, "1", None, None, 1)], DOCUMENTS_SCHEMA
    )
    assert collect_sorted(
        corpus_pipeline.keep_known_languages(spark, docs, data_dir), "doc_id"
    ) == [(1,)]


def test_pipeline_handles_empty_corpus(spark, data_dir):
    create_small_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_pipeline_removes_duplicate_and_contaminated_documents_from_sample(
    spark, sample_dir
):
    encoded = corpus_pipeline.run(spark, sample_dir)
    retained_ids = {
        doc_id
        for doc_id, round_trip_ok in collect_sorted(encoded, "doc_id", "round_trip")
        if round_trip_ok
    }
    duplicates = queries.exact_dedup(spark, sample_dir).where("NOT kept")
    contaminated = queries.decontamination(spark, sample_dir).where("contaminated")
    assert retained_ids.isdisjoint(
        row.doc_id for row in [*duplicates.collect(), *contaminated.collect()]
    )
    assert (
        len(retained_ids)
        == encoded.count()
        > 0.85 * len(sample(sample_dir, "documents"))
    )
