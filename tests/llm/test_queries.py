"""Tests for the text queries on sample, edge-case and empty tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

from staylens.equivalent_sql import has_sql, sql_for
from staylens.llm import queries
from staylens.llm.__main__ import main
from staylens.llm.queries import QUERIES
from tests.comparison import assert_rows


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize(
    "query", [query for query in QUERIES if has_sql(query.__name__)]
)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    conn = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    result = query(spark, data_dir)
    expected = conn.sql(sql_for(query.__name__))
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    "query", [queries.document_languages, queries.secret_spans, queries.quality_scores]
)
def test_returns_non_null_result_for_every_edge_case_document(spark, odd_corpus, query):
    doc_count = queries.read_table(spark, odd_corpus, "documents").count()
    assert query(spark, odd_corpus).dropna().count() == doc_count


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_language_accuracy_on_held_out_documents(spark, training_dir):
    ground_truth = queries.read_table(spark, training_dir, "documents")
    predictions = queries.document_languages(spark, training_dir)
    held_out = predictions.filter("held_out").join(ground_truth, "doc_id")
    assert held_out.select(F.avg(F.expr("int(lang = lang_pred)"))).first()[0] > 0.95


def test_per_class_quality_recall_on_held_out_documents(spark, training_dir):
    ground_truth = queries.read_table(spark, training_dir, "labels")
    held_out = (
        queries.quality_scores(spark, training_dir)
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    recalls = (
        held_out.groupBy("quality")
        .agg(F.avg(F.expr("int(quality = predicted)")))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) > 0.85


def test_query_runs_from_cli(spark, training_dir, tmp_path):
    main(
        ["secret_spans", "--data", training_dir, "--output", f"{tmp_path}/spans"], spark
    )
    assert (
        not spark.read.parquet(f"{tmp_path}/spans")
        .filter("spans LIKE '%literal:%'")
        .isEmpty()
    )
