"""Tests that each corpus pipeline stage handles injected defects and leaves clean documents unchanged."""

import pytest

import corpus_pipeline
from staylens.llm.queries import read_table
from staylens.llm.rows import stored
from tests.comparison import assert_rows, collect_rows
from tests.llm.conftest import write_corpus
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    DOCUMENT,
    TextGenerator,
    with_edge_case_rows,
)


def test_each_stage_produces_expected_output(spark, tmp_path):
    generator = TextGenerator(1)
    clean_texts = {doc_id: generator.text(120) for doc_id in range(30)}
    benchmark_text = generator.text(20)
    dirty_texts = {
        **{
            doc_id: f"{clean_texts[doc_id]}\nAll rights reserved" for doc_id in range(8)
        },
        30: "too short",
        31: None,
        32: generator.edited(clean_texts[0], 1),
        33: clean_texts[9],
        34: f"{generator.text(100)} {benchmark_text}",
        # Dummy token, not a real credential.
        35: f'{generator.text(60)} token = "k3J9x0QmZ7pL2vTb"',
    }
    documents = [
        {"doc_id": doc_id, "text": text, "source": "web", "n_chars": len(text or "")}
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=documents,
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )

    redacted_text = dirty_texts[35].replace("k3J9x0QmZ7pL2vTb", "[SECRET]")
    remaining_by_stage = [
        {doc_id: dirty_texts[doc_id] for doc_id in (32, 33, 34, 35)},
        {doc_id: dirty_texts[doc_id] for doc_id in (34, 35)},
        {35: dirty_texts[35]},
        {35: redacted_text},
    ]
    docs = read_table(spark, data_dir, "documents")
    input_dtypes = docs.dtypes
    for (name, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs = stored(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes
        assert_rows(
            docs,
            [
                (n, text, None, "web", len(text))
                for n, text in (clean_texts | remaining).items()
            ],
        )

    mixed = collect_rows(corpus_pipeline.source_mixing(spark, docs, data_dir))
    assert len({row[0] for row in mixed}) < len(mixed)
    assert_rows(corpus_pipeline.run(spark, data_dir), mixed)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, cluttered, odd_corpus, name
):
    docs = cluttered(
        DOCUMENT,
        with_edge_case_rows([(n, TextGenerator(n + 1).text(50)) for n in range(9)]),
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus)
    num_columns = len(docs.columns)
    assert result.dtypes[:num_columns] == docs.dtypes
    assert {row[5:num_columns] for row in collect_rows(result)} == {
        ("mine",) * len(COLLIDING_COLUMNS)
    }


def test_pipeline_handles_edge_case_and_empty_corpora(spark, odd_corpus, empty_corpus):
    assert (
        corpus_pipeline.run(spark, odd_corpus)
        .filter("text IS NULL OR n_chars < 39")
        .isEmpty()
    )
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
