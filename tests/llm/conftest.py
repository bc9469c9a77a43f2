"""Corpus and DataFrame fixtures for the text processing tests."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import arrow_table
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    DOCUMENT,
    ITEM,
    LABEL,
    PAGE,
    edge_case_texts,
)

SCHEMAS = {"documents": DOCUMENT, "pages": PAGE, "benchmark": ITEM, "labels": LABEL}


def write_corpus(data_dir: Path, **tables: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def cluttered(table):
    """Like `table`, but adds columns whose names collide with the jobs' internal columns."""

    def create_df(schema: str, rows):
        return table(schema, rows).select(
            "*", *(F.lit("mine").alias(name) for name in COLLIDING_COLUMNS)
        )

    return create_df


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    texts = list(enumerate(edge_case_texts() * 2))
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            {
                "doc_id": n,
                "text": text,
                "lang": [None, "en"][n % 2],
                "source": [None, "s"][n % 2],
            }
            for n, text in texts
        ],
        pages=[{"page_id": n, "html": text} for n, text in texts],
        benchmark=[{"item_id": n, "text": text} for n, text in texts[:12]],
        labels=[{"doc_id": n, "quality": [None, 0, 1][n % 3]} for n, _ in texts],
    )
