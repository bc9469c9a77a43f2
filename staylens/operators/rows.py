"""Helpers for ranking, deduplicating, replicating and extending rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import get_shuffle_partitions


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown inlines a projected expression into every filter that references it, which
    would parse the same text several times. These filters are not pushed through a generator.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(record)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, matching them by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_col`.

    Spark also applies the limit map-side, so hot keys are truncated before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the latest row according to `order_by`."""
    newest_first = [F.desc(name) for name in order_by]
    return top_n_per_key(rows, keys, newest_first, 1, "_rank").drop("_rank")


def repeat_rows(
    rows: DataFrame, count_col: str, index_col: str, chunk: int = 10_000
) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `index_col`.

    Copies are generated in chunks spread across partitions, so a huge count does not cause skew.
    """
    chunk_start = F.col("_first")
    total = F.col(count_col)
    chunks = rows.filter(total > 0).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), total, F.lit(chunk)))
    )
    return (
        chunks.repartition(get_shuffle_partitions(rows.sparkSession))
        .withColumn(
            index_col,
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + (chunk - 1), total))
            ),
        )
        .drop("_first")
    )
