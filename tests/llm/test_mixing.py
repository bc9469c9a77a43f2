"""Tests for Poisson resampling against the exact distribution and target source weights."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F

from staylens.llm.mixing import mix_sources, poisson_quantile, repetition_rates
from tests.comparison import assert_rows, collect_rows, collect_values
from tests.llm.texts import COLLIDING_COLUMNS

TEXT_WITH_SOURCE = "doc_id bigint, text string, source string"
RATE = "source string, rate double"


def exact_quantile(probability: float, rate: float) -> int:
    pmf = (math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in count())
    return rate and next(
        k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability
    )


def test_quantiles_are_exact_for_small_and_large_rates(table):
    cases = [
        (p, rate)
        for p in (1e-9, 0.3, 0.5, 0.999999)
        for rate in (0, 0.01, 1, 7.5, 2000)
    ]
    quantile = poisson_quantile(F.col("p"), F.col("rate"))
    quantiles = table("p double, rate double", cases).select(quantile)
    assert collect_values(quantiles) == [exact_quantile(*case) for case in cases]


def test_rates_follow_weights_or_temperature(table):
    docs = table(
        TEXT_WITH_SOURCE, [(1, "x" * 90, "a"), (2, "x" * 10, None), (3, None, "empty")]
    )
    assert_rows(
        repetition_rates(docs),
        [("a", 90, 0.75, 75 / 90), (None, 10, 0.25, 2.5), ("empty", 0, 0.0, 0.0)],
    )
    assert_rows(
        repetition_rates(docs, {None: 3, "empty": 1, "absent": 1}, epochs=2),
        [("a", 90, 0.0, 0.0), (None, 10, 1.0, 20.0), ("empty", 0, 0.0, 0.0)],
    )
    with pytest.raises(ValueError):
        repetition_rates(docs, {"a": -1})


def test_mix_matches_target_weights_and_shuffles_deterministically(table):
    docs = table(
        TEXT_WITH_SOURCE,
        [(n, "text", "rare" if n < 500 else "common") for n in range(10_000)],
    )
    rates = repetition_rates(docs, {"rare": 1, "common": 3})
    mixed = collect_rows(mix_sources(docs, rates))
    for sample in (mixed, mixed[:2000]):
        assert sum(row[2] == "rare" for row in sample) / len(sample) == pytest.approx(
            0.25, abs=0.03
        )
    assert len(mixed) == pytest.approx(10_000, rel=0.03)
    assert [row[-1] for row in mixed] == sorted({row[-1] for row in mixed})
    assert Counter(row[0] for row in mixed) == {row[0]: row[3] for row in mixed}
    assert collect_rows(mix_sources(docs.repartition(5), rates)) == mixed
    assert collect_rows(mix_sources(docs, rates, seed=1)) != mixed


def test_replicates_edge_case_rows_with_all_columns(table, cluttered):
    rows = [
        (None, None, None),
        (1, "x" * 10**5, "a"),
        (1, "x" * 10**5, "a"),
        (2, "", "unrated"),
    ]
    docs = cluttered(TEXT_WITH_SOURCE, rows).withColumn("copy_index", F.lit("old"))
    mixed = mix_sources(docs, table(RATE, [(None, 500), ("a", 9)])).collect()
    assert {row[3 : 3 + len(COLLIDING_COLUMNS)] for row in mixed} == {
        ("mine",) * len(COLLIDING_COLUMNS)
    }
    for source, input_count in [(None, 1), ("a", 2)]:
        copies = [row for row in mixed if row.source == source]
        assert sorted(row.copy_index for row in copies) == sorted(
            [*range(copies[0].n_copies)] * input_count
        )
    assert {row.source for row in mixed} == {None, "a"}
