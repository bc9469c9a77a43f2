"""Source mixing to target weights by Poisson resampling of documents.

A source's sampling rate is its target size in the mix divided by its actual size. Each document's
hash is mapped to a uniform value, which the inverse Poisson CDF at the source's rate turns into a
copy count. Documents are sampled independently, so a large source is never collected in one place
and task retries produce the same result.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.rows import restore_columns, stash_columns, stored
from staylens.operators.joins import null_safe_join
from staylens.session import get_shuffle_partitions

# Documents with more copies than this are spread across tasks in chunks before being exploded.
_COPIES_PER_CHUNK = 64


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return the `size`, target `weight` and sampling `rate` of each `source`.

    `weights` need not sum to 1, and omitted sources get weight 0. By default, a source is weighted
    by its size to the power of 1 / `temperature`, which upsamples small sources. The mix is
    `epochs` times as large as the input. A document's `size` defaults to its character count.

    Null is treated as a regular source. A source of size 0 cannot be resampled to a target weight,
    so its weight and rate are 0 and the remaining weights are renormalized.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "temperature must be positive; epochs and weights finite and not negative"
        )
    size = F.length("text") if size is None else size
    sources = docs.groupBy("source").agg(F.zeroifnull(F.sum(size)).alias("size"))
    if weights is None:
        sources = sources.withColumn("wanted", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = docs.sparkSession.createDataFrame(
            weight_rows, "source string, wanted double"
        )
        sources = null_safe_join(sources, weights_df, ["source"], "left")
    effective_weight = F.when(F.col("size") > 0, F.col("wanted"))
    sources = stored(sources.withColumn("wanted", effective_weight), "source-sizes")

    def sum_column(name: str) -> Column:
        return sources.select(F.sum(name)).scalar()

    weight = F.zeroifnull(F.try_divide("wanted", sum_column("wanted")))
    rate = F.zeroifnull(F.try_divide(weight * epochs * sum_column("size"), "size"))
    # Round so that the rate does not depend on floating-point summation order.
    rates = sources.select(
        "source", "size", weight.alias("weight"), F.round(rate, 9).alias("rate")
    )
    return stored(rates, "source-rates")


def poisson_quantile(probability: Column, rate: Column) -> Column:
    """Return the smallest count at which the Poisson CDF with mean `rate` exceeds `probability`.

    Terms are computed in log space because exp(-rate) underflows to 0 from a rate of about 746.
    """

    def make_state(log_term: Column, cumulative: Column, count: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), cumulative.alias("sum"), count.alias("count")
        )

    def add_term(acc: Column, count: Column) -> Column:
        log_term = acc["log_term"] + F.log(rate / count)
        next_state = make_state(log_term, acc["sum"] + F.exp(log_term), count)
        return F.when(acc["sum"] > probability, acc).otherwise(next_state)

    # Beyond this upper bound, the CDF is indistinguishable from 1 in double precision.
    counts = F.sequence(F.lit(1).cast("bigint"), F.ceil(rate + 9 * F.sqrt(rate)) + 15)
    initial_state = make_state(-rate, F.exp(-rate), F.lit(0).cast("bigint"))
    return F.aggregate(counts, initial_state, add_term, lambda acc: acc["count"])


def mix_sources(
    docs: DataFrame, rates: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Resample rows of `doc_id`, `text` and `source` at their source's rate, in random order.

    `rates` comes from `repetition_rates` and is computed from `docs` by default. Each output row
    has all input columns, the document's `n_copies`, a 0-based `copy_index`, and the `shuffle_key`
    by which the result is globally sorted. These overwrite input columns of the same name.

    Sampling is deterministic given `seed`, ids and texts. Null ids and texts are sampled normally,
    duplicate rows each get the same copies, and rows whose source has no rate are dropped.
    """
    rates = repetition_rates(docs) if rates is None else rates
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    uniform = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    rates = rates.select("source", F.col("rate").cast("double"))
    with_rates = null_safe_join(
        stash_columns(docs, "source", doc_hash), rates, ["source"]
    )
    with_counts = with_rates.withColumn(
        "n_copies", poisson_quantile(uniform, F.col("rate"))
    )

    last_copy = F.col("n_copies") - 1
    chunk_starts = F.when(
        last_copy >= 0, F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_CHUNK))
    )
    chunks = with_counts.withColumn("first_copy", F.explode(chunk_starts))
    if not rates.filter(F.col("rate") > _COPIES_PER_CHUNK).isEmpty():
        chunks = chunks.repartition(
            get_shuffle_partitions(docs.sparkSession), "draw", "first_copy"
        )
    chunk_end = F.least(F.col("first_copy") + _COPIES_PER_CHUNK - 1, last_copy)
    copies = restore_columns(
        chunks.withColumn("copy_index", F.explode(F.sequence("first_copy", chunk_end))),
        n_copies=F.col("n_copies"),
        copy_index=F.col("copy_index"),
        shuffle_key=F.xxhash64("draw", "copy_index"),
    )
    return copies.orderBy("shuffle_key")
