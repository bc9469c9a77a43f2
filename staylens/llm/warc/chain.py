"""Distinguish WARC records from false positives by following lengths from the start of a file.

Each candidate's declared length gives the offset of its successor, and the real records are those
reachable from offset 0. The successor is usually the very next candidate, so each task first
contracts such runs to a single hop. Pointer jumping then follows the hops, doubling its stride on
each iteration.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.rows import stored


def mark_reachable(candidates: DataFrame) -> DataFrame:
    """Add a `reachable` column flagging the candidates reachable from the start of their file.

    Expects the columns `file`, `split` (the file split containing the candidate), `offset`,
    `next_offset` (of the following candidate), `successor` (the declared offset of the next record,
    or null) and `file_end`.
    """
    desc_window = Window.partitionBy("file", "split").orderBy(F.desc("offset"))
    ends_run = (F.row_number().over(desc_window) == 1) | ~F.equal_null(
        "successor", "next_offset"
    )
    run_end = F.when(F.col("ends_run"), F.struct("offset", "successor"))
    candidate_runs = (
        candidates.withColumn("ends_run", ends_run)
        .withColumn("end", F.last(run_end, ignorenulls=True).over(desc_window))
        .withColumns({"run": F.col("end.offset"), "target": F.col("end.successor")})
        .drop("ends_run", "end")
    )
    candidate_runs = stored(candidate_runs, "candidate-runs")

    entries = _reached_entries(candidate_runs).select(
        "file", "run", F.col("offset").alias("entry")
    )
    is_reachable = F.coalesce(F.col("offset") >= F.col("entry"), F.lit(False))
    return candidate_runs.join(entries, ["file", "run"], "left").select(
        *candidates.columns, is_reachable.alias("reachable")
    )


def _reached_entries(candidate_runs: DataFrame) -> DataFrame:
    """Return the candidates at which the chain from offset 0 enters a run.

    After n iterations, a chain's first 2**n entries are reached and `target` points 2**n hops ahead.
    """
    join_keys = ["file", "offset"]
    is_file_start = F.col("offset") == 0
    target_offset = F.col("target").alias("offset")
    run_targets = candidate_runs.filter(F.col("offset") == F.col("run")).select(
        "file", target_offset
    )
    entries = run_targets.union(candidate_runs.filter(is_file_start).select(*join_keys))
    hops = candidate_runs.join(entries, join_keys, "left_semi").select(
        *join_keys,
        "run",
        F.when(F.col("target") < F.col("file_end"), F.col("target")).alias("target"),
        is_file_start.alias("reached"),
    )
    hops = stored(hops, "hops")
    while not hops.filter(is_file_start & F.col("target").isNotNull()).isEmpty():
        reached_targets = hops.filter("reached").select(
            "file", target_offset, F.lit(True).alias("landed")
        )
        next_hops = hops.select(
            "file", F.col("offset").alias("target"), F.col("target").alias("next")
        )
        hops = hops.join(reached_targets, join_keys, "left").join(
            next_hops, ["file", "target"], "left"
        )
        is_reached = F.coalesce("landed", "reached").alias("reached")
        hops = stored(
            hops.select(*join_keys, "run", F.col("next").alias("target"), is_reached),
            "hops",
        )
    return hops.filter("reached")
