"""Pipeline that turns raw documents into a shuffled training data mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result
is written as Parquet to shared storage and read back, so losing an executor recomputes at most one
stage. See the docstring of each stage's operator for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.jaccard.join import drop_near_duplicates
from staylens.llm.line_frequency import clean_documents
from staylens.llm.mixing import mix_sources
from staylens.llm.queries import read_table
from staylens.llm.rows import stored
from staylens.llm.secret_scan import redact_secrets
from staylens.llm.winnowing import drop_contaminated


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or boilerplate-heavy documents."""
    return _recompute_n_chars(clean_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles), keeping the first."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their content in the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping the documents that contain them."""
    return _recompute_n_chars(redact_secrets(docs))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle documents, weighting each source by the square root of its size."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_redaction", secret_redaction),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` as the length of `text`, or null if `text` is null."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
