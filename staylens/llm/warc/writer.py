"""Write pages as WARC 1.1 records with deduplicated payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.rows import LOW_DISK_CONF, stored
from staylens.operators.joins import lookup_join
from staylens.session import preferred_settings
from staylens.sources import paths

LINE_END = "\r\n"
BLANK_LINE = 2 * LINE_END
PAGE_ID_FIELD = "X-Page-ID"

# Standard WARC profile URI for a revisit whose payload is identical to the original's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to `.warc` files in a new `output_dir`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID becomes
    a response record and its duplicates become revisit records referring to it. All other pages are
    responses. Each task writes one file through Spark's commit protocol, so task retries do not
    duplicate output.

    Null `html` produces an empty payload, and a null `url` or `page_id` omits that header field.
    Pages with a null ID or tied for the smallest ID are never revisits. Duplicate rows produce
    duplicate records. Line breaks in URLs are percent-encoded. Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    captures = pages.select(
        "page_id",
        url.alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn(
        "record_id", _record_id(F.to_json(F.struct("page_id", "url", "digest")))
    )

    revisits = _find_revisits(
        captures.filter(F.octet_length("payload") >= min_revisit_bytes)
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = captures.join(revisits, "record_id", "left").select(
        _serialize_record(warc_date)
    )
    with preferred_settings(spark, LOW_DISK_CONF):
        records.write.text(output_dir, lineSep=BLANK_LINE)
    for name in paths.list_entry_names(spark, output_dir):
        if name.startswith("part-"):
            paths.move(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc",
            )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return the `record_id` of each revisit and the `original` record it refers to."""
    digests = stored(
        captures.filter(F.col("page_id").isNotNull()).drop("payload"), "payload-digests"
    )
    originals = digests.groupBy("digest").agg(
        F.min(F.struct("page_id", "record_id", "url")).alias("original"),
        F.max("page_id").alias("last_id"),
    )
    duplicate_digests = originals.filter(F.col("last_id") > F.col("original.page_id"))
    revisits = lookup_join(digests, duplicate_digests, "digest").filter(
        F.col("page_id") > F.col("original.page_id")
    )
    return stored(revisits.select("record_id", "original").distinct(), "revisits")


def _record_id(record_key: Column) -> Column:
    """Build a deterministic, name-based UUID so that record IDs are stable across retries."""
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(record_key, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value)) for name, value in fields.items()
    )
    return F.concat(F.concat_ws(LINE_END, F.lit(first_line), *lines), F.lit(BLANK_LINE))


def _serialize_record(warc_date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length("payload"),
        },
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": warc_date,
            "WARC-Target-URI": F.col("url"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": F.col("original.record_id"),
            "WARC-Refers-To-Target-URI": F.col("original.url"),
            PAGE_ID_FIELD: F.col("page_id"),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.octet_length(http_header) + F.octet_length(body),
        },
    )
    return F.concat(warc_header, http_header, body)
