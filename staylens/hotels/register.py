"""Load CSV batches, upsert them into the hotel register, and reconcile it with other sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens import schemas
from staylens.functions.numbers import parse_double, parse_long
from staylens.functions.records import parse_csv_record
from staylens.operators.rows import latest_per_key, with_computed
from staylens.sources.batch_folder import BatchFolder
from staylens.sources.files import Files
from staylens.sources.topics import MESSAGE_ORDER, Topic, encode_messages

COLUMNS = schemas.field_names(schemas.HOTEL)
MERGED_HOTEL_SCHEMA = f"{schemas.HOTEL}, outcome string"

_TEXT_COLUMNS = ["hotel_name", "country", "city", "address"]
_COORDINATE_COLUMNS = ["latitude", "longitude"]


def parse_hotel_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines and return the typed hotels with their `line_id`, and the rejected lines.

    A valid line has seven well-formed fields and starts with an integer id. Empty fields and
    non-numeric coordinates become null.
    """
    fields = F.col("fields")
    parsed = with_computed(lines, fields=parse_csv_record(F.col("raw_line"), COLUMNS))
    parsed = parsed.withColumn("id", parse_long(fields["id"]))
    accepted = parsed.filter(F.col("id").isNotNull()).select(
        "line_id",
        "id",
        *(F.nullif(fields[name], F.lit("")).alias(name) for name in _TEXT_COLUMNS),
        *(parse_double(fields[name]).alias(name) for name in _COORDINATE_COLUMNS),
    )
    return accepted, parsed.filter(F.col("id").isNull()).select("line_id", "raw_line")


def load_hotel_lines(lines: DataFrame, table: Files, quarantine: Files) -> DataFrame:
    """Write valid hotels to `table`, quarantine rejected lines, and return the written hotels."""
    accepted, rejected = parse_hotel_lines(lines)
    quarantine.write(rejected)
    return table.write(accepted)


def upsert_hotels(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest record for each hotel by `line_id`, recording the result in `outcome`."""
    values = F.struct(*_TEXT_COLUMNS, *_COORDINATE_COLUMNS)
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    latest = latest_per_key(updates, ["id"], ["line_id"])
    return (
        register.select("id", values.alias("old"))
        .join(latest.select("id", values.alias("new")), "id", "full")
        .select("id", F.coalesce(new, old).alias("hotel"), outcome.alias("outcome"))
        .select("id", "hotel.*", "outcome")
    )


def upsert_hotel_lines(
    register: DataFrame, lines: DataFrame, versions: BatchFolder, quarantine: Files
) -> DataFrame:
    """Upsert CSV lines into the register, then write and return the result as a new version.

    Readers of `versions.latest()` see the previous version until the write completes.
    """
    accepted, rejected = parse_hotel_lines(lines)
    quarantine.write(rejected)
    versions.write(upsert_hotels(register, accepted), versions.next_id())
    return versions.latest()


def publish_sample(hotels: DataFrame, topic: Topic, size: int) -> None:
    """Publish the `size` hotels with the lowest ids as JSON messages without a key."""
    topic.publish(encode_messages(hotels.select(COLUMNS).orderBy("id").limit(size)))


def reconcile(
    hotels: DataFrame, hotel_messages: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Report each hotel id's occurrences per source and flag topic/register location mismatches."""
    hotel_id = F.col("id").alias("hotel_id")
    location = F.struct("country", "city")
    registered = hotels.select(hotel_id, location.alias("registered_place"))
    published = hotel_messages.groupBy(hotel_id).agg(
        F.count("*").alias("messages"),
        F.max_by(location, F.struct(*MESSAGE_ORDER)).alias("published_place"),
    )
    booking_counts = (
        bookings.filter(F.col("hotel_id").isNotNull()).groupBy("hotel_id").count()
    )
    return (
        registered.join(published, "hotel_id", "full")
        .join(booking_counts, "hotel_id", "full")
        .select(
            "hotel_id",
            F.col("registered_place").isNotNull().alias("in_register"),
            F.zeroifnull("messages").alias("message_count"),
            F.zeroifnull("count").alias("booking_count"),
            (F.col("registered_place") != F.col("published_place")).alias(
                "place_differs"
            ),
        )
    )
