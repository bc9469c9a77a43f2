"""Test file, catalog table, text line and topic sources."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from staylens import schemas
from staylens.sources.catalog import Database
from staylens.sources.files import PROVIDERS, Files
from staylens.sources.lines import read_lines, stream_lines
from staylens.sources.schema_check import SchemaConflictError
from staylens.sources.topics import (
    KafkaTopic,
    MessageTable,
    decode_messages,
    encode_messages,
    from_kafka_records,
    open_topic,
)
from staylens.streaming.backlog import append_and_read
from tests.comparison import assert_rows, collect_rows, collect_values

ID_NAME_SCHEMA = "id bigint, name string"
ROWS = [(1, 'Le "Zinc", \\ Hôtel 宿'), (1, ""), (None, None), (2**62, " padded ")]


@pytest.mark.parametrize("file_format", PROVIDERS)
def test_rows_round_trip_through_write_stream_and_read(
    spark, table, tmp_path, work, file_format
):
    source = Files(str(tmp_path / "inbox"), file_format)
    sink = Files(str(tmp_path / "copy"), file_format)
    source.write(table(ID_NAME_SCHEMA, ROWS))
    work.runner("copy").append(
        source.stream(spark, ID_NAME_SCHEMA), sink
    ).awaitTermination()
    assert_rows(sink.read(spark), ROWS)


def test_unknown_format_is_rejected():
    with pytest.raises(ValueError, match="unknown format"):
        Files("somewhere", "xlsx")


def test_read_supports_glob_patterns_and_recursive_lookup(spark, table, work):
    for i, folder in enumerate(["2016/10/01", "2016/11/02", "2017/01/03"]):
        (work / folder).write(table("id int", [(i,)]))
    assert_rows((work / "2016/*/*/*.parquet").read(spark, "id int"), [(0,), (1,)])
    assert work.output.read(spark, "id int", nested=True).count() == 3


def test_avro_read_applies_reader_schema_file(spark, table, tmp_path):
    fields = [
        {"name": "id", "type": ["long", "null"], "aliases": ["number"]},
        {"name": "name", "type": "string", "default": "unnamed"},
    ]
    avro_schema = {"type": "record", "name": "topLevelRecord", "fields": fields}
    schema_file = tmp_path / "named.avsc"
    schema_file.write_text(json.dumps(avro_schema))
    Files(str(tmp_path / "old"), "avro").write(table("number int", [(7,)]))

    files = Files(str(tmp_path / "old"), "avro", str(schema_file))

    assert_rows(files.read(spark, ID_NAME_SCHEMA), [(7, "unnamed")])
    assert_rows(
        Database.temporary(spark).expose("named", files, ID_NAME_SCHEMA),
        [(7, "unnamed")],
    )


def test_write_split_creates_table_for_every_name(table, work):
    split_col = F.when(F.col("id") == 1, "ones").otherwise("others")
    splits = work.output.write_split(
        table(ID_NAME_SCHEMA, ROWS), split_col, ["ones", "others", "none"]
    )
    for result, expected in zip(splits, [ROWS[:2], ROWS[2:], []], strict=True):
        assert_rows(result, expected)


@pytest.mark.parametrize("file_format", ["parquet", "avro"])
def test_source_columns_are_resolved_by_name(spark, table, tmp_path, file_format):
    files = Files(str(tmp_path), file_format)
    (files / "reordered").write(
        table("extra int, name string, id bigint", [(0, "a", 1)])
    )
    (files / "short").write(table("id bigint", [(2,)]))
    database = Database.temporary(spark)
    database.expose("named", files, ID_NAME_SCHEMA)
    assert_rows(
        spark.sql(f"SELECT * FROM {database.name}.named"), [(1, "a"), (2, None)]
    )


@pytest.mark.parametrize("file_format", ["parquet", "avro"])
def test_schema_conflict_in_one_of_many_files_fails_load(
    spark, table, tmp_path, file_format
):
    files = Files(str(tmp_path), file_format)
    (files / "sound").write(spark.range(4000, numPartitions=40))
    (files / "late delivery").write(table("id bigint, hotel_id string", [(1, "7")]))
    with pytest.raises(SchemaConflictError, match="hotel_id is string, not bigint"):
        Database.temporary(spark).expose("booking", files, schemas.BOOKING)


def test_schema_conflict_is_detected_in_empty_file(spark, table, work):
    work.output.write(table("user_id bigint, srch_ci int", []))
    with pytest.raises(
        SchemaConflictError, match="user_id is bigint, not int; srch_ci is int"
    ):
        Database.temporary(spark).expose("booking", work.output, schemas.BOOKING)


def test_managed_table_is_never_replaced(spark, table, work):
    database = Database.temporary(spark)
    table(ID_NAME_SCHEMA, ROWS).write.saveAsTable(f"{database.name}.named")
    with pytest.raises(ValueError, match="not external"):
        database.define("named", work.output, ID_NAME_SCHEMA)
    assert_rows(database.table("named"), ROWS)


def test_line_numbers_are_sequential_across_files_and_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    lines = [f"line {i}" for i in range(150)]
    (tmp_path / "b.csv").write_text("\n".join(lines[40:]))
    (tmp_path / "a.csv").write_text("\n".join(lines[:40]))
    assert_rows(read_lines(session, str(tmp_path)), enumerate(lines, start=1))


def test_single_text_file_can_be_streamed(spark, tmp_path, work):
    (tmp_path / "feed.txt").write_text("first\nsecond\n")
    lines = stream_lines(spark, str(tmp_path / "feed.txt"))
    assert_rows(append_and_read(lines, work, "lines"), [("first",), ("second",)])


def test_published_messages_decode_to_original_rows(spark, table, work):
    topic = MessageTable(work / "names")
    topic.publish(encode_messages(table(ID_NAME_SCHEMA, ROWS), key=F.col("id")))
    expected = [(key and str(key), key, name) for key, name in ROWS]
    assert_rows(decode_messages(topic.read(spark), ID_NAME_SCHEMA), expected)


def test_publish_assigns_increasing_offsets_and_is_idempotent_per_batch(
    spark, table, work
):
    topic = MessageTable(work / "names")
    for i, batch_id in enumerate([0, 1, 1, None]):
        topic.publish(encode_messages(table("id int", [(i,)])), batch_id)
    ordered_df = decode_messages(topic.read(spark).orderBy("msg_offset"), "id int")
    assert collect_values(ordered_df.select("id")) == [0, 1, 3]
    assert topic.last_publication(spark).read(spark).count() == 1


def test_kafka_uri_is_parsed_into_connector_options():
    # The broker hostnames are placeholders; the test never connects to them.
    topic = open_topic(
        "kafka://one.invalid:9092,two.invalid:9092/hotels?minPartitions=64"
    )
    shared = {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "minPartitions": "64",
    }
    assert isinstance(topic, KafkaTopic)
    assert topic.read_options() == {
        "subscribe": "hotels",
        "startingOffsets": "earliest",
        **shared,
    }
    assert topic.write_options() == {"topic": "hotels", **shared}


def test_kafka_records_are_converted_to_message_schema(table):
    schema = "key binary, value binary, topic string, partition int, offset bigint"
    sent_at = datetime(2017, 1, 1)
    record = (b"k", b"v", "hotels", 2, 9, sent_at.replace(tzinfo=UTC))
    messages = from_kafka_records(table(f"{schema}, timestamp timestamp", [record]))
    assert messages.dtypes == table(schemas.MESSAGE, []).dtypes
    assert collect_rows(messages) == [(9, 2, "hotels", sent_at, b"k", b"v")]
