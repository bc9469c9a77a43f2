"""WARC round-trip tests. All pages and records, including forged and corrupt ones, are synthetic."""

import gzip
import random
import re
from datetime import UTC, datetime

import pytest

from staylens.llm.warc.reader import read_archives, resolve_revisits
from staylens.llm.warc.writer import write_archives
from staylens.session import required_settings
from tests.comparison import assert_rows, collect_values
from tests.llm.texts import PAGE, edge_case_texts


def record(block: bytes, version: str = "1.0") -> bytes:
    header = f"WARC/{version}\r\nWARC-Type: resource\r\ncontent-length:  {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def read_records_sequentially(data: bytes) -> list[tuple[str, bytes]]:
    records = []
    while data:
        header, rest = data.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and rest[length : length + 4] == b"\r\n\r\n"
        )
        records.append((header.decode(), rest[:length]))
        data = rest[length + 4 :]
    return records


def read_payloads(spark, archive_dir, **options) -> list[bytes]:
    return sorted(
        collect_values(
            read_archives(spark, str(archive_dir), **options).select("payload")
        )
    )


def test_round_trip_preserves_page_bytes(spark, cluttered, tmp_path):
    forged = "é\r\n\r\n" + (record(b"forged") * 3).decode()
    texts = [
        *edge_case_texts(),
        forged,
        forged,
        "y" * 99,
        "y" * 99,
        "é" * 50,
        "é" * 50,
        "\nWARC/1.",
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}\r\nWARC/1.1", text)
        for page_id, text in enumerate(texts)
    ]
    rows += [(None, None, forged), rows[13], rows[14]]
    archive_dir = tmp_path / "archives"
    write_archives(
        cluttered(PAGE, rows), str(archive_dir), datetime(2020, 1, 2, tzinfo=UTC)
    )

    written = [
        entry
        for file in archive_dir.glob("*.warc")
        for entry in read_records_sequentially(file.read_bytes())
    ]
    assert len(written) == len(rows)
    assert all("\r\nWARC-Date: 2020-01-02T00:00:00Z" in header for header, _ in written)

    original_id_by_revisit = {14: 13, 18: 17}
    records = resolve_revisits(
        read_archives(spark, str(archive_dir)), "page_id", "payload"
    )
    assert_rows(
        records.select("page_id", "url", "record_type", "response.*"),
        [
            (
                page_id,
                url and url.replace("\r\n", "%0D%0A"),
                "revisit" if page_id in original_id_by_revisit else "response",
                original_id_by_revisit.get(page_id, page_id),
                (text or "").encode(),
            )
            for page_id, url, text in rows
        ],
    )


@pytest.mark.parametrize("split_bytes", [211, 1 << 20])
def test_ignores_records_embedded_in_payloads_across_splits(
    spark, tmp_path, split_bytes
):
    rng = random.Random(1)
    # The fourth suffix is an embedded record that ends exactly where its enclosing record does,
    # so its next-record offset points to a real record.
    adversarial_suffixes = [
        b"",
        record(b"a") * 9,
        b"\nWARC/1.",
        b"\n" + record(b"b")[:-4],
    ]
    adversarial_suffixes.append(record(b"c" * 900)[:90])
    blocks = [
        rng.randbytes(rng.choice([0, 7, 300])) + rng.choice(adversarial_suffixes)
        for _ in range(40)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(map(record, blocks[:30])))
    gzip_members = (gzip.compress(record(block)) for block in blocks[30:])
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "empty.warc").touch()
    with required_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        assert read_payloads(spark, tmp_path) == sorted(blocks)


def test_corrupt_record_raises_if_strict_and_otherwise_skips_rest_of_file(
    spark, tmp_path
):
    (tmp_path / "cut.warc").write_bytes(
        record(b"sound") + record(record(b"inner") * 2)[:-9]
    )
    (tmp_path / "junk.warc").write_bytes(b"junk\n" + record(b"unreachable"))
    with pytest.raises(ValueError, match="damaged"):
        read_payloads(spark, tmp_path)
    assert read_payloads(spark, tmp_path, strict=False) == [b"sound"]
