"""Synthetic ARC files round-trip through WARC byte for byte, and corrupt files are rejected."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, unix_seconds

from rentmill.llm.archives.arc import read_arc
from rentmill.llm.archives.conversion import convert_archives
from rentmill.llm.archives.files import CorruptArchiveError, list_archives
from rentmill.llm.archives.warc import compress_record, read_warc, iter_warc_records
from rentmill.operators.bounded import create_small_dataframe

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# A payload that mimics ARC and WARC record headers and delimiters.
ADVERSARIAL_PAYLOAD = b"\n\nhttp://x/ 0.0.0.0 19990101000000 text/html 3\r\n\r\nWARC/1.1\r\n\x00\xff".ljust(
    1000
)


def build_arc_records(
    version: int, captures: list[tuple[str, str, bytes]]
) -> list[bytes]:
    extra_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    version_block = (
        "filedesc://crawl.arc",
        "19960923142103",
        b"%d 0 Test\nURL IP-address\n" % version,
    )
    return [
        f"{url} 192.0.2.7 {date} text/html{extra_fields} {len(content)}\n".encode()
        + content
        + b"\n"
        for url, date, content in [version_block, *captures]
    ]


@pytest.mark.parametrize("version", [1, 2])
def test_read_arc_parses_v1_and_v2_headers(version):
    captures = [
        ("http://a/a b é", "199901020304", ADVERSARIAL_PAYLOAD),
        ("dns:a", "20000229", b""),
    ]
    _, *records = read_arc(io.BytesIO(b"\n".join(build_arc_records(version, captures))))
    assert records == [
        (
            "http://a/a%20b%20%C3%A9",
            "192.0.2.7",
            "1999-01-02T03:04:00Z",
            "text/html",
            ADVERSARIAL_PAYLOAD,
        ),
        ("dns:a", "192.0.2.7", "2000-02-29T00:00:00Z", "text/html", b""),
    ]


@pytest.mark.parametrize(
    ("old", "new"),
    [(b"1 0 T", b"3 0 T"), (b"1 0 T", b"2 0 T"), (b" 5\n", b" 9\n"), (b" 5\n", b" 2\n")]
    + [(b" 5\n", b" -5\n"), (b"19990101", b"19991301"), (b"filedesc", b"http")],
)
def test_corrupt_arc_file_raises(old, new):
    content = b"".join(
        build_arc_records(1, [("http://a/", "19990101000000", b"hello")])
    )
    with pytest.raises(CorruptArchiveError):
        list(read_arc(io.BytesIO(content.replace(old, new))))


def test_round_trip_with_revisits_across_files(spark, tmp_path):
    large_payload = bytes(range(256)) * 40_000
    captures_a = [
        ("http://late/", "20030101000000", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        ("http://small/1", "20030101000000", HTTP_HEADER + ADVERSARIAL_PAYLOAD[:999]),
        ("http://empty/", "20030101000000", HTTP_HEADER),
    ]
    captures_b = [
        ("http://early/", "20020101000000", HTTP_HEADER + ADVERSARIAL_PAYLOAD),
        ("http://small/2", "20020101000000", HTTP_HEADER + ADVERSARIAL_PAYLOAD[:999]),
        ("ftp://huge/", "20020101000000", large_payload),
        captures_a[0],
    ]
    input_dir = tmp_path / "old crawl"
    input_dir.mkdir()
    (input_dir / "a.arc").write_bytes(b"".join(build_arc_records(1, captures_a)))
    (input_dir / "b.arc.gz").write_bytes(
        b"".join(map(gzip.compress, build_arc_records(2, captures_b)))
    )
    archives_df = list_archives(spark, str(input_dir), "*.arc*")
    dirty_df = archives_df.union(archives_df).union(
        create_small_dataframe(spark, [(None,)], "path string")
    )

    converted_df = convert_archives(
        dirty_df.withColumn("name", lit(1)), str(tmp_path / "new")
    )
    assert sorted(row[2:] for row in converted_df.collect()) == [(3, 1), (4, 1)]
    records = read_warc(converted_df).withColumn("date", unix_seconds("date")).collect()
    assert len({record.record_id for record in records}) == len(records) == 11
    by_url = {record.url: record for record in records}
    for url, _, content in captures_a[1:] + captures_b[:3]:
        assert by_url[url].http_head.encode() + by_url[url].payload == content
    original = by_url["http://early/"]
    revisit = by_url["http://late/"]
    assert (revisit.record_type, revisit.refers_to, revisit.payload) == (
        "revisit",
        original.record_id,
        b"",
    )
    assert (
        revisit.payload_digest
        == original.payload_digest
        == hashlib.sha1(ADVERSARIAL_PAYLOAD).hexdigest()
    )
    assert (original.date, by_url["ftp://huge/"].record_type) == (
        1009843200,
        "resource",
    )

    def read_files(dir_name: str) -> dict[str, bytes]:
        return {
            path.name: path.read_bytes() for path in Path(tmp_path, dir_name).iterdir()
        }

    convert_archives(archives_df, str(tmp_path / "again"))
    assert read_files("new") == read_files("again") and set(read_files("new")) == {
        "a.warc.gz",
        "b.warc.gz",
    }


def test_conversion_accepts_empty_input_and_rejects_name_collisions(spark, tmp_path):
    empty_df = convert_archives(
        create_small_dataframe(spark, [], "path string"), str(tmp_path)
    )
    assert read_warc(empty_df).count() == 0
    colliding_df = create_small_dataframe(
        spark, [("/x/a.arc",), ("/y/a.arc.gz",)], "path string"
    )
    with pytest.raises(ValueError, match="named a"):
        convert_archives(colliding_df, str(tmp_path))


def test_corrupt_warc_file_raises(spark, tmp_path):
    record = gzip.decompress(compress_record({"WARC-Type": "resource"}, b"hello", 1))
    with pytest.raises(CorruptArchiveError):
        list(iter_warc_records(io.BytesIO(record[:-1])))
    (tmp_path / "a.warc").write_bytes(record.replace(b"hello", b"jello"))
    with pytest.raises(Exception, match="Wrong digest"):
        read_warc(list_archives(spark, str(tmp_path), "*.warc")).collect()
