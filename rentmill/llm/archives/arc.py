"""Read ARC files in versions 1 and 2 of the format.

A file starts with a version block. Each record then has a header line of space-separated fields,
the last of which is the length of the content that follows.
"""

import string
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote_from_bytes

from rentmill.llm.archives.files import CorruptArchiveError

# Header fields by ARC version.
FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: (
        "url",
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
MAX_LINE_BYTES = 1 << 24


class ArcRecord(NamedTuple):
    """A capture or the version block. ``date`` is a UTC timestamp in WARC format."""

    url: str
    ip: str
    date: str
    content_type: str
    content: bytes


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the version block followed by each capture. An empty file yields nothing.

    Raises ``CorruptArchiveError`` if a header line does not match the file's version, or if a
    record's content is shorter than its declared length.
    """
    line = _read_nonblank_line(stream)
    if not line:
        return
    version_line = stream.readline(MAX_LINE_BYTES)
    fields = FIELDS.get({b"1": 1, b"2": 2}.get(version_line.partition(b" ")[0]))
    if not line.startswith(b"filedesc:") or not fields:
        raise CorruptArchiveError(
            f"Not the start of an ARC file of version 1 or 2: {line[:200]!r}"
        )
    yield _parse_record(line, fields, stream, version_line)
    while line := _read_nonblank_line(stream):
        yield _parse_record(line, fields, stream)


def _read_nonblank_line(stream: BinaryIO) -> bytes:
    """Read the next non-blank line; the number of newlines between records varies by writer."""
    while (line := stream.readline(MAX_LINE_BYTES)).isspace():
        pass
    return line.rstrip(b"\r\n")


def _parse_record(
    line: bytes, fields: tuple[str, ...], stream: BinaryIO, prefix: bytes = b""
) -> ArcRecord:
    # Split from the right because old crawlers left unescaped spaces in URLs.
    url, *other_values = line.rsplit(b" ", len(fields) - 1)
    try:
        values = [
            quote_from_bytes(url, string.punctuation),
            *map(bytes.decode, other_values),
        ]
        header = dict(zip(fields, values, strict=True))
        length = int(header["length"])
        date = _to_warc_date(header["date"])
    except ValueError as error:
        raise CorruptArchiveError(f"Not an ARC header line: {line[:200]!r}") from error
    content = prefix + stream.read(max(length - len(prefix), 0))
    if len(content) != length:
        raise CorruptArchiveError(
            f"Found {len(content)} of {length} bytes for {header['url']}"
        )
    return ArcRecord(header["url"], header["ip"], date, header["content_type"], content)


def _to_warc_date(arc_date: str) -> str:
    """Convert to a WARC date, zero-padding the seconds or whole time that early crawls omitted."""
    timestamp = datetime.fromisoformat(f"{arc_date[:8]}T{arc_date[8:14]:0<6}")
    return f"{timestamp.isoformat()}Z"
