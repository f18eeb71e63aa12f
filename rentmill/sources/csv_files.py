"""Read CSV files with headers, keeping every field as a string and dropping no records.

Files are read as lines so that large files can be split across tasks. Whether a line starts inside
a quoted field depends on the preceding lines, so each line records its ending quote state for both
possible starting states. These flags are composed in file order without shuffling the text, and
only the lines of multiline records are grouped and reassembled.
"""

import codecs
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    get,
    isnull,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

from rentmill.functions import csv_text
from rentmill.operators.bounded import collect_bounded
from rentmill.operators.columns import prevent_inlining
from rentmill.quality.checks import QualityError
from rentmill.workspace import snapshot_with_metrics, snapshot

MAX_DISTINCT_HEADERS = 1000

# One flag per starting quote state: 1 if the line, or sequence of lines, ends inside quotes.
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")


class MalformedFileError(QualityError):
    """Raised when a file cannot be parsed unambiguously and must be rejected entirely."""


@dataclass(frozen=True)
class CsvFiles:
    """The result of a CSV scan. ``headers`` maps each distinct header to the first file using it.

    ``records`` contains each data record's ``file_name``, its still-quoted ``fields`` and
    ``layout``, the index of its header.
    """

    headers: Mapping[tuple[str, ...], str]
    records: DataFrame

    def rows(self, *extra_columns: Column) -> DataFrame:
        """Align records by column name to the union of all headers and append ``extra_columns``."""
        layouts = [_index_header(header) for header in self.headers]
        column_keys = list(dict.fromkeys(key for layout in layouts for key in layout))
        field_indices = lit(
            [[layout.get(key, -1) for key in column_keys] for layout in layouts]
        )
        aligned_fields = transform(
            get(field_indices, "layout"), lambda i: get("fields", i)
        )
        values_df = self.records.withColumn(
            "values", prevent_inlining(transform(aligned_fields, csv_text.unquote))
        )
        columns = (
            nullif(col("values")[index], lit("")).alias(name)
            for index, (name, _) in enumerate(column_keys)
        )
        return values_df.select(*columns, *extra_columns)


def csv_scan(
    spark: SparkSession,
    path: str,
    encoding: str = "utf-8",
    delimiter: str = ",",
    strict: bool = False,
) -> DataFrame:
    """Read a CSV file or directory into a DataFrame. See ``open_csv`` for parsing rules.

    Column names match the headers exactly, including duplicates. Empty fields and columns missing
    from a record's source file are null.
    """
    return open_csv(spark, path, encoding, delimiter, strict).rows()


def open_csv(
    spark: SparkSession, path: str, encoding: str, delimiter: str, strict: bool
) -> CsvFiles:
    """Split files into records, accepting any mix of LF, CRLF and CR line endings.

    Fails on a missing path, a missing header, invalid bytes for ``encoding`` or an unclosed quote.
    Short records are padded and long records are truncated; with ``strict``, both raise an error.
    """
    chunks_df = _assemble_records(_read_lines(spark, str(path), encoding, delimiter))
    # Prepend a line feed so that a byte order mark is treated as data.
    raw_records = regexp_extract_all(
        concat(lit("\n"), "text"), lit(csv_text.record_pattern(delimiter)), 1
    )

    def split_record(record: Column) -> Column:
        pattern = lit(csv_text.field_pattern(delimiter))
        return csv_text.split_fields(record, lit(delimiter), pattern)

    first_lines_df = snapshot(
        chunks_df.groupBy("file").agg(F.min("line").alias("line"))
    )
    headers_df = snapshot(
        chunks_df.join(first_lines_df, ["file", "line"]).select(
            "file",
            col("line").alias("header_line"),
            transform(split_record(raw_records[0]), csv_text.unquote).alias("header"),
        )
    )
    distinct_headers = (
        headers_df.groupBy("header")
        .agg(F.min(_extract_file_name()).alias("file"))
        .orderBy("file")
    )
    distinct_headers = collect_bounded(
        distinct_headers, MAX_DISTINCT_HEADERS, f"distinct headers in {path}"
    )
    if not distinct_headers:
        raise MalformedFileError(f"{path} has no header.")

    layout = (
        array_position(lit([row.header for row in distinct_headers]), col("header")) - 1
    )
    headers_df = headers_df.withColumns(
        {"layout": layout.cast("int"), "file_name": _extract_file_name()}
    )
    records_df = (
        chunks_df.join(headers_df, "file")
        .select("*", posexplode(raw_records).alias("place", "record"))
        .where((col("line") != col("header_line")) | (col("place") > 0))
        .withColumn("fields", prevent_inlining(split_record(col("record"))))
    )
    if strict and (
        ragged := records_df.where(size("fields") != size("header")).first()
    ):
        raise MalformedFileError(
            f"{ragged.file_name} has a ragged record: {ragged.record[:200]!r}"
        )
    headers = {tuple(row.header): row.file for row in distinct_headers}
    return CsvFiles(headers, records_df.select("file_name", "layout", "fields"))


def _index_header(header: Sequence[str]) -> dict[tuple[str, int], int]:
    """Map ``(name, occurrence)`` to a column index, so duplicate names stay distinct."""
    return {
        (name, header[:index].count(name)): index for index, name in enumerate(header)
    }


def _extract_file_name() -> Column:
    """Return the base name of ``file``, decoding Spark's percent-encoding."""
    return url_decode(replace(substring_index("file", "/", -1), lit("+"), lit("%2B")))


def _read_lines(
    spark: SparkSession, path: str, encoding: str, delimiter: str
) -> DataFrame:
    """Read each line's ``file``, ``block``, ordered ``number``, ``text`` and quote state flags."""
    # Read files unsplit if the encoding has no single-byte line feed, as in UTF-16.
    whole_file = codecs.decode(b"\n", encoding, "replace") != "\n"
    text = csv_text.decode_or_null(col("value").cast("binary"), encoding)
    text = regexp_replace(text, r"\A\x{feff}", "") if whole_file else text
    has_quote = col("text").contains('"')
    open_quote_regex = csv_text.open_quote_pattern(delimiter)
    end_states = [
        has_quote & col("text").rlike(open_quote_regex),
        ~has_quote | concat(lit('"'), "text").rlike(open_quote_regex),
    ]
    lines_df, metrics = snapshot_with_metrics(
        spark.read.text(
            path, wholetext=whole_file, lineSep=None if whole_file else "\n"
        )
        .select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("number"),
            text.alias("text"),
        )
        .withColumns(
            {
                name: state.cast("int")
                for name, state in zip(_QUOTE_STATE_COLUMNS, end_states, strict=True)
            }
        ),
        undecodable=F.min(when(isnull("text"), col("file"))),
    )
    if metrics["undecodable"]:
        raise MalformedFileError(f"{metrics['undecodable']} is not valid {encoding}.")
    return lines_df


def _compose_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace ``_QUOTE_STATE_COLUMNS`` with the cumulative quote states over ``window``.

    Each row resets the state to a fixed value, toggles it or leaves it unchanged. The result is
    the last reset value, or the initial state if there is none, with subsequent toggles applied.
    """
    outside, inside = map(col, _QUOTE_STATE_COLUMNS)
    toggles = col("flips")
    last_reset = last(
        when(outside == inside, outside + toggles), ignorenulls=True
    ).over(window)
    end_states = {
        name: (coalesce(last_reset, lit(n)) + toggles) % 2
        for n, name in enumerate(_QUOTE_STATE_COLUMNS)
    }
    toggles_df = df.withColumn("flips", count_if(outside > inside).over(window))
    return toggles_df.withColumns(end_states).drop("flips")


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines of multiline records, with ``line`` identifying each record's last line.

    Quote states are composed within each block (a file split read by one task), then across blocks.
    """
    block_window = Window.partitionBy("file", "block").orderBy("number")
    file_window = Window.partitionBy("file").orderBy("block")
    line_states_df = _compose_quote_states(lines_df.drop("text"), block_window)
    block_states_df = line_states_df.groupBy("file", "block").agg(
        *(max_by(name, "number").alias(name) for name in _QUOTE_STATE_COLUMNS)
    )
    start_states_df = _compose_quote_states(block_states_df, file_window).select(
        "file", "block", lag("from_outside", 1, 0).over(file_window).alias("opening")
    )
    end_state = when(col("opening") == 1, col("from_inside")).otherwise(
        col("from_outside")
    )
    line_key = struct("block", "number")
    block_window_desc = Window.partitionBy("file", "block").orderBy(desc("number"))
    multiline_df = snapshot(
        line_states_df.join(start_states_df, ["file", "block"])
        .withColumn("ending", end_state)
        .withColumn("beginning", coalesce(lag("ending").over(block_window), "opening"))
        .where(col("beginning") + col("ending") > 0)
        .withColumn(
            "line", F.min(when(col("ending") == 0, line_key)).over(block_window_desc)
        )
        .select("file", "block", "number", "line")
    )
    file_window_desc = Window.partitionBy("file").orderBy(desc("block"))
    next_end = F.min(F.min("line")).over(
        file_window_desc.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_ends_df = multiline_df.groupBy("file", "block").agg(
        next_end.alias("later_end")
    )
    joined_df = multiline_df.join(next_ends_df, ["file", "block"])
    return joined_df.withColumn("line", coalesce("line", "later_end")).drop("later_end")


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Return the ``file``, last ``line`` and ``text`` of each chunk of complete records."""
    multiline_df, metrics = snapshot_with_metrics(
        _find_multiline_record_lines(lines_df),
        unclosed=F.min(when(isnull("line"), col("file"))),
    )
    if metrics["unclosed"]:
        raise MalformedFileError(f"{metrics['unclosed']} ends inside a quoted field.")
    line_key = struct("block", "number")
    sorted_lines = array_sort(collect_list(struct(line_key, "text")))["text"]
    assembled_df = (
        lines_df.join(multiline_df.select("number", "line"), "number")
        .groupBy("file", "line")
        .agg(array_join(sorted_lines, "\n").alias("text"))
    )
    single_line_df = lines_df.join(multiline_df, "number", "left_anti").select(
        "file", line_key.alias("line"), "text"
    )
    return single_line_df.union(snapshot(assembled_df)).where(
        col("text").rlike(r"[^\r\n]")
    )
