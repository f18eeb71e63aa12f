"""Row-by-row reference implementation of the file ingestion jobs, using Python's CSV reader."""

import csv
import io
import re
import sys
from dataclasses import dataclass

from rentmill.functions.text import NULL_TOKENS
from rentmill.listing import LISTING_COLUMNS
from rentmill.settings import DEFAULT_RUN
from tests.support.inputs import read_rows

csv.field_size_limit(sys.maxsize)


def read_records(
    content: bytes | None, encoding: str, delimiter: str
) -> list[list[str]] | None:
    """Parse a CSV file into records, header first, or return None if it is unreadable."""
    try:
        text = (content or b"").decode(encoding).removeprefix("\ufeff")
    except UnicodeDecodeError:
        return None
    # Append a sentinel line to detect an unterminated quoted field, which would consume it.
    lines = io.StringIO(text + "\nEND", newline="")
    *records, last_record = filter(None, csv.reader(lines, delimiter=delimiter))
    return records if records and last_record == ["END"] else None


@dataclass
class ReferenceFile:
    """A delivered file with its dataset's spec, column mappings and quality rules."""

    delivery: dict
    spec: dict | None
    headers: dict[str, str]
    rules: list[dict]

    @property
    def records(self) -> list[list[str]] | None:
        if self.spec is None:
            return None
        dialect = self.spec["file_encoding"], self.spec["field_delimiter"]
        return read_records(self.delivery["file_bytes"], *dialect)

    @property
    def verdict(self) -> str:
        if self.records is None:
            return "unreadable" if self.spec else "unknown_dataset"
        fail_actions = {
            rule["fail_action"]
            for rule in self.rules
            if rule["check_type"] == "min_row_count"
            and len(self.records) - 1
            < (100 if rule["threshold"] is None else rule["threshold"])
        }
        return (
            "too_few_rows"
            if "raise_error" in fail_actions
            else "warned" if fail_actions else "passed"
        )

    @property
    def loadable(self) -> bool:
        return self.verdict in ("warned", "passed")

    def bronze_rows(self) -> list[dict]:
        """Return the rows the file adds to Bronze, or an empty list if it is rejected."""
        return self.all_rows() if self.loadable else []

    def all_rows(self) -> list[dict]:
        """Return the Bronze rows of a readable file, ignoring the minimum row count."""
        header, *records = self.records
        return [self._bronze_row(header, record) for record in records]

    def _bronze_row(self, header: list[str], record: list[str]) -> dict:
        fields = dict(reversed(list(zip(header, record + [None] * len(header)))))
        values = {
            name: self._clean(fields.get(self.headers.get(name)))
            for name in LISTING_COLUMNS
        }
        warnings = []
        for rule in self.rules:
            value = values.get(rule["target_name"], "not a listing column")
            if rule["check_type"] == "not_null" and value is None:
                warnings.append(f"WARN:{rule['rule_name']}:null_{rule['target_name']}")
            if rule["check_type"] == "not_empty_string" and not value:
                warnings.append(f"WARN:{rule['rule_name']}:empty_{rule['target_name']}")
        return {
            "file_id": self.delivery["file_id"],
            "dataset": self.delivery["dataset"],
            **values,
            "_ingested_at": DEFAULT_RUN.ingested_at,
            "_source_file": self.delivery["file_name"],
            "_pipeline_run_id": DEFAULT_RUN.run_id,
            "_dq_warnings": "|".join(warnings),
        }

    def _clean(self, value: str | None) -> str | None:
        if value is None or value in NULL_TOKENS:
            return None
        return (
            re.sub("<[^>]*>", "", value) if self.spec["strip_markup"] else value
        ).strip()


def load_reference_files(data_dir: str) -> list[ReferenceFile]:
    """Load every file delivery from the input tables in ``data_dir``."""
    specs = {row["dataset"]: row for row in read_rows(data_dir, "dataset_specs")}
    mappings = read_rows(data_dir, "column_mappings")
    rules = sorted(
        read_rows(data_dir, "quality_rules"), key=lambda rule: rule["rule_id"]
    )
    return [
        ReferenceFile(
            file,
            specs.get(file["dataset"]),
            {
                m["target_name"]: m["csv_name"]
                for m in mappings
                if m["dataset"] == file["dataset"]
            },
            [rule for rule in rules if rule["dataset"] == file["dataset"]],
        )
        for file in read_rows(data_dir, "listing_files")
    ]
