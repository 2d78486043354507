"""Reference implementation of the file ingestion rules, parsing one file at a time with Python's csv module."""

import csv
import io
import re

from tallyhouse.schema import (
    DETAIL_FIELDS,
    DETAIL_OPTIONAL,
    DETAIL_REQUIRED,
    ORDER_LEVEL_FIELDS,
    ORDER_LEVEL_REQUIRED,
)
from tallyhouse.sources.upload_files import ANALYSIS_REQUIRED_FIELDS

DELIMITERS = {",": "comma", "\t": "tab", ";": "semicolon"}


class HandedInFile:
    def __init__(self, file, aliases):
        self.file_id = file["file_id"]
        self.name = file["file_name"]
        self.content = file["content"]
        self.aliases = aliases
        self.encoding, self.text = None, ""
        for encoding in ("gb18030", "utf-8"):
            try:
                self.encoding, self.text = encoding, self.content.decode(
                    encoding
                ).removeprefix("\N{BOM}")
            except UnicodeDecodeError:
                continue

    def routing(self):
        detail_fields = self._csv_fields("detail")
        order_level_fields = self._csv_fields("order_level")
        missing_fields = [
            ",".join(sorted(set(DETAIL_REQUIRED) - set(detail_fields))),
            ",".join(sorted(set(ORDER_LEVEL_REQUIRED) - set(order_level_fields))),
        ]
        outcome = _first_true(
            bad_suffix=not self.name.lower().endswith(".csv"),
            bad_encoding=self.encoding is None,
            detail=self.encoding == "utf-8" and not missing_fields[0],
            duplicate_columns=_has_duplicate_fields(order_level_fields),
            missing_columns=missing_fields[1],
            order_level=True,
        )
        missing_by_profile = dict(
            zip(
                ("missing_detail", "missing_order_level"),
                missing_fields if outcome == "missing_columns" else (None, None),
            )
        )
        return {
            "file_id": self.file_id,
            "encoding": self.encoding,
            "outcome": outcome,
            **missing_by_profile,
        }

    def records(self, profile):
        if self.routing()["outcome"] != profile:
            return []
        header_fields = self._csv_fields(profile)
        rows = self._csv_records()[1:]
        if profile == "order_level":
            return self._picked(rows, header_fields, ORDER_LEVEL_FIELDS)
        optional_supplied = ",".join(sorted(set(DETAIL_OPTIONAL) & set(header_fields)))
        return [
            {**record, "optional_supplied": optional_supplied}
            for record in self._picked(rows, header_fields, DETAIL_FIELDS)
        ]

    def upload_headers(self):
        delimiter, headers, header_fields, _ = self._as_upload()
        return [
            {
                "file_id": self.file_id,
                "column_no": column_no,
                "delimiter": DELIMITERS[delimiter],
                "header": header.strip(),
                "header_key": _key(header),
                "field": field,
                "ambiguous": field is not None and header_fields.count(field) > 1,
            }
            for column_no, (header, field) in enumerate(zip(headers, header_fields), 1)
        ]

    def upload_acceptance(self):
        _, _, header_fields, records = self._as_upload()
        verdict = _first_true(
            bad_encoding=self.encoding is None,
            no_rows=not records,
            no_order_id="order_id" not in header_fields,
            no_amount="amount" not in header_fields
            and not {"unit_price", "quantity"} <= set(header_fields),
            ambiguous=_has_duplicate_fields(header_fields),
            no_numbers=not any(
                _are_numeric(record, "amount")
                or _are_numeric(record, "unit_price", "quantity")
                for record in records
            ),
            accepted=True,
        )
        analysis_flags = {
            name: set(fields) <= set(header_fields) if verdict == "accepted" else None
            for name, fields in ANALYSIS_REQUIRED_FIELDS.items()
        }
        return {
            "file_id": self.file_id,
            "data_rows": len(records) if self.encoding else None,
            "verdict": verdict,
            **analysis_flags,
        }

    def upload_records(self):
        return (
            self._as_upload()[3]
            if self.upload_acceptance()["verdict"] == "accepted"
            else []
        )

    def _split(self, delimiter):
        return list(csv.reader(io.StringIO(self.text, newline=""), delimiter=delimiter))

    def _csv_records(self):
        return [row for row in self._split(",") if row]

    def _csv_fields(self, profile):
        field_by_header = {
            alias["header"]: alias["field"]
            for alias in self.aliases
            if alias["profile"] == profile
        }
        headers = next(iter(self._csv_records()), [])
        return [
            field_by_header.get(header if profile == "detail" else header.strip())
            for header in headers
        ]

    def _as_upload(self):
        delimiter = max(DELIMITERS, key=self.text.split("\n")[0].count)
        headers, *rows = self._split(delimiter) or [[]]
        upload_aliases = [
            (_key(alias["header"]), alias["field"])
            for alias in self.aliases
            if alias["profile"] == "upload"
        ]
        header_fields = [
            min(
                (field for key, field in upload_aliases if key == _key(header)),
                default=None,
            )
            for header in headers
        ]
        return (
            delimiter,
            headers,
            header_fields,
            self._picked([row for row in rows if row], header_fields, DETAIL_FIELDS),
        )

    def _picked(self, rows, header_fields, fields):
        leftmost_values = [
            dict(reversed(list(zip(header_fields, row)))) for row in rows
        ]
        return [
            {
                "file_id": self.file_id,
                "record_no": record_no,
                **{field: values.get(field) or None for field in fields},
            }
            for record_no, values in enumerate(leftmost_values, 1)
        ]


def _first_true(**conditions):
    return next(name for name, condition in conditions.items() if condition)


def _has_duplicate_fields(header_fields):
    return any(field and header_fields.count(field) > 1 for field in header_fields)


def _key(header):
    return re.sub(r"[\s_\-():（）：]", "", header.lower())


def _are_numeric(record, *fields):
    values = [re.sub(r"[\s¥￥$€£,元天]", "", record[field] or "") for field in fields]
    return all(
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?", value, re.ASCII)
        for value in values
    )
