"""In-memory model of an input folder, its batches, and the tables produced by loading them sequentially."""

import re
import unicodedata
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow.parquet as pq

from tests.brute_force.cells import cell, norm, trim, cast_text
from tests.brute_force.feeds import FEED_TRANSFORMS


def group_by(rows, key):
    """Group rows by a key function or a string of space-separated column names."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            key(row) if callable(key) else tuple(row[name] for name in key.split())
        ].append(row)
    return groups


def total(rows, name):
    return sum(row[name] or 0 for row in rows)


def date_of(row):
    date_columns = ("posting_date", "snapshot_date", "month", "reporting_date")
    return next((row[name] for name in date_columns if name in row), None)


@dataclass
class Sheet:
    index: int
    name: str
    rows: dict = field(default_factory=dict)
    renamed: dict = field(default_factory=dict)

    def headers(self, spec):
        names = self._headers_as_written(spec)
        return [
            name if self.renamed.get(name) in [*names, None] else self.renamed[name]
            for name in names
        ]

    def _headers_as_written(self, spec):
        upper_row, lower_row = (
            self.rows.get(spec["header_row"] + offset, []) for offset in (0, 1)
        )
        if spec["header_depth"] == 1:
            return [trim(cell(upper_row, idx)) for idx in range(len(upper_row))]
        names, parent = [], None
        for idx in range(max(len(upper_row), len(lower_row))):
            parent = trim(cell(upper_row, idx)) or parent
            child = trim(cell(lower_row, idx))
            names.append(f"{parent}_{child}" if parent and child else parent)
        return names

    def position(self, spec, header):
        headers = self.headers(spec)
        return headers.index(header) if header in headers else None

    def body(self, spec):
        return [
            item
            for item in sorted(self.rows.items())
            if item[0] >= spec["header_row"] + spec["header_depth"]
        ]


class Batch:
    def __init__(self, source, entry, sheet_rows, header_suffix=""):
        self.source, self.entry = source, entry
        self.batch_id = entry["batch_id"]
        self.company_id = entry["company_id"]
        self.feed = entry["feed"]
        self.file_date = entry["file_date"]
        self.specs, self.fields = source.specs.get(self.feed, []), source.fields.get(
            self.feed, []
        )
        self.sheet_rows, sheets = sheet_rows, {}
        header_aliases = {
            field_spec["source_header"] + header_suffix: field_spec["source_header"]
            for field_spec in self.fields
        }
        for row in sheet_rows:
            sheet = sheets.setdefault(
                row["sheet_idx"],
                Sheet(row["sheet_idx"], row["sheet_name"], renamed=header_aliases),
            )
            sheet.rows[row["row_no"]] = row["cells"]
        self.sheets = [sheets[index] for index in sorted(sheets)]

    def sheet(self, label):
        matches = (
            sheet
            for sheet in self.sheets
            if (sheet.index == 0 if label == "index_0" else sheet.name == label)
        )
        return next(matches, None)

    def missing(self, sheet, spec):
        headers = sheet.headers(spec) if sheet else []
        return [
            field_spec["source_header"]
            for field_spec in self.fields
            if field_spec["source_header"] not in headers
        ]

    def origin(self, sheet, row_no):
        batch_metadata = {
            name: self.entry[name] for name in ("batch_id", "company_id", "feed")
        }
        return {
            **batch_metadata,
            "sheet_idx": sheet.index,
            "sheet_name": sheet.name,
            "row_no": row_no,
        }

    @cached_property
    def is_valid(self):
        required_sheets = [
            (self.sheet(spec["sheet_label"]), spec) for spec in self.specs
        ]
        return bool(required_sheets) and all(
            sheet and not self.missing(sheet, spec) for sheet, spec in required_sheets
        )

    @cached_property
    def records(self):
        spec, records = self.specs[0], []
        for sheet in (
            self.sheets if spec["all_sheets"] else [self.sheet(spec["sheet_label"])]
        ):
            column_indices = {
                field_spec["target_column"]: sheet.position(
                    spec, field_spec["source_header"]
                )
                for field_spec in self.fields
            }
            for row_no, cells in [] if self.missing(sheet, spec) else sheet.body(spec):
                raw_values = {
                    name: cell(cells, idx) for name, idx in column_indices.items()
                }
                if any(raw_values.values()):
                    values = {
                        name: cast_text(raw_values[name], field_spec["dtype"])
                        for name, field_spec in zip(raw_values, self.fields)
                    }
                    records.append(
                        {
                            **self.origin(sheet, row_no),
                            **values,
                            "text": raw_values,
                            "cells": cells,
                        }
                    )
        return records

    @cached_property
    def yields(self):
        if not self.is_valid:
            return []
        return (
            list(FEED_TRANSFORMS[self.feed](self))
            if self.feed in FEED_TRANSFORMS
            else self.records
        )

    @cached_property
    def dates(self):
        return sorted(filter(None, map(date_of, self.yields)))

    @property
    def is_rejected(self):
        return (
            bool(self.yields)
            and self.specs[0]["load_mode"] != "replace"
            and not self.dates
        )

    def removes(self, row):
        mode = self.specs[0]["load_mode"]
        day = date_of(row)
        if mode == "replace":
            return True
        if mode == "month":
            return day is not None and day.replace(day=1) == self.dates[-1].replace(
                day=1
            )
        return day is not None and self.dates[0] <= day <= self.dates[-1]

    def apply_to(self, rows):
        """Apply this batch to the existing rows for its company and feed, and return the result."""
        if not self.yields or self.is_rejected:
            return rows
        return [row for row in rows if not self.removes(row)] + self.yields


def load(batches, existing_rows=()):
    rows_by_company = group_by(existing_rows, lambda row: row["company_id"])
    for batch in batches:
        rows_by_company[batch.company_id] = batch.apply_to(
            rows_by_company[batch.company_id]
        )
    return [row for rows in rows_by_company.values() for row in rows]


class Source:
    def __init__(self, folder):
        self.folder = str(folder)
        self._inputs, self._tables = {}, {}
        self.specs = dict(
            group_by(
                sorted(self["feed_sheets"], key=lambda row: row["spec_no"]),
                lambda row: row["feed"],
            )
        )
        self.fields = group_by(
            sorted(self["feed_fields"], key=lambda row: row["field_no"]),
            lambda row: row["feed"],
        )
        self.terms = defaultdict(dict)
        for row in sorted(self["feed_terms"], key=lambda row: row["term_no"]):
            self.terms[row["list_name"]][row["term"]] = row["mapped_to"]

    def __getitem__(self, name):
        if name not in self._inputs:
            self._inputs[name] = pq.read_table(
                f"{self.folder}/{name}.parquet"
            ).to_pylist()
        return self._inputs[name]

    @cached_property
    def registry(self):
        return sorted(
            self["batch_registry"],
            key=lambda entry: (entry["created_at"], entry["batch_id"]),
        )

    @cached_property
    def batches(self):
        rows_by_batch = group_by(self["sheet_rows"], lambda row: row["batch_id"])
        return [
            Batch(self, entry, rows_by_batch[entry["batch_id"]])
            for entry in self.registry
        ]

    def usable(self, *feeds):
        batches = [
            batch for batch in self.batches if batch.feed in (feeds or self.specs)
        ]
        return [
            batch
            for batch in batches
            if batch.entry["status"] != "failed" and batch.is_valid
        ]

    def table(self, name):
        if name not in self._tables:
            self._tables[name] = self.finished(name, self.loaded_feeds())
        return self._tables[name]

    def loaded_feeds(self):
        """Load all usable batches and return the resulting rows, keyed by company and feed."""
        rows = defaultdict(list)
        for batch in self.usable():
            rows[batch.company_id, batch.feed] = batch.apply_to(
                rows[batch.company_id, batch.feed]
            )
        return rows

    def target_of(self, feed):
        return self.specs[feed][0]["target_table"]

    def finished(self, name, loaded_feeds):
        """Build a target table from its feeds' rows, applying any table-specific post-processing."""
        rows = [
            row
            for (_, feed), feed_rows in loaded_feeds.items()
            if self.target_of(feed) == name
            for row in feed_rows
        ]
        postprocess = {
            "dim_partner": self._merge_partners,
            "dim_account_number": self._find_banks,
        }.get(name, list)
        return list(postprocess(rows))

    def _merge_partners(self, rows):
        for (_, code), group in group_by(
            rows, lambda row: (row["company_id"], norm(row["partner_code"]))
        ).items():
            in_both_feeds = (
                code is not None and len({row["feed"] for row in group}) == 2
            )
            for row in group:
                if row["feed"] == "dim_partner_nha_cung_cap":
                    yield {
                        **row,
                        "partner_group": (
                            "Khách hàng / Nhà cung cấp"
                            if in_both_feeds
                            else "Nhà cung cấp"
                        ),
                    }
                elif not in_both_feeds:
                    yield {**row, "partner_group": "Khách hàng"}

    def _find_banks(self, rows):
        def normalize_bank_name(name):
            name = unicodedata.normalize("NFC", name or "").lower()
            for stop_word in self.terms["bank_stop_word"]:
                name = name.replace(stop_word, " ")
            cleaned = "".join(
                char if unicodedata.category(char)[0] in "LN" or char == "_" else " "
                for char in name
            )
            return re.sub(" +", " ", cleaned).strip()

        banks = group_by(
            self.table("dim_bank"),
            lambda bank: (bank["company_id"], normalize_bank_name(bank["bank_name"])),
        )
        for row in rows:
            name = normalize_bank_name(row["bank_name"])
            codes = [
                bank["bank_code"]
                for bank in banks[row["company_id"], name]
                if name and bank["bank_code"]
            ]
            yield {**row, "bank_code": codes[-1] if codes else None}
