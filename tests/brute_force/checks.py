"""Expected results of the reports that inspect workbooks and check data quality."""

from collections import Counter, defaultdict
from itertools import pairwise

from finsheet.reports.load_checks import WARNING_MESSAGES
from tests.brute_force.cells import cell, norm, round_decimal, trim
from tests.brute_force.feeds import (
    TITLE_DATE_PARSERS,
    TOTAL_LABELS,
    parse_credit_limit_sections,
)
from tests.brute_force.source import group_by


def peek_sheet_rows(source):
    for row in source["sheet_rows"]:
        populated = {
            idx: trim(text)
            for idx, text in enumerate(row["cells"])
            if cell(row["cells"], idx)
        }
        if populated and row["sheet_idx"] == 0 and row["row_no"] <= 10:
            yield {
                **row,
                "cell_count": len(populated),
                "first_pos": min(populated),
                "row_text": " | ".join(populated.values()),
            }


def iter_configured_sheets(source):
    for batch in source.batches:
        for spec in batch.specs:
            yield batch, spec, batch.sheet(spec["sheet_label"])


def validate_sheet_columns(source):
    for batch, spec, sheet in iter_configured_sheets(source):
        missing = batch.missing(sheet, spec)
        verdict = (
            "missing_sheet" if not sheet else "missing_columns" if missing else "ok"
        )
        result = {
            "verdict": verdict,
            "missing_count": len(missing),
            "missing_headers": "|".join(missing),
        }
        yield spec | batch.entry | result


def sheet_headers(source):
    for batch, spec, sheet in iter_configured_sheets(source):
        unused_mappings = {
            field["source_header"]: field["target_column"] for field in batch.fields
        }
        for idx, header in enumerate(sheet.headers(spec) if sheet else []):
            if header:
                column = {
                    "column_pos": idx,
                    "header": header,
                    "target_column": unused_mappings.pop(header, None),
                }
                yield spec | batch.entry | column


def header_drift(source):
    latest = {}
    for batch, spec, sheet in iter_configured_sheets(source):
        if headers := list(filter(None, sheet.headers(spec) if sheet else [])):
            key = (spec["sheet_label"], batch.company_id, batch.feed)
            previous_id, previous = latest.get(key, (None, headers))
            if previous != headers:
                added = sorted(set(headers) - set(previous))
                removed = sorted(set(previous) - set(headers))
                yield batch.batch_id, *key, previous_id, "|".join(added), "|".join(
                    removed
                )
            latest[key] = (batch.batch_id, headers)


def dry_run_preview(source):
    placeholder_row = {
        "id": 0,
        **dict.fromkeys(
            ["posting_date", "voucher_no", "product_code", "outward_value"]
        ),
    }
    latest_batches = {
        batch.company_id: batch
        for batch in source.batches
        if batch.feed == "fact_inventory_outward"
    }
    for batch in latest_batches.values():
        for row in batch.yields[:3] or [placeholder_row]:
            yield {
                **batch.entry,
                **row,
                "is_valid": batch.is_valid,
                "row_count": len(batch.yields),
            }


def report_item_lines(source):
    return [
        row
        for batch in source.usable("dim_report_item_b01", "dim_report_item_b02")
        for row in batch.yields
    ]


def credit_limit_sections(source):
    return [
        entry
        for batch in source.usable("fact_credit_limit_summary")
        for entry in parse_credit_limit_sections(batch).values()
    ]


def iter_record_cells(source):
    for batch in source.usable():
        for row in batch.records:
            for field in batch.fields:
                yield row, field, row["text"][field["target_column"]]


def quarantine_bad_cells(source):
    for row, field, text in iter_record_cells(source):
        if text and row[field["target_column"]] is None:
            problem = "bad_date" if field["dtype"] == "date" else "bad_number"
            yield {**row, **field, "problem": problem, "raw_value": text}
        elif (
            text
            and field["dtype"].startswith("varchar")
            and len(text) > int(field["dtype"][8:-1])
        ):
            yield {**row, **field, "problem": "too_long", "raw_value": text}


def dropped_ledger_rows(source):
    required = {
        "fact_cashflow": ["voucher_no"],
        "fact_inventory_outward": ["voucher_no", "product_code"],
        "fact_inventory_inward": ["voucher_no", "product_code"],
        "fact_accounts_payable": ["voucher_no", "partner_code"],
    }
    for batch in source.usable(*required):
        for row in batch.records:
            blank_fields = sorted(
                name for name in required[batch.feed] if row[name] is None
            )
            if blank_fields and row["posting_date"]:
                yield {**row, "blank_fields": ",".join(blank_fields)}


def running_balance_breaks(source):
    for batch in source.usable("fact_cashflow"):
        for (_, account_no), lines in group_by(
            batch.yields, "sheet_idx account_no"
        ).items():
            balances = [
                (row["debit_balance"] or 0) - (row["credit_balance"] or 0)
                for row in lines
            ]
            for previous, stated, row in zip(balances, balances[1:], lines[1:]):
                expected = (
                    previous + (row["debit_amount"] or 0) - (row["credit_amount"] or 0)
                )
                if account_no and stated != expected:
                    mismatch = {
                        "expected_balance": expected,
                        "stated_balance": stated,
                        "difference": stated - expected,
                    }
                    yield row | mismatch


def orphan_fact_keys(source):
    for dimension in ("product", "warehouse", "partner"):
        column = f"{dimension}_code"
        dim_keys = {
            (row["company_id"], norm(row[column]))
            for row in source.table(f"dim_{dimension}")
        }
        for table in ("fact_inventory_outward", "fact_inventory_inward"):
            key_counts = Counter(
                (row["company_id"], norm(row[column]))
                for row in source.table(table)
                if row[column]
            )
            for company_id, code in key_counts.keys() - dim_keys:
                yield company_id, table, column, code, key_counts[company_id, code]


def missing_bank_codes(source):
    for (company_id,), banks in group_by(
        source.table("dim_bank"), "company_id"
    ).items():
        for code, short_code in source.terms["bank_short_code"].items():
            if all(bank["bank_code"] != code for bank in banks):
                yield company_id, code, short_code


def unmatched_bank_names(source):
    for (company_id,), rows in group_by(
        source.table("dim_account_number"), "company_id"
    ).items():
        for name, count in Counter(
            row["bank_name"] or "" for row in rows if row["bank_code"] is None
        ).items():
            yield company_id, name, count, len(rows)


def load_period_audit(source):
    for feed in [
        feed for feed, specs in source.specs.items() if specs[0]["load_mode"] == "range"
    ]:
        remaining_counts = Counter(row["batch_id"] for row in source.table(feed))
        tables = defaultdict(list)
        for batch in filter(lambda batch: batch.dates, source.usable(feed)):
            existing_rows = tables[batch.company_id]
            inserted = len(batch.yields)
            tables[batch.company_id] = batch.apply_to(existing_rows)
            deleted = len(existing_rows) + inserted - len(tables[batch.company_id])
            counts = (
                inserted,
                inserted - len(batch.dates),
                deleted,
                remaining_counts[batch.batch_id],
            )
            yield batch.batch_id, batch.company_id, feed, batch.dates[0], batch.dates[
                -1
            ], *counts


def load_warnings(source):
    companies_with_banks = {row["company_id"] for row in source.table("dim_bank")}
    for batch in source.usable():
        spec, is_limit_feed = batch.specs[0], batch.feed == "fact_credit_limit_summary"
        labels = (
            {(trim(row["text"]["stt"]) or "").lower() for row in batch.records}
            if is_limit_feed
            else set()
        )
        warning_flags = {
            "no_total_row": is_limit_feed and not labels.intersection(TOTAL_LABELS),
            "no_summary_sheet": is_limit_feed and not batch.sheet("Tổng hợp"),
            "no_title_date": batch.feed in TITLE_DATE_PARSERS
            and not TITLE_DATE_PARSERS[batch.feed](batch),
            "no_rows": not batch.yields,
            "no_banks": batch.feed == "dim_account_number"
            and batch.company_id not in companies_with_banks,
        }
        skipped = [
            sheet
            for sheet in batch.sheets
            if spec["all_sheets"] and batch.missing(sheet, spec)
        ]
        batch_warnings = [
            (warning, "") for warning in warning_flags if warning_flags[warning]
        ]
        for warning, sheet_name in batch_warnings + [
            ("skipped_sheet", sheet.name) for sheet in skipped
        ]:
            yield batch.batch_id, warning, sheet_name, batch.company_id, batch.feed, WARNING_MESSAGES[
                warning
            ]


def get_ledger_batches(source):
    return [
        batch for batch in source.usable() if batch.specs[0]["load_mode"] == "range"
    ]


def restated_vouchers(source):
    def get_net_amount(row):
        add_cols = ("outward_value", "inward_value", "debit_amount")
        subtract_col = "credit_amount"
        return sum(round_decimal(row.get(name)) or 0 for name in add_cols) - (
            round_decimal(row.get(subtract_col)) or 0
        )

    for feed_key, batches in group_by(
        get_ledger_batches(source), lambda batch: (batch.company_id, batch.feed)
    ).items():
        rows = [row for batch in batches for row in batch.yields if row["posting_date"]]
        for (day, voucher), lines in group_by(
            rows, lambda r: (r["posting_date"], norm(r["voucher_no"]) or "")
        ).items():
            batch_ids = [
                batch.batch_id
                for batch in batches
                if batch.dates and batch.dates[0] <= day <= batch.dates[-1]
            ]
            for prev_id, curr_id in pairwise(batch_ids):
                old, new = (
                    [
                        get_net_amount(row)
                        for row in lines
                        if row["batch_id"] == batch_id
                    ]
                    for batch_id in (prev_id, curr_id)
                )
                if (len(old), sum(old)) != (len(new), sum(new)):
                    change_kind = (
                        "added" if not old else "removed" if not new else "changed"
                    )
                    yield curr_id, day, voucher, *feed_key, prev_id, change_kind, len(
                        old
                    ), len(new), sum(old), sum(new)


def control_total_check(source):
    def is_total(row):
        label = "CỘNG PHÁT SINH" if row["feed"] == "fact_cashflow" else "TỔNG CỘNG"
        cells = (
            row["text"].get(name)
            for name in ("posting_date", "voucher_no", "description")
        )
        return row["posting_date"] is None and label in map(norm, cells)

    for batch in get_ledger_batches(source):
        lines, totals = [row for row in batch.yields if not is_total(row)], list(
            filter(is_total, batch.records)
        )
        for name in (field["target_column"] for field in batch.fields):
            if name in (
                "outward_value",
                "inward_value",
                "debit_amount",
                "credit_amount",
            ):
                line_total = sum(round_decimal(row[name]) or 0 for row in lines)
                control_totals = [
                    value
                    for row in totals
                    if (value := round_decimal(row[name])) is not None
                ]
                result = (None, None, "no_total")
                if control_totals:
                    difference = line_total - sum(control_totals)
                    result = (
                        sum(control_totals),
                        difference,
                        "differs" if difference else "balanced",
                    )
                yield batch.batch_id, name, batch.company_id, batch.feed, len(
                    lines
                ), line_total, *result
