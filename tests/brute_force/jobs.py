"""Expected results of the load, rollback and export jobs."""

from collections import Counter, defaultdict
from datetime import date, timedelta

from tests.brute_force.cells import (
    cell,
    parse_timestamp,
    norm,
    round_decimal,
    cast_text,
)
from tests.brute_force.landing import iter_requested_feeds
from tests.brute_force.source import Batch, date_of, group_by, load, total

ROLLBACK_DATE = date(2026, 5, 30)
CUSTOMER_FEED = "dim_partner_khach_hang"
ONE_DAY = timedelta(days=1)


def rebuild_warehouse(source):
    batch_order = {entry["batch_id"]: idx for idx, entry in enumerate(source.registry)}
    for name in {specs[0]["target_table"] for specs in source.specs.values()}:
        for (company_id,), rows in group_by(source.table(name), "company_id").items():
            batch_ids = {row["batch_id"] for row in rows}
            yield company_id, name, len(rows), len(batch_ids), max(
                batch_ids, key=batch_order.get
            )


def load_pending_batches(source):
    for batch in source.batches:
        for spec in batch.specs if batch.entry["status"] == "uploaded" else ():
            reason = (
                "invalid"
                if not batch.is_valid
                else "no_date" if batch.is_rejected else None
            )
            rows = [
                row
                for row in batch.yields
                if len(batch.specs) == 1 or row["sheet_name"] == spec["sheet_label"]
            ]
            result = (
                ("error", reason, 0, "failed")
                if reason
                else ("success", None, len(rows), "loaded")
            )
            yield batch.batch_id, spec[
                "sheet_label"
            ], batch.company_id, batch.feed, spec["target_table"], *result


def get_batches_as_of_rollback_date(source, feed):
    batches = [
        batch
        for batch in source.batches
        if batch.feed == feed and batch.entry["status"] != "failed"
    ]
    batches.sort(key=lambda batch: batch.file_date)
    return {
        batch.company_id: batch for batch in batches if batch.file_date <= ROLLBACK_DATE
    }


def get_load_outcome(batch):
    return (
        ("success", len(batch.yields))
        if batch.is_valid and not batch.is_rejected
        else ("error", 0)
    )


def get_rows_after_rollback(source, target_batches):
    """Return rows by company and feed after loading all batches and reapplying the target batches."""
    rows = source.loaded_feeds()
    for batch in target_batches:
        should_truncate = batch.specs[0]["load_mode"] == "replace"
        rows[batch.company_id, batch.feed] = batch.apply_to(
            [] if should_truncate else rows[batch.company_id, batch.feed]
        )
    return rows


def table_rows(source, loaded_feeds):
    tables = set(map(source.target_of, source.specs))
    return Counter(
        (row["company_id"], name)
        for name in tables
        for row in source.finished(name, loaded_feeds)
    )


def rollback_warehouse(source, was_loaded=False):
    for feed in source.specs:
        target_batches = get_batches_as_of_rollback_date(source, feed)
        for company_id in {entry["company_id"] for entry in source.registry}:
            result = ("not_found", None, 0, 0)
            if batch := target_batches.get(company_id):
                outcome, rows_loaded = get_load_outcome(batch)
                may_duplicate = (
                    was_loaded
                    and rows_loaded > 0
                    and batch.specs[0]["load_mode"] != "replace"
                )
                result = (
                    outcome,
                    batch.batch_id,
                    rows_loaded,
                    may_duplicate * list(map(date_of, batch.yields)).count(None),
                )
            yield company_id, feed, ROLLBACK_DATE, *result


def serve_rollback_requests(source):
    eligible_batches = [
        batch for batch in source.batches if batch.entry["status"] != "failed"
    ]
    histories = group_by(
        sorted(eligible_batches, key=lambda batch: batch.file_date),
        lambda b: (b.company_id, b.feed),
    )
    requests = list(iter_requested_feeds(source, "rollback"))
    applied_requests = {}
    for request in sorted(
        requests, key=lambda request: (request["requested_at"], request["request_id"])
    ):
        feed_key, target_date = (request["company_id"], request["feed"]), request[
            "target_date"
        ] or request["requested_at"].date()
        request.update(
            target_date=target_date,
            pick=next(
                (b for b in histories[feed_key][::-1] if b.file_date <= target_date),
                None,
            ),
        )
        if request["pick"]:
            applied_requests[feed_key] = request
    counts = table_rows(
        source,
        get_rows_after_rollback(
            source, [applied["pick"] for applied in applied_requests.values()]
        ),
    )
    for request in requests:
        company_id, feed, batch = (
            request["company_id"],
            request["feed"],
            request["pick"],
        )
        applied, table = applied_requests.get((company_id, feed)), source.target_of(
            feed
        )
        outcome, rows_loaded = (
            get_load_outcome(batch)
            if request is applied
            else ("superseded" if batch else "not_found", 0)
        )
        result = (
            batch and batch.batch_id,
            outcome,
            applied and applied["request_id"],
            rows_loaded,
            counts[company_id, table],
        )
        yield request["request_id"], feed, company_id, table, request[
            "target_date"
        ], *result


def retry_failed_batches(source):
    rows, outcomes = source.loaded_feeds(), []
    latest_loaded = {
        (batch.company_id, batch.feed): batch
        for batch in source.usable()
        if batch.yields
    }
    for idx, batch in enumerate(source.batches):
        feed_key = (batch.company_id, batch.feed)
        if not batch.specs or (batch.is_valid and batch.entry["status"] != "failed"):
            continue
        if (
            batch.specs[0]["load_mode"] == "replace"
            and latest_loaded.get(feed_key) in source.batches[idx:]
        ):
            outcomes.append((batch, "outdated", 0))
            continue
        batch = Batch(source, batch.entry, batch.sheet_rows, header_suffix=" (mới)")
        outcome = (
            "invalid"
            if not batch.is_valid
            else "no_date" if batch.is_rejected else "success"
        )
        outcomes.append((batch, outcome, get_load_outcome(batch)[1]))
        rows[feed_key] = batch.apply_to(rows[feed_key])
    counts = table_rows(source, rows)
    for batch, *result in outcomes:
        table = source.target_of(batch.feed)
        yield batch.batch_id, batch.company_id, batch.feed, table, *result, counts[
            batch.company_id, table
        ]


def delete_condition_load(source):
    def should_delete(batch, row):
        if batch.feed == "fact_inventory_inward":
            return row["posting_date"] and date(2026, 6, 1) <= row[
                "posting_date"
            ] <= date(2026, 6, 30)
        row_date = row["posting_date"] or row["invoice_date"]
        return row_date and batch.dates[0] <= row_date <= batch.dates[-1]

    rows = defaultdict(list)
    for batch in source.usable("fact_inventory_outward", "fact_inventory_inward"):
        if batch.dates or (batch.yields and batch.feed == "fact_inventory_inward"):
            feed_key = (batch.company_id, batch.feed)
            rows[feed_key] = [
                row for row in rows[feed_key] if not should_delete(batch, row)
            ] + batch.yields
    return [row for feed_rows in rows.values() for row in feed_rows]


def key_restart_load(source):
    groups = ["Khách hàng", "Nhà cung cấp", "Khách hàng / Nhà cung cấp"]
    settings = {
        "dim_partner": (
            "partner_code",
            lambda row: (groups.index(row["partner_group"]), row["row_no"]),
        ),
        "dim_report_item": ("item_id", lambda row: (row["report_type"], row["row_no"])),
        "dim_warehouse": ("warehouse_code", lambda row: row["row_no"]),
    }
    allocated_key_counts = Counter(
        batch.company_id
        for batch in source.usable("dim_warehouse")
        for _ in batch.yields
    )
    for table, (natural_key, sort_key) in settings.items():
        for (company_id,), rows in group_by(source.table(table), "company_id").items():
            key_offset = (
                allocated_key_counts[company_id] - len(rows)
                if table == "dim_warehouse"
                else 0
            )
            for row_key, row in enumerate(sorted(rows, key=sort_key), key_offset + 1):
                yield company_id, table, row_key, row["batch_id"], row["row_no"], row[
                    natural_key
                ]


def rollback_loans(source):
    target_batches = get_batches_as_of_rollback_date(source, "fact_loan")
    unchanged_rows = [
        row
        for row in source.table("fact_loan")
        if row["company_id"] not in target_batches
    ]
    return unchanged_rows + [
        row for batch in target_batches.values() for row in batch.yields
    ]


def rollback_sales(source):
    feed = "fact_inventory_outward"
    return load(
        get_batches_as_of_rollback_date(source, feed).values(), source.table(feed)
    )


def ledger_period_merge(source):
    null_defaults = dict.fromkeys(
        ["stored_key", "sheet_idx", "id", "voucher_date", "debit_balance"]
    )
    stored_rows = [
        {**row, "origin": "stored", "stored_key": row["row_key"]}
        for row in source["stored_ledger"]
    ]
    return [
        {**null_defaults, "origin": "new", **row}
        for row in load(source.usable("fact_cashflow"), stored_rows)
    ]


def append_with_surrogate_ids(source):
    row_key = max((row["row_key"] for row in source["stored_ledger"]), default=0)
    for batch in source.usable("fact_cashflow"):
        for row in batch.yields:
            row_key += 1
            yield {**row, "row_key": row_key, "source_file": batch.entry["raw_path"]}


def atomic_checked_load(source):
    feed = "fact_accounts_payable"
    varchar_fields = [
        field for field in source.fields[feed] if field["dtype"].startswith("varchar")
    ]
    max_lengths = {
        field["target_column"]: int(field["dtype"][8:-1]) for field in varchar_fields
    }

    def is_invalid(row):
        return row["posting_date"] is None or any(
            len(row[name] or "") > limit for name, limit in max_lengths.items()
        )

    invalid_counts = {
        batch: sum(map(is_invalid, batch.yields)) for batch in source.usable(feed)
    }
    remaining_rows = group_by(
        load(batch for batch, count in invalid_counts.items() if not count),
        lambda row: row["batch_id"],
    )
    for batch, invalid_count in invalid_counts.items():
        result = (
            ("error", invalid_count, 0)
            if invalid_count
            else ("success", 0, len(batch.yields))
        )
        yield batch.batch_id, batch.company_id, *result, len(
            remaining_rows[batch.batch_id]
        )


def customer_upsert(source):
    table = {}
    for batch in source.usable(CUSTOMER_FEED):
        rows = [row for row in batch.records if row["partner_code"]]
        if len({row["partner_code"] for row in rows}) == len(rows):
            for row in rows:
                key = (batch.company_id, row["partner_code"])
                existing = table.get(
                    key, {"first_batch_id": batch.batch_id, "write_count": 0}
                )
                table[key] = {
                    **existing,
                    **row,
                    "write_count": existing["write_count"] + 1,
                }
    return table.values()


def customer_add_columns(source):
    bool_map = {
        "true": True,
        "True": True,
        "1": True,
        "false": False,
        "False": False,
        "0": False,
    }
    for batch in source.usable(CUSTOMER_FEED):
        headers = ("Ngừng theo dõi", "Ngày sửa", "Số ngày được nợ")
        column_indices = [
            batch.sheet("index_0").position(batch.specs[0], header)
            for header in headers
        ]
        for row in batch.records:
            inactive, edited_at, credit_days = (
                cell(row["cells"], idx) for idx in column_indices
            )
            new_cols = {
                "inactive": bool_map.get(inactive),
                "edited_at": parse_timestamp(edited_at),
                "credit_days": cast_text(credit_days, "bigint"),
            }
            yield row | new_cols


def customer_history(source):
    versions = []
    active_by_company = defaultdict(dict)
    for batch in filter(lambda batch: batch.records, source.usable(CUSTOMER_FEED)):
        snapshot = {
            norm(row["partner_code"]): row
            for row in batch.records
            if row["partner_code"]
        }
        active = active_by_company[batch.company_id]
        created_at = batch.entry["created_at"]
        for code, version in list(active.items()):
            if code not in snapshot or any(
                snapshot[code][n] != version[n]
                for n in ("partner_name", "address", "tax")
            ):
                active.pop(code).update(
                    valid_to=created_at,
                    ended_by="changed" if code in snapshot else "removed",
                )
        for code in snapshot.keys() - active.keys():
            validity = {
                "from_batch_id": batch.batch_id,
                "valid_from": created_at,
                "valid_to": None,
                "ended_by": None,
            }
            active[code] = {**snapshot[code], "partner_code": code, **validity}
            versions.append(active[code])
    return versions


def custom_transform_feed(source):
    products = group_by(
        source.table("dim_product"),
        lambda row: (row["company_id"], norm(row["product_code"])),
    )
    columns = (
        "posting_date",
        "voucher_no",
        "product_code",
        "outward_quantity",
        "outward_value",
    )
    batches = []
    for sales in source.batches:
        if sales.feed == "fact_inventory_outward" and sales.entry["status"] != "failed":
            batch = type(sales)(source, sales.entry, [])
            batch.sheets, batch.fields = sales.sheets, [
                field for field in sales.fields if field["target_column"] in columns
            ]
            batch.yields = [
                row for row in batch.yields if (row["outward_quantity"] or 0) > 0
            ]
            batches.append(batch)
    for row in load(batches):
        code = norm(row["product_code"])
        value = row["outward_value"]
        candidates = products[row["company_id"], code]
        product = min(
            candidates,
            key=lambda candidate: (candidate["sheet_idx"], candidate["row_no"]),
            default={},
        )
        price = (
            None
            if value is None
            else round_decimal(value / row["outward_quantity"], 18)
        )
        product_attrs = {
            name: product.get(name) for name in ("unit_of_measure", "product_category")
        }
        yield {**row, **product_attrs, "product_code": code, "unit_price": price}


def export_windows(source):
    bookmarks = {}
    for request in sorted(
        source["export_requests"], key=lambda r: (r["requested_at"], r["export_id"])
    ):
        company_id = request["company_id"]
        request_date = request["requested_at"].date()
        if request["use_bookmark"]:
            from_date = bookmarks.get(company_id, date(request_date.year, 1, 1))
            to_date = request_date
        else:
            from_date = cast_text(request["from_text"], "date")
            to_date = cast_text(request["to_text"], "date")
        accepted = bool(from_date and to_date and from_date <= to_date)
        if accepted:
            bookmarks[company_id] = to_date + ONE_DAY
        window = {"from_date": from_date, "to_date": to_date, "accepted": accepted}
        yield {**request, **window, "bookmark_after": bookmarks.get(company_id)}


def get_accepted_windows(source):
    return [window for window in export_windows(source) if window["accepted"]]


def bookmark_extract(source):
    ledgers = group_by(
        (row for row in source["stored_ledger"] if row["posting_date"]),
        lambda row: row["company_id"],
    )
    for window in get_accepted_windows(source):
        from_date, to_date = window["from_date"], window["to_date"]
        lines = [
            row
            for row in ledgers[window["company_id"]]
            if from_date <= row["posting_date"] <= to_date
        ]
        totals = {
            f"{side}_total": total(lines, f"{side}_amount")
            for side in ("debit", "credit")
        }
        yield {**window, **totals, "line_count": len(lines), "lines": lines}


def export_coverage_gaps(source):
    for (company_id,), windows in group_by(
        get_accepted_windows(source), "company_id"
    ).items():
        day_ranges = [
            range(window["from_date"].toordinal(), window["to_date"].toordinal() + 1)
            for window in windows
        ]
        covered_days = sorted(set().union(*day_ranges))
        for prev_day, next_day in zip(covered_days, covered_days[1:]):
            if next_day > prev_day + 1:
                yield company_id, date.fromordinal(prev_day + 1), date.fromordinal(
                    next_day - 1
                ), next_day - prev_day - 1


def stream_purchase_loads(source):
    for (company_id, day), rows in group_by(
        source.table("fact_inventory_inward"), "company_id posting_date"
    ).items():
        if day:
            (batch_id,) = {row["batch_id"] for row in rows}
            yield company_id, day, batch_id, len(rows), total(rows, "inward_value")


def stream_current_loans(source):
    loans_by_bank = group_by(
        source.table("fact_loan"),
        lambda row: (row["company_id"], norm(row["bank_code"]) or ""),
    )
    for bank_key, rows in loans_by_bank.items():
        first_maturity = min(
            filter(None, (row["maturity_date"] for row in rows)), default=None
        )
        yield *bank_key, rows[0]["batch_id"], len(rows), total(
            rows, "remaining_principal"
        ), first_maturity
