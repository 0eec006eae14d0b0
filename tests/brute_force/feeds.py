"""Reference transforms that compute the expected output rows of a batch for each feed."""

import calendar
import re
import unicodedata
from datetime import date

from tests.brute_force.cells import (
    SPACES,
    HIGH_PRECISION_CONTEXT,
    cell,
    norm,
    parse_number,
    round_decimal,
    trim,
    cast_text,
    words,
)

WHITESPACE_PATTERN = f"[{SPACES}]+"
END_DATE_RE = re.compile(
    f"đến ngày{WHITESPACE_PATTERN}([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})"
)
MONTH_RE = re.compile(
    f"tháng{WHITESPACE_PATTERN}([0-9]{{1,2}}){WHITESPACE_PATTERN}năm{WHITESPACE_PATTERN}([0-9]{{4}})"
)
AS_OF_DATE_RE = re.compile(
    f"tại ngày{WHITESPACE_PATTERN}([0-9]{{1,2}}){WHITESPACE_PATTERN}{MONTH_RE.pattern}"
)
TOTAL_LABELS = ("tổng", "cộng", "total")
ROMAN_NUMERAL_PREFIXES = ("I.", "II.", "III.", "IV.", "V.", "VI.", "VII.")
MONEY_DTYPE = "numeric(18,2)"


def numbered(rows, id_column="id"):
    return [{**row, id_column: row_number} for row_number, row in enumerate(rows, 1)]


def fill_nulls_with_zero(row, *columns):
    return {**row, **{name: row[name] or 0 for name in columns}}


def get_title_cells(batch, last_row):
    rows = batch.sheet("index_0").rows
    return [
        text.lower()
        for row_no in sorted(rows)
        if row_no <= last_row
        for text in rows[row_no]
        if text
    ]


def parse_date_match(match):
    if not match:
        return None
    year, month, *day = map(int, reversed(match.groups()))
    try:
        return date(year, month, day[0] if day else calendar.monthrange(year, month)[1])
    except ValueError:
        return None


def dim_bank(batch):
    short_codes = batch.source.terms["bank_short_code"]
    for row in batch.records:
        code = row["bank_code"]
        yield {
            **row,
            "code1": code and short_codes.get(code, code).upper(),
            "code2": code,
        }


def dim_account(batch):
    for row in batch.records:
        digits = re.findall("[0-9]+", row["account_name"] or "")
        is_bank = (trim(row["account_no"]) or "").startswith(("1121", "1122"))
        yield {**row, "account_bank": digits[0] if digits and is_bank else None}


def dim_product(batch):
    deduplicated = {}
    for row in batch.records:
        code = trim(row["product_code"])
        if code is None or "tổng cộng" in code.lower() or "tong cong" in code.lower():
            continue
        name = (row["product_name"] or "").lower()
        categories = [
            category
            for term, category in batch.source.terms["product_category"].items()
            if term in name
        ]
        existing = deduplicated.get((row["sheet_idx"], code))
        if existing is None or (
            row["unit_of_measure"] and not existing["unit_of_measure"]
        ):
            category = categories[0] if categories else "Khác"
            deduplicated[row["sheet_idx"], code] = {
                **row,
                "product_code": code,
                "product_category": category,
            }
    return deduplicated.values()


def is_uppercase(text):
    categories = {unicodedata.category(character) for character in text}
    return "Lu" in categories and "Ll" not in categories


def parse_report_lines(batch, report_type):
    sheet = batch.sheet("index_0")
    spec = batch.specs[0]
    headers = [(name or "").lower() for name in sheet.headers(spec)]
    keywords = ("chỉ tiêu", "tài sản", "nguồn vốn")
    code_idx = ([1] + [idx for idx, name in enumerate(headers) if "mã" in name])[-1]
    name_indices = [
        idx
        for idx, name in enumerate(headers)
        if "mã" not in name and any(kw in name for kw in keywords)
    ] + [0]
    item_prefixes = (
        "A.",
        "B.",
        "C.",
        "D.",
        *ROMAN_NUMERAL_PREFIXES,
        *(f"{digit}." for digit in range(1, 10)),
        "- ",
    )
    for row_no, cells in sheet.body(spec):
        code, name = trim(cell(cells, code_idx)), trim(cell(cells, name_indices[0]))
        name_lower = (name or "").lower()
        if report_type == "B01-DN" and "kết quả hoạt động kinh doanh" in name_lower:
            return
        noise_terms = [
            *batch.source.terms["report_noise"],
            *(["tình hình tài chính"] if report_type == "B02-DN" else []),
        ]
        if name_lower in ("", *keywords, *"12345") or any(
            term.lower() in name_lower for term in noise_terms
        ):
            continue
        if code or is_uppercase(name) or name.startswith(item_prefixes):
            yield {
                **batch.origin(sheet, row_no),
                "report_type": report_type,
                "item_code": code,
                "item_name": name,
            }


def report_tree(batch):
    report_type = "B01-DN" if batch.feed.endswith("b01") else "B02-DN"
    lines = numbered(parse_report_lines(batch, report_type), "sort_index")
    for idx, line in enumerate(lines):
        code, name = line["item_code"], line["item_name"]
        fallback_code = (
            f"NODE_{re.sub('[.-]', '', words(name)[0])}_{line['sort_index']}"
        )
        line["item_id"] = f"{report_type}_{code or fallback_code}"
        if is_uppercase(name) or name.startswith(
            ("A.", "B.", "C.", "D.", "C -", "D -")
        ):
            line["item_level"] = 0
        else:
            line["item_level"] = (
                2
                if len(code or "") > 2 and not name.startswith(ROMAN_NUMERAL_PREFIXES)
                else 1
            )
        parent = (
            [{}]
            + [
                candidate
                for candidate in lines[:idx]
                if candidate["item_level"] < line["item_level"]
            ]
        )[-1]
        line.update(
            parent_id=parent.get("item_id"), parent_sort_index=parent.get("sort_index")
        )
    return lines


def fact_cashflow(batch):
    accounts, lines = {}, {}
    for row in batch.records:
        heading = re.match(
            f"tài khoản:[{SPACES}]*([a-z0-9_]+)",
            (trim(row["text"]["posting_date"]) or "").lower(),
        )
        if heading:
            accounts[row["sheet_idx"]] = heading[1].upper()
        if row["voucher_no"]:
            lines.setdefault(row["sheet_idx"], []).append(
                {**row, "account_no": accounts.get(row["sheet_idx"])}
            )
    return [row for sheet_lines in lines.values() for row in numbered(sheet_lines)]


def stock_movements(batch):
    return numbered(
        row for row in batch.records if row["voucher_no"] and row["product_code"]
    )


def debts(batch):
    if batch.feed.endswith("payable"):
        rows = [
            row for row in batch.records if row["partner_code"] and row["voucher_no"]
        ]
    else:
        document_cols = ("posting_date", "voucher_no", "invoice_no", "invoice_date")
        rows = [
            row
            for row in batch.records
            if any(row["text"][name] for name in document_cols)
        ]
    amount_cols = (
        "debit_amount",
        "credit_amount",
        "ending_debit_balance",
        "ending_credit_balance",
    )
    return numbered(fill_nulls_with_zero(row, *amount_cols) for row in rows)


def stock_date(batch):
    dates = [
        parse_date_match(pattern.search(text))
        for text in get_title_cells(batch, 10)
        for pattern in (END_DATE_RE, MONTH_RE)
    ]
    return next(filter(None, dates), None)


def balance_sheet_date(batch):
    return parse_date_match(
        next(filter(None, map(AS_OF_DATE_RE.search, get_title_cells(batch, 15))), None)
    )


def income_statement_date(batch):
    matches = []
    for text in get_title_cells(batch, 15):
        matches.append(
            ("kỳ kế toán" in text or "từ ngày" in text) and END_DATE_RE.search(text)
        )
        matches.append("kỳ kế toán" in text and MONTH_RE.search(text))
    return parse_date_match(next(filter(None, matches), None))


TITLE_DATE_PARSERS = {
    "fact_inventory_balance": stock_date,
    "fact_balance_sheet": balance_sheet_date,
    "fact_income_statement": income_statement_date,
}


def fact_inventory_balance(batch):
    snapshot_date = stock_date(batch) or batch.file_date
    key_cols = ("warehouse_code", "product_code")
    rows = [row for row in batch.records if all(row[name] for name in key_cols)]
    return numbered(
        {
            **row,
            **{name: trim(row[name]) for name in key_cols},
            "snapshot_date": snapshot_date,
        }
        for row in rows
    )


def fact_balance_sheet(batch):
    reporting_date = balance_sheet_date(batch)
    for row in batch.records:
        code = (trim(row["indicator_code"]) or "").removesuffix(".0")
        if len(code) >= 3 and set(code) <= set("0123456789"):
            row = fill_nulls_with_zero(row, "ending_balance", "beginning_balance")
            yield {
                **row,
                "indicator_code": f"B01-DN_{code}",
                "reporting_date": reporting_date,
            }


def fact_income_statement(batch):
    period_end = income_statement_date(batch)
    for row in batch.records:
        if row["indicator_code"]:
            code = trim(row["indicator_code"]).removesuffix(".0")
            code = f"B02-DN_{'0' * (len(code) == 1)}{code}"
            yield {
                **row,
                "indicator_code": code,
                "month": period_end,
                "ytd_amount": row["current_period_amount"],
            }


def fact_business_plan(batch):
    for spec in batch.specs:
        sheet = batch.sheet(spec["sheet_label"])
        headers = [(name or "").lower() for name in sheet.headers(spec)]
        annual_idx = next(
            (idx for idx, name in enumerate(headers) if "2026" in name), None
        )
        for row_no, cells in sheet.body(spec):
            raw_values = {
                month: cell(cells, headers.index(f"t{month}"))
                for month in range(1, 13)
                if f"t{month}" in headers
            }
            amounts = {
                month: cast_text(text, MONEY_DTYPE)
                for month, text in raw_values.items()
            }
            targets = {month: amount or 0 for month, amount in amounts.items()}
            monthly_target = round_decimal(
                HIGH_PRECISION_CONTEXT.divide(
                    cast_text(cell(cells, annual_idx), "numeric(38,18)") or 0, 12
                ),
                18,
            )
            code = trim(cell(cells, 0))
            if sheet.name == "KQKD_pa1":
                code = (
                    cast_text(cell(cells, headers.index("mã số")), "numeric(38,18)")
                    if "mã số" in headers
                    else None
                )
                code = None if code is None else f"B02-DN_{int(code)}"
            elif sheet.name == "CĐKT_pa1":
                numeric_code = cast_text(code, "numeric(38,18)")
                code = (
                    code
                    and f"B01-DN_{code if numeric_code is None else int(numeric_code)}"
                )
                if all(amount is None for amount in amounts.values()):
                    targets = dict.fromkeys(amounts, monthly_target)
            else:
                is_target = code and code.lower() != "mã" and annual_idx is not None
                targets = dict.fromkeys(
                    range(1, 13) if is_target else (), monthly_target
                )
            for month, amount in targets.items() if code else ():
                target = {
                    "indicator_code": code,
                    "month": date(2026, month, 1),
                    "target_amount": amount,
                }
                yield batch.origin(sheet, row_no) | target


def uppercase_bank_code(row):
    return {**row, "bank_code": row["bank_code"] and row["bank_code"].upper()}


def fact_term_deposit(batch):
    rows = [
        row
        for row in batch.records
        if parse_number(row["text"]["stt"]) is not None and row["passbook_no"]
    ]
    rates = [
        (row["text"]["interest_rate"] or "").replace("%", "").replace(",", ".")
        for row in rows
    ]
    return numbered(
        {**uppercase_bank_code(row), "interest_rate": cast_text(rate, "float")}
        for row, rate in zip(rows, rates)
    )


def is_total(text):
    return text is None or any(label in text.lower() for label in TOTAL_LABELS)


def fact_loan(batch):
    return numbered(
        uppercase_bank_code(row)
        for row in batch.records
        if not is_total(row["contract_no"])
    )


def fact_collateral(batch):
    spec = batch.specs[0]
    sheet = batch.sheet(spec["sheet_label"])
    records = {row["row_no"]: row for row in batch.records}
    bank, assets = None, []
    for row_no, cells in sheet.body(spec):
        seq_no, name = (
            trim(cell(cells, sheet.position(spec, header)))
            for header in ("Stt", "Tên tài sản")
        )
        if (
            re.fullmatch("[A-Z]", seq_no or "")
            and name
            and "CHƯA ĐƯA VÀO THẾ CHẤP" not in name.upper()
        ):
            bank = words(name)[0].upper()
        if (seq_no is None or parse_number(seq_no) is not None) and records.get(
            row_no, {}
        ).get("collateral_type"):
            assets.append({**records[row_no], "bank_code": bank})
    return numbered(assets, "row_id")


def parse_credit_limit_sections(batch):
    sheet = batch.sheet("Tổng hợp")
    limit_type = None
    entries = {}
    for row_no, cells in sorted(sheet.rows.items()) if sheet else ():
        text = " ".join(
            filter(None, (trim(cell(cells, idx)) for idx in range(len(cells))))
        ).upper()
        if "HMTD" in text and re.search("NGẮN HẠN|NGAN HAN", text):
            limit_type = "Ngắn hạn"
        elif "HMTD" in text and re.search("DÀI HẠN|DAI HAN", text):
            limit_type = limit_type and "Dài hạn"
        elif limit_type and norm(cell(cells, 2)) == "NGÂN HÀNG":
            break
        elif (
            limit_type
            and cell(cells, 2)
            and (cell(cells, 1) is None or parse_number(cell(cells, 1)) is not None)
        ):
            bank = trim(cell(cells, 2))
            initial_entry = {
                **batch.origin(sheet, row_no),
                "first_row_no": row_no,
                "bank_name": bank,
                "limit_type": limit_type,
            }
            entries.setdefault((bank, limit_type), initial_entry).update(
                credit_limit=cast_text(cell(cells, 3), MONEY_DTYPE),
                interest_rate=cast_text(cell(cells, 6), "float"),
                principal_balance=cast_text(cell(cells, 9), MONEY_DTYPE),
            )
    return entries


def fact_credit_limit_summary(batch):
    sections = parse_credit_limit_sections(batch)
    rows = []
    matched = []
    for row in batch.records:
        if (trim(row["stt"]) or "").lower() in TOTAL_LABELS:
            break
        if not is_total(row["bank_code"]):
            bank = trim(row["bank_code"])
            matched.append(
                sections.get((bank, "Ngắn hạn"))
                or sections.get((bank, "Dài hạn"))
                or {}
            )
            rows.append(
                row
                | {
                    name: matched[-1].get(name)
                    for name in ("credit_limit", "limit_type", "interest_rate")
                }
            )
    for (bank, limit_type), entry in sections.items():
        limit = entry["credit_limit"]
        principal = entry["principal_balance"]
        if limit_type == "Dài hạn" and (limit or 0) > 0 and entry not in matched:
            remaining = (
                None if principal is None else round_decimal(limit - principal, 18)
            )
            rows.append(
                {
                    **entry,
                    "bank_code": bank,
                    "granted_limit": limit,
                    "remaining_disbursement": remaining,
                }
            )
    return numbered({**row, "bank_code": norm(row["bank_code"])} for row in rows)


FEED_TRANSFORMS = {
    "dim_bank": dim_bank,
    "dim_account": dim_account,
    "dim_product": dim_product,
    "dim_report_item_b01": report_tree,
    "dim_report_item_b02": report_tree,
    "fact_cashflow": fact_cashflow,
    "fact_inventory_outward": stock_movements,
    "fact_inventory_inward": stock_movements,
    "fact_accounts_receivable": debts,
    "fact_accounts_payable": debts,
    "fact_inventory_balance": fact_inventory_balance,
    "fact_balance_sheet": fact_balance_sheet,
    "fact_income_statement": fact_income_statement,
    "fact_business_plan": fact_business_plan,
    "fact_term_deposit": fact_term_deposit,
    "fact_loan": fact_loan,
    "fact_collateral": fact_collateral,
    "fact_credit_limit_summary": fact_credit_limit_summary,
}
