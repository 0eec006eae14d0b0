"""Expected results of the business reports."""

import unicodedata
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations

from tests.brute_force.cells import norm, round_decimal, trim, words
from tests.brute_force.source import group_by, total


def truncate_to_month(day):
    return day.replace(day=1)


def group_by_company_and_code(rows, column):
    return group_by(
        (row for row in rows if row[column]),
        lambda row: (row["company_id"], norm(row[column])),
    )


def sum_rounded(rows, name):
    return sum(round_decimal(row[name]) or 0 for row in rows)


def sum_or_none(rows, name):
    return total(rows, name) if any(row[name] is not None for row in rows) else None


def get_last_value(rows, name):
    return max(rows, key=lambda row: row["row_no"])[name] if rows else None


def safe_divide(part, whole):
    return float(part) / float(whole) if part is not None and whole > 0 else None


def monthly_cash_movement(source):
    lines = [
        row
        for row in source.table("fact_cashflow")
        if row["posting_date"] and row["account_no"]
    ]
    for account, rows in group_by(lines, "company_id account_no").items():
        running_total = 0
        for month, month_rows in sorted(
            group_by(rows, lambda row: truncate_to_month(row["posting_date"])).items()
        ):
            debit = total(month_rows, "debit_amount")
            credit = total(month_rows, "credit_amount")
            running_total += debit - credit
            yield *account, month, len(
                month_rows
            ), debit, credit, debit - credit, running_total


def bank_cash_position(source):
    accounts = group_by_company_and_code(source.table("dim_account"), "account_no")
    bank_accounts = group_by(
        source.table("dim_account_number"),
        lambda row: (row["company_id"], trim(row["account_bank"])),
    )
    dated_rows = [row for row in source.table("fact_cashflow") if row["posting_date"]]
    for (company_id, account_no), lines in group_by_company_and_code(
        dated_rows, "account_no"
    ).items():
        if account_no.startswith("112"):
            latest = max(
                lines,
                key=lambda row: (row["posting_date"], row["sheet_idx"], row["id"]),
            )
            bank_account_no = get_last_value(
                accounts[company_id, account_no], "account_bank"
            )
            bank_code = bank_account_no and get_last_value(
                bank_accounts[company_id, bank_account_no], "bank_code"
            )
            balance = (latest["debit_balance"] or 0) - (latest["credit_balance"] or 0)
            yield company_id, account_no, latest[
                "posting_date"
            ], balance, bank_account_no, bank_code


def account_tree_totals(source):
    ledgers = group_by(source.table("fact_cashflow"), lambda row: row["company_id"])
    accounts = group_by_company_and_code(source.table("dim_account"), "account_no")
    for company_id, code in accounts:
        ancestors = [
            code[:length]
            for length in range(1, len(code))
            if (company_id, code[:length]) in accounts
        ]
        lines = [
            row
            for row in ledgers[company_id]
            if (row["account_no"] or "").startswith(code)
        ]
        sums = (total(lines, "debit_amount"), total(lines, "credit_amount"))
        yield company_id, code, ancestors[-1] if ancestors else None, len(lines), *sums


def sales_by_category(source):
    products = group_by_company_and_code(source.table("dim_product"), "product_code")
    groups = defaultdict(list)
    for row in source.table("fact_inventory_outward"):
        matches = products[row["company_id"], norm(row["product_code"])]
        matches.sort(key=lambda product: (product["sheet_idx"], product["row_no"]))
        for category in (
            (matches[0]["product_category"] if matches else "(unknown)", "(all)")
            if row["posting_date"]
            else ()
        ):
            groups[
                row["company_id"], truncate_to_month(row["posting_date"]), category
            ].append(row)
    for key, rows in groups.items():
        yield *key, len(rows), len(
            {norm(row["voucher_no"]) for row in rows}
        ), sum_rounded(rows, "outward_value")


def top_customers(source):
    partners = group_by_company_and_code(source.table("dim_partner"), "partner_code")
    for (company_id,), sales in group_by(
        source.table("fact_inventory_outward"), "company_id"
    ).items():
        revenues = {
            key: sum_rounded(rows, "outward_value")
            for key, rows in group_by_company_and_code(sales, "partner_code").items()
        }
        for rank_no, key in enumerate(
            sorted(revenues, key=lambda key: (-revenues[key], key))[:10], 1
        ):
            name = get_last_value(partners[key], "partner_name")
            share = safe_divide(revenues[key], sum(revenues.values()))
            yield company_id, rank_no, key[1], name, revenues[key], share


def receivable_aging(source):
    as_of = date(2026, 6, 30)
    receivables = [
        row
        for row in source.table("fact_accounts_receivable")
        if (row["posting_date"] or date.max) <= as_of
    ]
    for customer, lines in group_by_company_and_code(
        receivables, "partner_code"
    ).items():
        net_amounts = sorted(
            (row["posting_date"], row["debit_amount"] - row["credit_amount"])
            for row in lines
        )
        unapplied_credit = -sum(net for _, net in net_amounts if net < 0)
        buckets = [0, 0, 0, 0]
        for day, charge in [item for item in net_amounts if item[1] > 0]:
            settled = min(unapplied_credit, charge)
            unapplied_credit -= settled
            buckets[sum((as_of - day).days > limit for limit in (30, 60, 90))] += (
                charge - settled
            )
        yield *customer, *buckets, unapplied_credit


def partner_net_position(source):
    partners, customers, suppliers = (
        group_by_company_and_code(source.table(name), "partner_code")
        for name in ("dim_partner", "fact_accounts_receivable", "fact_accounts_payable")
    )
    for key in customers.keys() | suppliers.keys():
        receivable = total(customers[key], "debit_amount") - total(
            customers[key], "credit_amount"
        )
        payable = total(suppliers[key], "credit_amount") - total(
            suppliers[key], "debit_amount"
        )
        yield *key, get_last_value(
            partners[key], "partner_group"
        ), receivable, payable, receivable - payable


def invoice_reconciliation(source):
    sales = group_by_company_and_code(
        source.table("fact_inventory_outward"), "voucher_no"
    )
    charges = group_by_company_and_code(
        (
            row
            for row in source.table("fact_accounts_receivable")
            if row["debit_amount"]
        ),
        "voucher_no",
    )
    for key in sales.keys() | charges.keys():
        sales_amount = sum_rounded(sales[key], "outward_value")
        ledger_amount = total(charges[key], "debit_amount")
        if not charges[key]:
            yield *key, sales_amount, None, "sales_only"
        elif not sales[key]:
            yield *key, None, ledger_amount, "ledger_only"
        else:
            yield *key, sales_amount, ledger_amount, (
                "matched" if abs(sales_amount - ledger_amount) < 1 else "amount_differs"
            )


def filter_movements_between(rows, opening_date, closing_date):
    return [
        row
        for row in rows
        if row["warehouse_code"]
        and opening_date < (row["posting_date"] or opening_date) <= closing_date
    ]


def stock_roll_forward(source):
    inward, outward = (
        group_by(source.table(f"fact_inventory_{direction}"), "company_id")
        for direction in ("inward", "outward")
    )
    for company, stock in group_by(
        source.table("fact_inventory_balance"), "company_id"
    ).items():
        snapshots = group_by(stock, lambda row: row["snapshot_date"])
        for opening_date, closing_date in zip(sorted(snapshots), sorted(snapshots)[1:]):
            purchases, sales = (
                filter_movements_between(rows[company], opening_date, closing_date)
                for rows in (inward, outward)
            )
            components = zip(
                [snapshots[opening_date], purchases, sales, snapshots[closing_date]],
                ["ending", "inward", "outward", "ending"],
            )
            quantities = defaultdict(lambda: [0, 0, 0, 0])
            for idx, (rows, prefix) in enumerate(components):
                for row in rows:
                    item = quantities[
                        norm(row["warehouse_code"]), norm(row["product_code"])
                    ]
                    item[idx] += round_decimal(row[f"{prefix}_quantity"]) or 0
            for item, (opening, qty_in, qty_out, closing) in quantities.items():
                yield *company, closing_date, *item, opening, qty_in, qty_out, closing, closing - opening - qty_in + qty_out


def stock_turnover_vs_target(source):
    def group_by_month(name):
        rows = source.table(name)
        return group_by(
            rows,
            lambda row: (
                row["company_id"],
                truncate_to_month(row["month"]),
                row["indicator_code"],
            ),
        )

    actual = group_by_month("fact_income_statement")
    plan = group_by_month("fact_business_plan")
    stock_values = {}
    snapshots = group_by(
        source.table("fact_inventory_balance"), "company_id snapshot_date"
    )
    for (company_id, day), rows in sorted(snapshots.items()):
        stock_values[company_id, truncate_to_month(day)] = total(rows, "ending_value")
    for (company_id, month), value in stock_values.items():
        average = (
            value
            + stock_values.get(
                (company_id, truncate_to_month(month - timedelta(days=1))), value
            )
        ) / 2
        cost = sum_or_none(
            actual[company_id, month, "B02-DN_11"], "current_period_amount"
        )
        target = sum_or_none(plan[company_id, month, "VQ_KHO"], "target_amount")
        yield company_id, month, value, cost, safe_divide(cost, average), target


def moving_average_cost(source):
    movements = [
        {**row, "bought": round_decimal(row["inward_quantity"]) or 0, "sold": 0}
        for row in source.table("fact_inventory_inward")
        if row["inward_value"] is not None and row["inward_value"] >= 0
    ]
    for row in source.table("fact_inventory_outward"):
        movements.append(
            {
                **row,
                "bought": 0,
                "sold": round_decimal(row["outward_quantity"]) or 0,
                "inward_value": 0,
            }
        )
    movements = [
        row
        for row in movements
        if row["posting_date"] and row["bought"] + row["sold"] > 0
    ]
    for product, rows in group_by_company_and_code(movements, "product_code").items():
        stock, unit_cost = 0, None
        for day, day_rows in sorted(
            group_by(rows, lambda row: row["posting_date"]).items()
        ):
            qty_in = total(day_rows, "bought")
            qty_out = total(day_rows, "sold")
            if qty_in:
                unit_cost = (
                    stock * (unit_cost or 0) + total(day_rows, "inward_value")
                ) / (stock + qty_in)
            stock = max(stock + qty_in - qty_out, 0)
            yield *product, day, qty_in, qty_out, stock, (
                None if unit_cost is None else float(unit_cost)
            )


def report_item_ancestors(source):
    for report_key, items in group_by(
        source.table("dim_report_item"), "company_id report_type"
    ).items():
        items_by_index = {item["sort_index"]: item for item in items}
        for item in items:
            ancestor, distance = item, 0
            while ancestor:
                ids = (
                    item["sort_index"],
                    ancestor["sort_index"],
                    item["item_id"],
                    ancestor["item_id"],
                )
                ancestor = items_by_index.get(ancestor["parent_sort_index"])
                yield *report_key, *ids, distance, ancestor is None
                distance += 1


def balance_sheet_tree_check(source):
    items = [
        item
        for item in source.table("dim_report_item")
        if item["report_type"] == "B01-DN" and item["parent_id"]
    ]
    children = group_by(items, "company_id parent_id")
    for (company_id, day), rows in group_by(
        source.table("fact_balance_sheet"), "company_id reporting_date"
    ).items():
        balances = {
            code: total(group, "ending_balance")
            for (code,), group in group_by(rows, "indicator_code").items()
        }
        for code, reported in balances.items():
            if child_ids := {item["item_id"] for item in children[company_id, code]}:
                child_balances = [
                    balances[child_id] for child_id in child_ids if child_id in balances
                ]
                yield company_id, day, code, reported, len(child_balances), sum(
                    child_balances
                ), reported - sum(child_balances)


def plan_vs_actual(source):
    def get_join_key(row):
        prefix, _, code = row["indicator_code"].partition("_")
        return (
            row["company_id"],
            f"{prefix}_{'0' * (len(code) == 1)}{code}",
            truncate_to_month(row["month"]),
        )

    targets = [
        row
        for row in source.table("fact_business_plan")
        if row["indicator_code"].startswith("B02-DN_")
    ]
    plan = group_by(targets, get_join_key)
    actual = group_by(source.table("fact_income_statement"), get_join_key)
    ytd_totals = defaultdict(lambda: [0, 0])
    for key in sorted(plan.keys() | actual.keys()):
        plan_amount = sum_or_none(plan[key], "target_amount")
        actual_amount = sum_or_none(actual[key], "current_period_amount")
        ytd = ytd_totals[key[0], key[1], key[2].year]
        ytd[:] = ytd[0] + (plan_amount or 0), ytd[1] + (actual_amount or 0)
        yield *key, plan_amount, actual_amount, (
            None
            if None in (plan_amount, actual_amount)
            else actual_amount - plan_amount
        ), *ytd


def bank_exposure(source):
    amount_columns = {
        "fact_credit_limit_summary": "granted_limit",
        "fact_loan": "remaining_principal",
        "fact_collateral": "loan_value",
        "fact_term_deposit": "remaining_value",
    }
    tables = {
        name: group_by_company_and_code(source.table(name), "bank_code")
        for name in amount_columns
    }
    for bank in set().union(*tables.values()):
        limit, loans, collateral, deposits = (
            total(tables[name][bank], column) for name, column in amount_columns.items()
        )
        yield *bank, limit, loans, collateral, deposits, safe_divide(
            loans, limit
        ), safe_divide(collateral, loans)


def maturity_ladder(source):
    rows = [{**row, "remaining_value": 0} for row in source.table("fact_loan")]
    open_deposits = [
        row for row in source.table("fact_term_deposit") if not row["settlement_date"]
    ]
    rows += [{**row, "remaining_principal": 0} for row in open_deposits]
    for company, company_rows in group_by(
        (row for row in rows if row["maturity_date"]), "company_id"
    ).items():
        running_total = 0
        rows_by_month = group_by(
            company_rows,
            lambda row: max(truncate_to_month(row["maturity_date"]), date(2026, 7, 1)),
        )
        for month in sorted(rows_by_month):
            loans = total(rows_by_month[month], "remaining_principal")
            deposits = total(rows_by_month[month], "remaining_value")
            running_total += deposits - loans
            yield *company, month, loans, deposits, deposits - loans, running_total


def normalize_name(name):
    return name and " ".join(words(unicodedata.normalize("NFC", name).lower()))


def compute_identity_groups(partners):
    def get_match_keys(row):
        return [
            match_key
            for match_key in [
                ("tax", trim(row["tax"])),
                ("name", normalize_name(row["partner_name"])),
            ]
            if match_key[1]
        ]

    rows = {(row["batch_id"], row["row_no"]): row for row in partners}
    match_index = defaultdict(list)
    for key, row in rows.items():
        for match_key in get_match_keys(row):
            match_index[match_key].append(key)
    unvisited = set(rows)
    while unvisited:
        component = [unvisited.pop()]
        for key in component:
            neighbors = {
                other
                for match_key in get_match_keys(rows[key])
                for other in match_index.pop(match_key, [])
            } & unvisited
            unvisited -= neighbors
            component += neighbors
        summary = (
            *min(component),
            len(component),
            len({rows[key]["company_id"] for key in component}),
        )
        for key in component:
            yield *key, rows[key]["company_id"], rows[key]["partner_code"], *summary


def partner_identity_groups(source):
    return compute_identity_groups(source.table("dim_partner"))


def find_similar_names(names):
    trigrams = {
        name: {name[idx : idx + 3] for idx in range(len(name) - 2)}
        for name in names
        if len(name) >= 3
    }
    for a, b in combinations(sorted(trigrams), 2):
        intersection_size = len(trigrams[a] & trigrams[b])
        union_size = len(trigrams[a]) + len(trigrams[b]) - intersection_size
        if 5 * intersection_size >= 4 * union_size:
            yield a, b, intersection_size / union_size


def similar_partner_names(source):
    return find_similar_names(
        {
            normalize_name(row["partner_name"])
            for row in source.table("dim_partner")
            if row["partner_name"]
        }
    )
