"""Compare approximate aggregates with exact results and evaluate the counter account model on held-out lines."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

from finsheet import Warehouse
from finsheet.reports.counter_accounts import counter_account_model
from finsheet.reports.estimates import approx_active_partners, approx_payment_quantiles
from finsheet.reports.quality import approx_column_profile
from tests.brute_force.cells import norm, trim
from tests.brute_force.checks import iter_record_cells
from tests.brute_force.reports import normalize_name
from tests.brute_force.source import group_by
from tests.compare import collect_tuples


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (estimate > 0) == (
        exact > 0
    )


def test_column_profile(spark, source):
    values_by_column = defaultdict(list)
    for row, field, text in iter_record_cells(source):
        values_by_column[row["feed"], field["target_column"]].append(text)
    profile = collect_tuples(approx_column_profile(spark, source.folder))
    assert sorted(row[:2] for row in profile) == sorted(values_by_column)
    for feed, column, *exact_stats, approx_distinct in profile:
        values = values_by_column[feed, column]
        distinct_values = set(values) - {None}
        assert exact_stats == [
            len(values),
            values.count(None),
            max(map(len, distinct_values), default=0),
        ]
        assert is_within_tolerance(approx_distinct, len(distinct_values))


def test_active_partners(spark, source):
    lines = [
        row
        for row in source["stored_ledger"]
        if row["posting_date"] and row["partner_code"] is not None
    ]
    monthly_lines = group_by(
        lines, lambda row: (row["company_id"], row["posting_date"].replace(day=1))
    )
    estimates = sorted(collect_tuples(approx_active_partners(spark, source.folder)))
    seen = defaultdict(set)
    assert [row[:2] for row in estimates] == sorted(monthly_lines)
    for company_id, month, line_count, monthly_count, cumulative_count in estimates:
        partners = {
            norm(row["partner_code"]) for row in monthly_lines[company_id, month]
        }
        seen[company_id] |= partners
        assert line_count == len(monthly_lines[company_id, month])
        assert is_within_tolerance(
            monthly_count, len(partners)
        ) and is_within_tolerance(cumulative_count, len(seen[company_id]))


def assert_quantiles_within_tolerance(estimates, ledger):
    payments = [row for row in ledger if (row["credit_amount"] or 0) > 0]
    groups = group_by(
        payments,
        lambda row: (row["company_id"], trim(row.get("reciprocal_account")) or ""),
    )
    assert sorted(row[:2] for row in estimates) == sorted(groups)
    for company_id, account, count, max_amount, *quantiles in estimates:
        amounts = sorted(row["credit_amount"] for row in groups[company_id, account])
        assert (count, max_amount, quantiles) == (
            len(amounts),
            amounts[-1],
            sorted(quantiles),
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count)
            assert estimate in amounts[max(min_rank - 1, 0) : max_rank]


def test_payment_quantiles(spark, source):
    assert_quantiles_within_tolerance(
        collect_tuples(approx_payment_quantiles(spark, source.folder)),
        source["stored_ledger"],
    )


def test_sketches_stay_within_tolerance_at_high_cardinality(spark, inputs):
    ledger = [
        {
            "row_key": n,
            "company_id": 1,
            "posting_date": date(2026, 1 + n % 2, 1),
            "partner_code": f"P{n}",
        }
        | {"credit_amount": Decimal(n * n % 99_991 + 1) / 100}
        for n in range(60_000)
    ]
    for chunk_idx in range(3):
        inputs.add("stored_ledger", ledger[chunk_idx::3])
    january, february = sorted(approx_active_partners(spark, inputs.path).collect())
    assert is_within_tolerance(
        january.partners_to_date, 30_000
    ) and is_within_tolerance(february.month_partners, 30_000)
    assert is_within_tolerance(february.partners_to_date, 60_000)
    assert_quantiles_within_tolerance(
        collect_tuples(approx_payment_quantiles(spark, inputs.path)), ledger
    )


def test_partner_estimates_depend_only_on_distinct_partners(spark, inputs):
    ledger = [
        {"company_id": 1, "posting_date": date(2026, 1, 1), "partner_code": f"P{n}"}
        for n in range(20_000)
    ]
    inputs.add("stored_ledger", ledger)
    before = approx_active_partners(spark, inputs.path).first().asDict()
    inputs.add(
        "stored_ledger",
        [
            {**row, "partner_code": f" {row['partner_code'].lower()}"}
            for row in ledger[::-1]
        ],
    )
    assert approx_active_partners(spark, inputs.path).first().asDict() == {
        **before,
        "line_count": 40_000,
    }


def test_model_accuracy_meets_two_word_prefix_baseline(spark, source, warehouse_dir):
    def get_prefix(row):
        return tuple((normalize_name(row["description"]) or "").split(" ")[:2])

    def get_most_common_label(rows):
        return min(
            Counter(row["label"] for row in rows).items(),
            key=lambda item: (-item[1], item[0]),
        )[0]

    lines = [
        {**row, "label": trim(row["reciprocal_account"]) or None}
        for row in source["stored_ledger"]
    ]
    split = group_by(
        lines,
        lambda row: bool(row["label"])
        and (row["posting_date"] or date.max) < date(2026, 1, 1),
    )
    label_by_prefix = {
        prefix: get_most_common_label(rows)
        for prefix, rows in group_by(split[True], get_prefix).items()
    }
    held_out = [row for row in split[False] if row["label"]]
    default_label = get_most_common_label(split[True])
    baseline = sum(
        label_by_prefix.get(get_prefix(row), default_label) == row["label"]
        for row in held_out
    ) / len(held_out)

    predictions = collect_tuples(
        counter_account_model(spark, source.folder, warehouse_dir=warehouse_dir)
    )
    inference_rows = [
        (row["row_key"], row["company_id"], row["label"]) for row in split[False]
    ]
    assert Counter(row[:3] for row in predictions) == Counter(inference_rows)
    assert {row[3] for row in predictions} <= {row["label"] for row in split[True]}
    accuracy = sum(
        actual == predicted for _, _, actual, predicted in predictions
    ) / len(held_out)
    assert accuracy >= baseline - 0.01
    assert math.isclose(
        Warehouse(spark, warehouse_dir)
        .read("counter_account_accuracy")
        .first()
        .accuracy,
        accuracy,
    )


def test_model_normalizes_text_and_avoids_label_leakage(spark, inputs):
    train_date = date(2025, 9, 1)
    test_date = date(2026, 2, 1)
    lines = [
        (train_date, "Trả lương tháng 9", "334"),
        (train_date, "Thu tiền", "131"),
        (train_date, "Thu nợ", "131"),
    ]
    lines += [
        (test_date, " TRA\N{COMBINING HOOK ABOVE}\t LƯƠNG khác", "131"),
        (test_date, None, None),
        (None, "Mới lạ", "999"),
    ]
    columns = ("posting_date", "description", "reciprocal_account")
    ledger = [
        {"row_key": n, "company_id": 1, **dict(zip(columns, line))}
        for n, line in enumerate(lines)
    ]
    inputs.add("stored_ledger", ledger)
    expected = [(3, 1, "131", "334"), (4, 1, None, "131"), (5, 1, "999", "131")]
    assert sorted(collect_tuples(counter_account_model(spark, inputs.path))) == expected
    untrained_predictions_df = counter_account_model(
        spark, inputs.path, train_before=date(2020, 1, 1)
    )
    assert [row.predicted_account for row in untrained_predictions_df.collect()] == [
        None
    ] * 6
