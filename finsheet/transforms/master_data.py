"""Transforms for master data: banks, accounts, partners and products. Warehouses need no transform."""

from __future__ import annotations

from pyspark.sql import DataFrame

from finsheet.config import Config
from finsheet.functions.sql import (
    case_when,
    literal,
    literal_map,
    aliased_columns,
    with_sql_columns,
)
from finsheet.functions.text import contains_any, normalize_nfc, normalize_code, trim
from finsheet.transforms.registry import WARNING, Context, TableLookup, link, transform

# Partner groups: customer, supplier, and both.
CUSTOMER = "Khách hàng"
SUPPLIER = "Nhà cung cấp"
CUSTOMER_AND_SUPPLIER = "Khách hàng / Nhà cung cấp"

# Ledger accounts for bank deposits in local and foreign currency.
BANK_DEPOSIT_ACCOUNT_PATTERN = "^(1121|1122)"

# Labels of the catalogue's total row, and the default category for products that match no keyword.
PRODUCT_TOTAL_LABELS = ("tổng cộng", "tong cong")
OTHER_CATEGORY = "Khác"


@transform("dim_bank", adds={"code1": "string", "code2": "string"})
def banks(records: DataFrame, context: Context) -> DataFrame:
    """Add the short code (``code1``) that loan and deposit sheets use to reference a bank."""
    short_code = f"coalesce({literal_map(context.config.word_list('bank_short_code'))}[bank_code], bank_code)"
    return records.selectExpr(
        "*", f"upper({short_code}) AS code1", "bank_code AS code2"
    )


@transform("dim_account", adds={"account_bank": "string"})
def accounts(records: DataFrame, context: Context) -> DataFrame:
    """Extract the bank account number from the name of each bank deposit account."""
    is_bank_deposit = f"{trim('account_no')} RLIKE '{BANK_DEPOSIT_ACCOUNT_PATTERN}'"
    return records.selectExpr(
        "*",
        f"if({is_bank_deposit}, regexp_substr(account_name, '[0-9]+'), NULL) AS account_bank",
    )


@link("dim_account_number", adds={"bank_code": "string"}, looks_up=("dim_bank",))
def link_accounts_to_banks(
    bank_accounts: DataFrame, lookup: TableLookup, config: Config
) -> DataFrame:
    """Join accounts to banks by name, ignoring legal-form stop words, case, punctuation and Unicode form."""
    dim_bank = lookup("dim_bank")
    bank_codes = (
        _with_clean_name(dim_bank.filter("bank_code IS NOT NULL"), config)
        .groupBy("company_id", "clean_name")
        .agg(*aliased_columns(bank_code="max_by(bank_code, row_no)"))
    )
    companies_with_banks = dim_bank.selectExpr(
        "company_id", "true AS has_banks"
    ).distinct()
    return (
        _with_clean_name(bank_accounts, config)
        .join(bank_codes, ["company_id", "clean_name"], "left")
        .join(companies_with_banks, "company_id", "left")
        .selectExpr(
            "*",
            f"if(has_banks, NULL, 'the company has no banks in dim_bank') AS {WARNING}",
        )
    )


def _with_clean_name(df: DataFrame, config: Config) -> DataFrame:
    name_expr = "lower(clean_name)"
    for stop_word in config.word_list("bank_stop_word"):
        name_expr = f"replace({name_expr}, {literal(stop_word)}, ' ')"
    clean_name_expr = (
        rf"nullif(trim(regexp_replace({name_expr}, r'[^\p{{L}}\p{{N}}_]+', ' ')), '')"
    )
    return with_sql_columns(
        df.withColumn("clean_name", normalize_nfc("bank_name")),
        clean_name=clean_name_expr,
    )


@transform("dim_partner_khach_hang", adds={"partner_group": "string"})
def customers(records: DataFrame, context: Context) -> DataFrame:
    return records.selectExpr("*", f"{literal(CUSTOMER)} AS partner_group")


@transform("dim_partner_nha_cung_cap", adds={"partner_group": "string"})
def suppliers(records: DataFrame, context: Context) -> DataFrame:
    return records.selectExpr("*", f"{literal(SUPPLIER)} AS partner_group")


@link("dim_partner", key_order=(f"partner_group = {literal(CUSTOMER_AND_SUPPLIER)}",))
def merge_partner_lists(
    partners: DataFrame, lookup: TableLookup, config: Config
) -> DataFrame:
    """For codes in both lists, keep only supplier rows, labelled as both. Window partitions span at most two sheets."""
    code_window = f"OVER (PARTITION BY company_id, {normalize_code('partner_code')})"
    is_in_both_lists = f"partner_code IS NOT NULL AND min(partner_group) {code_window} != max(partner_group) {code_window}"
    merged_partners = partners.selectExpr("*", f"{is_in_both_lists} AS is_both").filter(
        f"NOT is_both OR partner_group = '{SUPPLIER}'"
    )
    return with_sql_columns(
        merged_partners,
        partner_group=f"if(is_both, '{CUSTOMER_AND_SUPPLIER}', partner_group)",
    )


@transform("dim_product", adds={"product_category": "string"})
def products(records: DataFrame, context: Context) -> DataFrame:
    """Deduplicate by sheet and code, preferring rows with a unit, and categorize names by the first matching keyword."""
    keywords = context.config.word_list("product_category")
    category = case_when(
        [
            (f"contains(lower_name, {literal(keyword)})", literal(category_name))
            for keyword, category_name in keywords.items()
        ],
        literal(OTHER_CATEGORY),
    )
    dedup_window = "PARTITION BY batch_id, sheet_idx, product_code ORDER BY unit_of_measure IS NULL, row_no"
    product_rows = records.filter(
        f"NOT {contains_any('lower(product_code)', PRODUCT_TOTAL_LABELS)}"
    )
    return (
        with_sql_columns(
            product_rows,
            product_code=trim("product_code"),
            lower_name="lower(product_name)",
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({dedup_window}) AS preference",
            f"{category} AS product_category",
        )
        .filter("preference = 1")
    )
