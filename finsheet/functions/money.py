"""Exact decimal amounts for reports. Summing doubles would make results depend on row order."""

from __future__ import annotations


def money(amount: str) -> str:
    """Cast an amount or quantity to two decimal places, rounding half away from zero."""
    return f"try_cast({amount} AS decimal(28,2))"


def total(amount: str) -> str:
    """Sum a decimal amount, returning 0 for empty or all-null input."""
    return money(f"coalesce(sum({amount}), 0)")
