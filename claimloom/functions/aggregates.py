"""Aggregate expressions shared by most reports."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_exprs(**expressions: str) -> list[Column]:
    """Return one column per SQL expression, aliased to its keyword."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def record_totals() -> list[Column]:
    """Return ``num_records``, ``total_claims`` and ``total_cost`` aggregates over all rows of a group."""
    return named_exprs(
        num_records="count(*)",
        total_claims="sum(tot_clms)",
        total_cost="sum(tot_drug_cst)",
    )


def unsuppressed_totals() -> list[Column]:
    """Return a ``suppressed_rows`` count, plus ``total_claims`` and ``total_cost`` over the unsuppressed rows."""
    return named_exprs(
        suppressed_rows="count_if(is_suppressed)",
        total_claims="sum(tot_clms) FILTER (WHERE NOT is_suppressed)",
        total_cost="sum(tot_drug_cst) FILTER (WHERE NOT is_suppressed)",
    )
