"""Column rules of the warehouse tables, checked before anything is written.

Parquet does not enforce NOT NULL or column widths, so the loader checks the
rules itself and sends a row that breaks one to the rejects table, naming the
first broken rule. Two rule sets exist:

* ``DEFAULT_RULES``: NOT NULL on every loaded column; our types are wide enough
  for every value.
* ``STRICT_RULES``: narrow column limits for warehouses declared with small
  types (varchar widths, a 32-bit id, a 16-bit quantity, money below 100,000).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    column: str
    max_length: int | None = None
    low: float | int | None = None
    high: float | int | None = None


DEFAULT_RULES: tuple[Rule, ...] = tuple(
    Rule(c)
    for c in (
        "product_id",
        "customer_id",
        "store_id",
        "t_date",
        "supplier_id",
        "quantity",
        "total_sale",
        "product_name",
        "customer_name",
        "store_name",
        "supplier_name",
    )
)

# Narrow column limits: varchar widths, INT id, SMALLINT quantity and
# DECIMAL(7,2) money.
STRICT_RULES: tuple[Rule, ...] = (
    Rule("transaction_id", low=-2147483648, high=2147483647),
    Rule("product_id", max_length=6),
    Rule("customer_id", max_length=4),
    Rule("store_id", max_length=4),
    Rule("t_date"),
    Rule("supplier_id", max_length=5),
    Rule("quantity", low=-32768, high=32767),
    Rule("total_sale", low=-99999.99, high=99999.99),
    Rule("product_name", max_length=30),
    Rule("customer_name", max_length=30),
    Rule("store_name", max_length=20),
    Rule("supplier_name", max_length=30),
)

RULE_SETS = {"default": DEFAULT_RULES, "strict": STRICT_RULES}


def _conditions(rule: Rule) -> list[tuple[Column, str]]:
    c = F.col(rule.column)
    out = [(c.isNull(), "not_null")]
    if rule.max_length is not None:
        # length() counts Unicode code points; a decomposed accent counts two.
        out.append((F.length(c) > rule.max_length, "max_length"))
    if rule.low is not None:
        low, high = F.lit(rule.low), F.lit(rule.high)
        if rule.column == "total_sale":
            low, high = low.cast("decimal(7,2)"), high.cast("decimal(7,2)")
        out.append(((c < low) | (c > high), "range"))
    return out


def broken_rule(rules: tuple[Rule, ...] = DEFAULT_RULES) -> tuple[Column, Column]:
    """(rule_column, rule) of the first broken rule, both NULL for a valid row."""
    column: Column = F.lit(None).cast("string")
    name: Column = F.lit(None).cast("string")
    # Build the CASE chain from the last rule to the first so the first wins.
    for rule in reversed(rules):
        for cond, kind in reversed(_conditions(rule)):
            column = F.when(cond, F.lit(rule.column)).otherwise(column)
            name = F.when(cond, F.lit(kind)).otherwise(name)
    return column, name


def check_column_rules(enriched: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """transaction_id, ingest_ts, rule_column, rule for every enriched row."""
    column, name = broken_rule(rules)
    return enriched.select(
        "transaction_id", "ingest_ts", column.alias("rule_column"), name.alias("rule")
    )


def reject_reasons_summary(enriched_all: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """Rows lost or rejected per reason: 'unmatched_product' or the broken column.

    ``enriched_all`` holds every feed row with its ``_matched`` flag.
    """
    column, _ = broken_rule(rules)
    reason = F.when(~F.col("_matched"), F.lit("unmatched_product")).otherwise(column)
    return (
        enriched_all.select(reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
