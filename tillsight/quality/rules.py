"""Row-level evaluation of data quality rules.

A rule set maps each rule's name to a SQL condition that is true for rows that violate it. A
condition that evaluates to null counts as a pass. All rules are evaluated in a single scan.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, count, expr, lit, when

from tillsight.errors import DataQualityError
from tillsight.operators.keys import count_duplicate_keys

Rules = Mapping[str, str]


def any_null(columns: Iterable[str]) -> str:
    """Return a SQL condition that is true when any of ``columns`` is null."""
    return " OR ".join(f"{name} IS NULL" for name in columns)


def first_violated_rule(rules: Rules) -> Column:
    """Return the name of the first rule the row violates, or null for a valid row."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    return expr(f"CASE {cases} END")


def all_violated_rules(rules: Rules) -> Column:
    """Return the names of all rules the row violates, in the order of ``rules``."""
    names = [when(expr(condition), name) for name, condition in rules.items()]
    return array_compact(array(*names))


def count_violations(df: DataFrame, rules: Rules, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``violations`` and ``checked_rows`` counts per group and ``rule_name``."""
    counts = [
        expr(f"count_if({condition}) AS `{name}`") for name, condition in rules.items()
    ]
    return (
        df.groupBy(*by)
        .agg(count("*").alias("checked_rows"), *counts)
        .unpivot([*by, "checked_rows"], list(rules), "rule_name", "violations")
        .select(*by, "rule_name", "violations", "checked_rows")
    )


def count_duplicates(
    df: DataFrame, rule_name: str, key_cols: Sequence[str]
) -> DataFrame:
    """Check that ``key_cols`` are unique, returning one row in the ``count_violations`` format."""
    return count_duplicate_keys(df, *key_cols).select(
        lit(rule_name).alias("rule_name"), "*"
    )


def require_no_violations(report: DataFrame, check_name: str) -> None:
    """Raise ``DataQualityError`` if a report with one row per rule shows any violation."""
    failed_rules = report.filter("violations > 0").collect()
    if failed_rules:
        details = ", ".join(
            sorted(f"{row.rule_name} ({row.violations})" for row in failed_rules)
        )
        raise DataQualityError(f"{check_name} failed: {details}")
