"""Validation of raw trips against their file's month.

A trip survives when it has a passenger count and a pickup time, a positive
distance, fare and total, a duration of 1 to 600 minutes (both ends included,
measured exactly) and a pickup inside the month of the file that delivered it.
NaN counts as missing in every rule.  Survivors get their surcharge nulls set to
0 and any other NaN stored as null.  Nothing is deduplicated.

All rules are plain column predicates, so cleaning is one narrow stage fused
with the scan: no shuffle, whatever the data size.  The null checks and the
positive-value comparisons reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions.months import check_month, month_key, month_start
from fareway.functions.timecols import MICROS_PER_MINUTE, duration_micros
from fareway.schema import DROPOFF, FEE_COLUMNS, PICKUP
from fareway.sources.trips import with_source_month

# Rule names, in the order the rules apply.
RULE_NAMES = ["null_required", "distance", "fare", "total", "duration", "month"]


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds of the cleaning rules; the defaults are the standard ones."""

    min_minutes: int = 1
    max_minutes: int = 600


DEFAULT_RULES = CleaningRules()


def _present(c: str) -> Column:
    """Not null and not NaN."""
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col)


def _positive(c: str) -> Column:
    """Above zero and not NaN (null fails as an unknown comparison)."""
    col = F.col(c)
    return (col > 0) & ~F.isnan(col)


def rule_conditions(
    df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    expected_month: str | None = None,
    null_safe: bool = True,
) -> list[tuple[str, Column]]:
    """The cleaning rules as ``(name, condition)`` pairs, in order.

    Each condition is true for a row that passes.  With ``null_safe`` an
    unknown result is false (needed to name a failed rule); without it the
    conditions are plain conjunctions of comparisons, which a filter pushes to
    the Parquet reader, and a filter drops unknown rows anyway.  With an
    ``expected_month`` the month rule is a pickup range (which Parquet can use
    to skip data); otherwise it compares the pickup month with each row's
    ``source_month``.
    """
    if expected_month is not None:
        check_month(expected_month)
        year, mon = int(expected_month[:4]), int(expected_month[5:7])
        nxt = f"{year + 1:04d}-01" if mon == 12 else f"{year:04d}-{mon + 1:02d}"
        in_month = (F.col(PICKUP) >= month_start(expected_month)) & (
            F.col(PICKUP) < month_start(nxt)
        )
    else:
        in_month = month_key(PICKUP) == F.col("source_month")
    micros = duration_micros(PICKUP, DROPOFF)
    conditions = [
        ("null_required", _present("passenger_count") & F.col(PICKUP).isNotNull()),
        ("distance", _positive("trip_distance")),
        ("fare", _positive("fare_amount")),
        ("total", _positive("total_amount")),
        (
            "duration",
            F.col(DROPOFF).isNotNull()
            & micros.between(
                rules.min_minutes * MICROS_PER_MINUTE, rules.max_minutes * MICROS_PER_MINUTE
            ),
        ),
        ("month", in_month),
    ]
    if not null_safe:
        return conditions
    return [(name, F.coalesce(cond, F.lit(False))) for name, cond in conditions]


def _passes_all(conditions: list[tuple[str, Column]]) -> Column:
    out = None
    for _, cond in conditions:
        out = cond if out is None else (out & cond)
    return out


def _tidy_survivors(df: DataFrame) -> DataFrame:
    """NaN becomes null; null or NaN surcharges become 0."""
    cols = []
    for field in df.schema.fields:
        name = f"`{field.name}`"
        if field.name in FEE_COLUMNS:
            cols.append(f"coalesce(nanvl({name}, NULL), 0D) AS {name}")
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(f"nanvl({name}, NULL) AS {name}")
        else:
            cols.append(name)
    return df.selectExpr(*cols)


def clean_trips(
    raw: DataFrame, expected_month: str | None = None, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Rows of ``raw`` that pass every rule, tidied, with ``source_month``.

    ``raw`` has lower-cased columns (see ``sources``).  Its month comes from
    ``expected_month`` when given, else from each row's ``source_file``.
    Cleaning its own output again changes nothing.
    """
    if "source_month" not in raw.columns or expected_month is not None:
        raw = with_source_month(raw, expected_month)
    conditions = rule_conditions(raw, rules, expected_month, null_safe=False)
    return _tidy_survivors(raw.where(_passes_all(conditions)))


def first_failed_rule(conditions: list[tuple[str, Column]]) -> Column:
    """Name of the first rule a row fails, or null if it passes them all."""
    expr = F.lit(None).cast("string")
    for name, cond in reversed(conditions):
        expr = F.when(~cond, F.lit(name)).otherwise(expr)
    return expr


def tag_rejects(
    raw: DataFrame, expected_month: str | None = None, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Every row that cleaning drops, values unchanged, with ``reject_rule``.

    Rows kept by ``clean_trips`` never appear; together the two partition the input.
    """
    if "source_month" not in raw.columns or expected_month is not None:
        raw = with_source_month(raw, expected_month)
    conditions = rule_conditions(raw, rules, expected_month)
    tagged = raw.withColumn("reject_rule", first_failed_rule(conditions))
    return tagged.where(F.col("reject_rule").isNotNull())


def cleaning_funnel(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows left after each rule in turn, per source month, in one pass.

    Each month's counts come from one partial and final aggregate, so a month
    holding a large share of all rows still shuffles one small row per task.
    """
    if "source_month" not in raw.columns:
        raw = with_source_month(raw)
    conditions = rule_conditions(raw, rules)
    aggs = [F.count(F.lit(1)).alias("rows_raw")]
    running = None
    for i, (_, cond) in enumerate(conditions, start=1):
        running = cond if running is None else (running & cond)
        aggs.append(F.count_if(running).alias(f"after_f{i}"))
    return raw.groupBy("source_month").agg(*aggs).orderBy("source_month")
