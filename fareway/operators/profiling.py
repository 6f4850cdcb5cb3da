"""Profiling of raw trip files: counts, late rows, shapes and layout drift.

Each profile is one aggregate over the raw rows (conditional counts per column
or per rule), followed by work on a handful of result rows.  No profile brings
rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions.months import month_key
from fareway.operators.cleaning import DEFAULT_RULES, CleaningRules, rule_conditions
from fareway.schema import PICKUP
from fareway.sources.trips import with_source_month

_FLOATING = (T.DoubleType, T.FloatType)


def row_count_audit(raw: DataFrame, fact: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows read, kept by cleaning and found in the fact table, per source month.

    A kept row lies in the month of its file, so ``rows_loaded`` counts the rows
    that ``fact`` holds of that month; a load that lost or doubled rows shows.
    """
    if "source_month" not in raw.columns:
        raw = with_source_month(raw)
    kept = None
    for _, cond in rule_conditions(raw, rules):
        kept = cond if kept is None else (kept & cond)
    read = raw.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(kept).alias("rows_out")
    )
    loaded = fact.groupBy(F.col("pickup_month").alias("source_month")).agg(F.count(F.lit(1)).alias("n"))
    return (
        read.join(loaded, "source_month", "left")
        .select("source_month", "rows_in", "rows_out", F.coalesce("n", F.lit(0).cast("bigint")).alias("rows_loaded"))
        .orderBy("source_month")
    )


def late_trip_counts(raw: DataFrame) -> DataFrame:
    """Trips whose pickup month differs from their file's month, per pair of months."""
    if "source_month" not in raw.columns:
        raw = with_source_month(raw)
    with_month = raw.where(F.col(PICKUP).isNotNull()).select(
        "source_month", month_key(PICKUP).alias("pickup_month")
    )
    return (
        with_month.where(F.col("source_month") != F.col("pickup_month"))
        .groupBy("source_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("source_month", "pickup_month")
    )


def shape_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and columns of every trip file across several tables.

    One row per ``source_file``; ``n_cols`` counts the columns of its table
    other than ``source_file``.
    """
    parts = []
    for df in tables.values():
        n_cols = len([c for c in df.columns if c != "source_file"])
        parts.append(
            df.groupBy(F.col("source_file").alias("dataset")).agg(
                F.count(F.lit(1)).alias("n_rows"), F.lit(n_cols).cast("int").alias("n_cols")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("dataset")


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """A first look: ``n`` rows as stored."""
    return df.limit(n)


def _floating_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, _FLOATING)}


def missing_profile(
    df: DataFrame, side: Column | None = None, exclude: tuple[str, ...] = ("source_file",)
) -> DataFrame:
    """Rows ``(side, column, rows, nulls, nans)`` from one aggregate over ``df``.

    ``side`` splits the rows into groups profiled separately (null ``side``
    rows are ignored); without it all rows form one group with side null.
    Null and NaN are counted apart; NaN is 0 for columns that are not floating.
    """
    cols = [c for c in df.columns if c not in exclude]
    floating = _floating_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(cols):
        c = F.col(f"`{name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        nan = F.count_if(F.isnan(c)) if name in floating else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"_x{i}"))
    if side is None:
        grouped = df.agg(*aggs).withColumn("side", F.lit(None).cast("string"))
    else:
        grouped = df.where(side.isNotNull()).groupBy(side.alias("side")).agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column"),
                F.col(f"_n{i}").alias("nulls"),
                F.col(f"_x{i}").alias("nans"),
            )
            for i, name in enumerate(cols)
        ]
    )
    return grouped.select("side", F.col("_rows").alias("rows"), F.inline(cells))


def schema_drift(left: DataFrame, right: DataFrame) -> DataFrame:
    """Columns of two layouts compared by exact (case-sensitive) name.

    One row per name in either side, ``source_file`` aside: status 'both',
    'left_only' or 'right_only', and each side's count of rows where the value
    is null or NaN (null where the side lacks the column).
    """
    lp = missing_profile(left).select(
        "column", (F.col("nulls") + F.col("nans")).alias("left_missing")
    )
    rp = missing_profile(right).select(
        "column", (F.col("nulls") + F.col("nans")).alias("right_missing")
    )
    joined = lp.join(rp, "column", "full_outer")
    status = (
        F.when(F.col("left_missing").isNotNull() & F.col("right_missing").isNotNull(), "both")
        .when(F.col("left_missing").isNotNull(), "left_only")
        .otherwise("right_only")
    )
    return joined.select(
        "column", status.alias("status"), "left_missing", "right_missing"
    ).orderBy("column")


def file_year(df: DataFrame) -> Column:
    """Year of the file each row came from (``df`` carries ``source_month``)."""
    return F.substring("source_month", 1, 4).cast("int")


def missing_forms_by_year(df: DataFrame, left_year: int, right_year: int) -> DataFrame:
    """Null and NaN counts of every column, files of one year against another.

    One pass over ``df``; the year is that of each row's ``source_file``.
    """
    tagged = with_source_month(df)
    year = file_year(tagged)
    side = F.when(year == left_year, F.lit("left")).when(year == right_year, F.lit("right"))
    prof = missing_profile(tagged, side=side, exclude=("source_file", "source_month"))
    left = prof.where(F.col("side") == "left").select(
        "column",
        F.col("rows").alias("left_rows"),
        F.col("nulls").alias("left_null"),
        F.col("nans").alias("left_nan"),
    )
    right = prof.where(F.col("side") == "right").select(
        "column",
        F.col("rows").alias("right_rows"),
        F.col("nulls").alias("right_null"),
        F.col("nans").alias("right_nan"),
    )
    cols = [c for c in df.columns if c not in ("source_file", "source_month")]
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    zero = F.lit(0).cast("bigint")
    out = names.join(left, "column", "left").join(right, "column", "left")
    return out.select(
        "column",
        F.coalesce("left_rows", zero).alias("left_rows"),
        F.coalesce("right_rows", zero).alias("right_rows"),
        F.coalesce("left_null", zero).alias("left_null"),
        F.coalesce("right_null", zero).alias("right_null"),
        F.coalesce("left_nan", zero).alias("left_nan"),
        F.coalesce("right_nan", zero).alias("right_nan"),
    ).orderBy("column")


def _form(nulls: Column, nans: Column) -> Column:
    return (
        F.when(nulls.isNull(), F.lit(None))
        .when((nulls > 0) & (nans > 0), "null+NaN")
        .when(nulls > 0, "null")
        .when(nans > 0, "NaN")
        .otherwise("none")
    )


def compare_layouts(
    comparison: str,
    left: DataFrame,
    right: DataFrame,
    exclude: tuple[str, ...] = ("source_file", "source_month"),
) -> DataFrame:
    """Column-by-column comparison of two groups of trip files.

    Rows: comparison label, column, status (both / left_only / right_only),
    each side's rows, nulls, NaNs and missing-value form.
    """
    lp = missing_profile(left, exclude=exclude).select(
        "column",
        F.col("rows").alias("left_rows"),
        F.col("nulls").alias("left_null"),
        F.col("nans").alias("left_nan"),
    )
    rp = missing_profile(right, exclude=exclude).select(
        "column",
        F.col("rows").alias("right_rows"),
        F.col("nulls").alias("right_null"),
        F.col("nans").alias("right_nan"),
    )
    joined = lp.join(rp, "column", "full_outer")
    status = (
        F.when(F.col("left_rows").isNotNull() & F.col("right_rows").isNotNull(), "both")
        .when(F.col("left_rows").isNotNull(), "left_only")
        .otherwise("right_only")
    )
    return joined.select(
        F.lit(comparison).alias("comparison"),
        "column",
        status.alias("status"),
        "left_rows",
        "right_rows",
        "left_null",
        "right_null",
        "left_nan",
        "right_nan",
        _form(F.col("left_null"), F.col("left_nan")).alias("left_form"),
        _form(F.col("right_null"), F.col("right_nan")).alias("right_form"),
    )
