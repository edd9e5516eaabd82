"""Declarative data tests. Each returns the violating rows; no rows is a pass.

NULL handling follows the usual conventions of such tests: a NULL passes
accepted-values, range and expression tests, never counts as a duplicate,
and a NULL foreign key is not an orphan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(not_null_violation(column))


def not_null_violation(column: str) -> Column:
    """Row-level form of :func:`check_not_null`, for batching into one aggregate."""
    return F.col(column).isNull()


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of columns occurring more than once (NULLs compare equal)."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values``, compared as text, with counts."""
    text = F.col(column).cast("string")
    allowed = [str(v).lower() if isinstance(v, bool) else str(v) for v in values]
    return (df.where(text.isNotNull() & ~text.isin(allowed))
            .groupBy(text.alias("value")).agg(F.count(F.lit(1)).alias("rows")))


def accepted_values_violation(column: str, values: Sequence) -> Column:
    text = F.col(column).cast("string")
    allowed = [str(v).lower() if isinstance(v, bool) else str(v) for v in values]
    return text.isNotNull() & ~text.isin(allowed)


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (an anti join)."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def check_accepted_range(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Rows outside the inclusive bounds; NULL passes."""
    return df.where(range_violation(column, lo, hi))


def range_violation(column: str, lo=None, hi=None) -> Column:
    c = F.col(column)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    return c.isNotNull() & cond


def check_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows where the predicate is false; NULL passes."""
    return df.where(expression_violation(predicate))


def expression_violation(predicate: str) -> Column:
    return F.coalesce(~F.expr(predicate), F.lit(False))


def source_freshness(df: DataFrame, loaded_at: str | Column, warn_after: timedelta, error_after: timedelta,
                     as_of: datetime, source_name: str) -> DataFrame:
    """Grade the age of the newest load: 'pass', 'warn' or 'error'.

    One aggregate over the table. The age is ``as_of`` minus the greatest
    non-NULL load time, in whole seconds; a table without any load time is
    an error.
    """
    loaded = F.col(loaded_at) if isinstance(loaded_at, str) else loaded_at
    as_of_col = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    warn_s, error_s = int(warn_after.total_seconds()), int(error_after.total_seconds())
    newest = df.agg(F.max(loaded).cast("timestamp_ntz").alias("newest_load"))
    age = F.timestamp_diff("SECOND", F.col("newest_load"), as_of_col)
    return newest.select(
        F.lit(source_name).alias("source_name"),
        "newest_load",
        age.alias("age_seconds"),
        F.lit(warn_s).cast("bigint").alias("warn_after_seconds"),
        F.lit(error_s).cast("bigint").alias("error_after_seconds"),
    ).withColumn("status", F.when(F.col("age_seconds").isNull(), "error")
                 .when(F.col("age_seconds") > F.col("error_after_seconds"), "error")
                 .when(F.col("age_seconds") > F.col("warn_after_seconds"), "warn")
                 .otherwise("pass"))
