"""Window operators: newest row per key and trailing statistics.

Trailing frames are written ascending, ``rowsBetween(-n, -1)``: the current
row is excluded (no leakage) and each frame is O(n), whereas a descending
frame that runs to UNBOUNDED FOLLOWING is quadratic in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.functions import indicator


Order = Sequence[str | Column] | str | Column


def _spec(entity: Sequence[str] | str, order: Order):
    entity = [entity] if isinstance(entity, str) else list(entity)
    order = [order] if isinstance(order, (str, Column)) else list(order)
    return Window.partitionBy(*entity).orderBy(*order)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]]) -> DataFrame:
    """Keep the newest row per key.

    ``order`` lists columns compared in turn, larger wins; the flag says
    whether a NULL counts as newest (True) or oldest (False). Remaining ties
    are broken on every other column, so the result is deterministic and
    exact repeats collapse.

    This is an aggregate, ``max(struct(order..., row))``, not a window: Spark
    reduces each key inside every map task before the shuffle, so a key
    holding a third of all rows still reaches its reducer as one row per
    task.
    """
    rank = []
    for i, (name, null_newest) in enumerate(order):
        c = F.col(name)
        rank.append((c.isNull() if null_newest else c.isNotNull()).alias(f"o{i}n"))
        rank.append(c.alias(f"o{i}"))
    rest = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*rank, F.struct(*rest).alias("row"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.row.*").select(*df.columns)


def trailing_avg(value: Column | str, entity: Sequence[str] | str, order: Order, n: int) -> Column:
    """Mean over the previous ``n`` rows; NULL on the first row, NULL values skipped."""
    v = F.col(value) if isinstance(value, str) else value
    return F.avg(v).over(_spec(entity, order).rowsBetween(-n, -1))


def trailing_rate(condition: Column, entity: Sequence[str] | str, order: Order, n: int) -> Column:
    """Share (0-1) of the previous ``n`` rows meeting ``condition``; NULL counts as 0."""
    return F.avg(indicator(condition)).over(_spec(entity, order).rowsBetween(-n, -1))


def prior_count(condition: Column, entity: Sequence[str] | str, order: Order) -> Column:
    """Number of all earlier rows meeting ``condition``; 0 on the first row."""
    frame = _spec(entity, order).rowsBetween(Window.unboundedPreceding, -1)
    return F.count(F.when(condition, F.lit(1))).over(frame)


def previous_value(value: str, entity: Sequence[str] | str, order: Order) -> Column:
    """The value of the immediately preceding row of the same entity."""
    return F.lag(F.col(value), 1).over(_spec(entity, order))


def value_periods(df: DataFrame, keys: Sequence[str], at: str, values: Sequence[str]) -> DataFrame:
    """Turn observations into versions with the period in which each was current.

    ``df`` holds one row per key and time ``at``. Successive rows with equal
    ``values`` (NULL equals NULL) form one version: ``valid_from`` is its first
    time, ``valid_to`` the time of the next version, NULL for the newest. Values
    that return after a change start a new version.

    Unchanged rows are first dropped within each day, so a key that is observed
    very often reaches the final ordering as its changes plus one row a day.
    """
    now = F.struct(*values)

    def changes(rows: DataFrame, *parts: Column | str) -> DataFrame:
        before = F.lag(now).over(Window.partitionBy(*parts).orderBy(at))
        return rows.withColumn("_changed", ~now.eqNullSafe(before)).where("_changed").drop("_changed")

    versions = changes(changes(df.select(*keys, *values, at), *keys, F.to_date(at)), *keys)
    return versions.select(*keys, *values, F.col(at).alias("valid_from"),
                           F.lead(at).over(Window.partitionBy(*keys).orderBy(at)).alias("valid_to"))
