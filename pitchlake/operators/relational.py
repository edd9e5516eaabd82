"""Projection, flattening, join, aggregation and set operators.

They are generic over column names so that any entity x period table can use
them; the models bind them to the football schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions import parse_history_numbers


def project_rename(df: DataFrame, mapping: Sequence[tuple[str, str]] | Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns: ``[(source, target), ...]``."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def extend_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Keep every column of ``df`` and append derived ones."""
    return df.withColumns(dict(exprs))


def filter_finished(df: DataFrame, flag: str) -> DataFrame:
    """Keep rows whose flag is true; false and NULL are both dropped."""
    return df.where(F.col(flag))


def flatten_json_array(df: DataFrame, column: str, keep: Sequence[str], alias: str = "element",
                       failfast: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per element of the body's history array, carrying ``keep``.

    With ``columns``, only the fields that these need are read from the elements.

    NULL bodies, bodies without the array and empty arrays give no rows
    (``explode``, not ``explode_outer``). The work is row-local, so it
    parallelises with the scan and needs no shuffle.
    """
    return df.select(*keep, F.explode(parse_history_numbers(column, failfast, columns)).alias(alias))


def join_inner_lookup(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Inner join to a dimension, adding ``columns``; facts without a match drop out."""
    return fact.join(dim.select(key, *columns), key, "inner")


def join_inner_composite(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on several keys; NULL keys never match."""
    return left.join(right, list(keys), "inner")


def join_filter(fact: DataFrame, calendar: DataFrame, key: str, flag: str) -> DataFrame:
    """Keep facts whose key has a calendar row with ``flag`` true (a semi join)."""
    return fact.join(calendar.where(F.col(flag)).select(key), key, "left_semi")


def join_left_lookup(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Left join adding dimension ``columns``; NULL on a miss."""
    return fact.join(dim.select(key, *columns), key, "left")


def join_role_lookup(fact: DataFrame, dim: DataFrame, dim_key: str,
                     roles: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Join one dimension once per role, e.g. home and away team.

    ``roles`` maps a fact column to ``{dim column: output name}``. Each role
    is a left join on ``fact[role] = dim[dim_key]`` with the dimension's
    columns renamed first, so the joins never clash.
    """
    out = fact
    for i, (fact_col, wanted) in enumerate(roles.items()):
        key_alias = f"_role{i}_key"
        side = dim.select(F.col(dim_key).alias(key_alias),
                          *[F.col(src).alias(dst) for src, dst in wanted.items()])
        out = out.join(side, out[fact_col] == side[key_alias], "left").drop(key_alias)
    return out


def join_left_composite(spine: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on several keys; the spine's rows are all kept."""
    return spine.join(right, list(keys), "left")


def join_role_features(fact: DataFrame, features: DataFrame, entity_key: str, period_key: str,
                       roles: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Attach the same period's features of several related entities.

    ``roles`` maps a fact entity column (own team, opponent) to
    ``{feature column: output name}``. The match is exact on
    ``(entity, period)``, not as-of: a missing period gives NULL.
    """
    out = fact
    for i, (fact_col, wanted) in enumerate(roles.items()):
        ek, pk = f"_feat{i}_entity", f"_feat{i}_period"
        side = features.select(F.col(entity_key).alias(ek), F.col(period_key).alias(pk),
                               *[F.col(src).alias(dst) for src, dst in wanted.items()])
        cond = (out[fact_col] == side[ek]) & (out[period_key] == side[pk])
        out = out.join(side, cond, "left").drop(ek, pk)
    return out


def group_sum(df: DataFrame, keys: Sequence[str], measures: Iterable[str]) -> DataFrame:
    """Sum measures per key; NULLs are skipped and an all-NULL sum is NULL.

    Spark runs this as a partial aggregate before the shuffle and a final one
    after it, so a hot key never ships its raw rows to one task.
    """
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def mirror_sides(df: DataFrame, key_cols: Sequence[str], home: Mapping[str, str], away: Mapping[str, str],
                 flag: str = "was_home") -> DataFrame:
    """Two rows per input row, one from each side, in a single scan.

    ``home`` and ``away`` map output names to input columns; ``flag`` is true
    on the home view. This equals a UNION ALL of the two projections but
    reads the input once (``inline`` of a two-element array).
    """
    names = list(home)
    side_home = F.struct(*[F.col(home[n]).alias(n) for n in names], F.lit(True).alias(flag))
    side_away = F.struct(*[F.col(away[n]).alias(n) for n in names], F.lit(False).alias(flag))
    return df.select(*key_cols, F.inline(F.array(side_home, side_away)))
