"""Evaluate many declared tests at once into one report.

Row-level tests (not-null, accepted values, ranges, expressions) of one table
become a single aggregate, i.e. one scan of the table however many rules it
has. Key tests (unique, combinations, relationships) of all tables share one
grouping by rule and key. The pieces are unioned into one DataFrame with one row
per test.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.quality.checks import (
    accepted_values_violation,
    expression_violation,
    not_null_violation,
    range_violation,
)
from pitchlake.quality.rules import ALL_RULES, Rule

ROW_KINDS = ("not_null", "accepted_values", "accepted_range", "expression")
REPORT_COLUMNS = ["test_id", "table_name", "test_type", "column_name", "failures", "status"]


def _failure_count(rule: Rule) -> Column:
    """Failures of a row-level rule as an aggregate expression."""
    if rule.kind == "not_null":
        return F.count_if(not_null_violation(rule.columns[0]))
    if rule.kind == "accepted_values":
        # One failure per distinct value outside the list.
        col = rule.columns[0]
        bad = accepted_values_violation(col, rule.args["values"])
        return F.count_distinct(F.when(bad, F.col(col).cast("string")))
    if rule.kind == "accepted_range":
        return F.count_if(range_violation(rule.columns[0], rule.args.get("lo"), rule.args.get("hi")))
    if rule.kind == "expression":
        return F.count_if(expression_violation(rule.args["predicate"]))
    raise ValueError(rule.kind)


def _row_rules(df: DataFrame, indexed: Sequence[tuple[int, Rule]]) -> DataFrame:
    """All row-level rules of one table in one aggregate, unpivoted to one row each."""
    table = indexed[0][1].table
    counts = df.agg(*[_failure_count(rule).alias(f"f{i}") for i, rule in indexed])
    entries = [F.struct(F.lit(i).alias("test_id"), F.lit(rule.kind).alias("test_type"),
                        F.lit(rule.column_label).alias("column_name"),
                        F.col(f"f{i}").cast("bigint").alias("failures"))
               for i, rule in indexed]
    return counts.select(F.inline(F.array(*entries))).select(
        "test_id", F.lit(table).alias("table_name"), "test_type", "column_name", "failures")


def _key_of(rule: Rule) -> Column:
    """The key a rule counts, as text; NULLs only compare equal in combinations."""
    if rule.kind == "unique_combination":
        return F.to_json(F.struct(*rule.columns), {"ignoreNullFields": "false"})
    return F.col(rule.columns[0]).cast("string")


def _key_rules(tables: Mapping[str, DataFrame], indexed: Sequence[tuple[int, Rule]]) -> DataFrame:
    """All key rules of all tables in one grouping: test_id and failures of each rule that any row concerns.

    Every table is read once and gives one row per rule that looks at it, as the
    table tested or as the parent of a relationship.
    """
    uses = defaultdict(list)
    for i, rule in indexed:
        uses[rule.table].append((i, _key_of(rule), False))
        if rule.kind == "relationships":
            uses[rule.args["parent"]].append((i, F.col(rule.args["field"]).cast("string"), True))
    rows = [tables[table].select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("test_id"), key.alias("key"), F.lit(parent).alias("parent")) for i, key, parent in found])))
        for table, found in uses.items()]
    keys = reduce(DataFrame.unionByName, rows).where("key is not null").groupBy("test_id", "key").agg(
        F.count_if(~F.col("parent")).alias("rows"), F.bool_or("parent").alias("known"))
    orphans = F.col("test_id").isin([i for i, rule in indexed if rule.kind == "relationships"])
    failing = F.when(orphans, F.when(F.col("known"), 0).otherwise(F.col("rows"))).otherwise((F.col("rows") > 1).cast("long"))
    return keys.groupBy("test_id").agg(F.sum(failing).alias("failures"))


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """One row per rule: its failure count and 'pass' (0 failures) or 'fail'.

    ``tables`` maps every table named by a rule (and every relationship
    parent) to its DataFrame.
    """
    indexed = list(enumerate(rules, start=1))
    parts = []
    for table in dict.fromkeys(r.table for _, r in indexed):
        row_rules = [(i, r) for i, r in indexed if r.table == table and r.kind in ROW_KINDS]
        if row_rules:
            parts.append(_row_rules(tables[table], row_rules))
    key_rules = [(i, r) for i, r in indexed if r.kind not in ROW_KINDS]
    if key_rules:
        named = F.broadcast(tables[key_rules[0][1].table].sparkSession.createDataFrame(
            [(i, r.table, r.kind, r.column_label) for i, r in key_rules], "test_id int, table_name string, test_type string, column_name string"))
        counted = _key_rules(tables, key_rules)
        parts.append(named.join(counted, "test_id", "left").withColumn("failures", F.coalesce("failures", F.lit(0).cast("bigint"))))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")).select(
        *REPORT_COLUMNS)
