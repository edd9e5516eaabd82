"""Typed reads of the raw sources (scan, payload scan, literal lookups)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake import schemas


def _typed_columns(df: DataFrame, schema: T.StructType, name: str) -> list[Column]:
    """Match declared columns by name regardless of case and cast them.

    A missing column raises at once; a value that cannot be cast raises when
    the scan runs, because casts are ANSI. Extra columns are dropped.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"source {name!r} lacks declared columns {missing}")
    out = []
    for field in schema.fields:
        actual = by_lower[field.name.lower()]
        col = F.col(f"`{actual}`")
        if isinstance(df.schema[actual].dataType, T.VariantType):
            col = F.to_json(col)
        out.append(col.cast(field.dataType).alias(field.name))
    return out


def source_scan(spark: SparkSession, name: str, location: str, validate: bool = False) -> DataFrame:
    """Read the raw table ``name`` stored as Parquet at ``location``.

    The result has exactly the declared columns, in declared order and types.
    By default the declared schema is handed to the reader, which matches
    column names regardless of case and needs no schema-inference pass. Only
    payloads are looked at first, as their bodies may be stored as VARIANT; such
    bodies are read as JSON text.
    With ``validate`` the stored schema is inferred first: a missing column
    fails at once and every column is cast (ANSI) to its declared type, so a
    value that cannot be cast fails the read. Either way column pruning and
    filters reach the Parquet reader.
    """
    schema = schemas.SOURCES[name]
    if not validate and name != "raw_element_summary":
        return spark.read.schema(schema).parquet(location)
    df = spark.read.parquet(location)
    if not validate and not any(isinstance(f.dataType, T.VariantType) for f in df.schema):
        return spark.read.schema(schema).parquet(location)
    return df.select(*_typed_columns(df, schema, name))


def payload_scan(spark: SparkSession, location: str) -> DataFrame:
    """Read raw player-summary payloads with their ingestion metadata.

    A ``data`` column stored as VARIANT is turned back into JSON text, so the
    rest of the pipeline sees one representation.
    """
    return source_scan(spark, "raw_element_summary", location)


def inline_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A constant lookup table built from literal rows."""
    return spark.createDataFrame(rows, schema)


def _table(name: str) -> property:
    def get(self: "Sources") -> DataFrame:
        df = self._frames.get(name)
        if df is None:
            if self._loader is None:
                raise ValueError(f"source {name!r} was not given")
            df = self._frames[name] = self._loader(name)
        return df
    return property(get, doc=f"The typed {name} table.")


class Sources:
    """The five raw tables of one season, typed.

    Tables are given as DataFrames or read on first use by ``loader``, so a
    query only reads (and infers the schema of) the tables it uses.
    """

    NAMES = tuple(schemas.SOURCES)

    def __init__(self, fixtures: DataFrame | None = None, gameweeks: DataFrame | None = None,
                 players: DataFrame | None = None, teams: DataFrame | None = None,
                 raw_element_summary: DataFrame | None = None,
                 loader: Callable[[str], DataFrame] | None = None):
        given = dict(fixtures=fixtures, gameweeks=gameweeks, players=players, teams=teams,
                     raw_element_summary=raw_element_summary)
        self._frames = {k: v for k, v in given.items() if v is not None}
        self._loader = loader

    fixtures = _table("fixtures")
    gameweeks = _table("gameweeks")
    players = _table("players")
    teams = _table("teams")
    raw_element_summary = _table("raw_element_summary")

    def with_payloads(self, raw_element_summary: DataFrame) -> "Sources":
        """The same sources with another payload table."""
        other = Sources(loader=self._loader)
        other._frames = {**self._frames, "raw_element_summary": raw_element_summary}
        return other

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in self.NAMES]


def source_location(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    """The five sources stored as ``<source_dir>/<name>.parquet``, each read on first use."""
    return Sources(loader=lambda name: source_scan(spark, name, source_location(source_dir, name)))
