"""Tables that take every batch as it comes and are put in order when read.

A batch adds its own rows and rewrites nothing, so it costs in proportion to its
own size. Readers keep the newest row of each key. Repeated rows therefore change
nothing: a batch that is written again after a stop is harmless, and so is a
merged part beside the parts that it was made of.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from pitchlake.operators import latest_per_key


class AppendedTable:
    """One run's view of the table at ``location``.

    ``keys`` name a row, ``order`` says which of several rows is the newest (see
    :func:`pitchlake.operators.latest_per_key`).
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType, keys: Sequence[str], order: Sequence[tuple[str, bool]]):
        self.spark, self.location, self.schema = spark, location.rstrip("/"), schema
        self.keys, self.order = list(keys), list(order)
        self._parts: list[str] = []

    def append(self, rows: DataFrame) -> DataFrame:
        """Add the newest of ``rows`` for each key as a new part, and return what was written."""
        return self._write(latest_per_key(rows.select(*self.schema.names), self.keys, self.order))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """The newest row of each key; with ``only``, of the keys whose first column it has."""
        try:
            rows = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.location)
        except AnalysisException:
            rows = self.spark.createDataFrame([], self.schema)
        if only is not None:
            rows = rows.join(only.select(self.keys[0]).distinct(), self.keys[0], "left_semi")
        return latest_per_key(rows.select(*self.schema.names), self.keys, self.order)

    def compact(self) -> None:
        """Merge the parts that this run appended into one, and remove those.

        Parts of earlier runs stay as they are, so results already handed out can
        still be read, and a run leaves one part without superseded rows behind.
        """
        parts = self._parts
        if len(parts) < 2:
            return
        self._parts = []
        rows = self.spark.read.schema(self.schema).parquet(*parts)
        self._write(latest_per_key(rows, self.keys, self.order))
        for part in parts:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(part)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def _write(self, rows: DataFrame) -> DataFrame:
        part = f"{self.location}/part-{uuid.uuid4().hex}"
        rows.write.parquet(part)
        self._parts.append(part)
        return self.spark.read.schema(self.schema).parquet(part)
