"""Tables that grow delivery by delivery and survive restarts.

A ``Ledger`` is a folder of tables. Each delivery appends its rows to some of
them under its own id and is then committed by adding that id to the table
``deliveries``. Readers see committed deliveries only, so a run that stops
half-way leaves nothing behind that counts, and a later application continues
from what earlier ones committed. Nothing is rewritten or deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.files import VERSION_COL, is_missing_path, new_version, publish_table

COMMITS = "deliveries"


class Ledger:
    """Growing tables under one folder."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, str]):
        self.spark, self.path, self.schemas = spark, path.rstrip("/"), schemas

    def _rows(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(f"{schema}, {VERSION_COL} string").parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return self.spark.createDataFrame([], f"{schema}, {VERSION_COL} string")

    def committed(self) -> list[str]:
        """Ids of the committed deliveries, oldest first."""
        return sorted(row[0] for row in self._rows(COMMITS, "delivery string").select("delivery").distinct().collect())

    def read(self, name: str) -> DataFrame:
        """All committed rows of a table; empty before the first delivery."""
        rows = self._rows(name, self.schemas[name])
        return rows.where(F.col(VERSION_COL).isin(self.committed())).drop(VERSION_COL)

    def read_delivery(self, name: str, delivery: str) -> DataFrame:
        """The rows that one delivery brought, committed or not."""
        return self._rows(name, self.schemas[name]).where(F.col(VERSION_COL) == delivery).drop(VERSION_COL)

    def begin(self) -> str:
        """Id of a new delivery."""
        return new_version()

    def append(self, name: str, rows: DataFrame, delivery: str) -> DataFrame:
        """Add a delivery's rows to a table and return them read back."""
        publish_table(rows, f"{self.path}/{name}", delivery)
        return self.read_delivery(name, delivery)

    def commit(self, delivery: str) -> None:
        """Make a delivery visible to readers."""
        publish_table(self.spark.createDataFrame([(delivery,)], "delivery string"), f"{self.path}/{COMMITS}", delivery)
