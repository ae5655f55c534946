"""Tables that readers query by name, replaced and compacted in one step.

The rows of a named table lie in a folder of their own.  Replacing them writes a new
folder first and then points the name to it, so readers see the old rows or the new
ones, never a mix, and a job that dies leaves the old ones.  Old folders stay, as
queries that began before may still read them; remove them once none does.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger("perigee")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store it lies."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


@dataclass(frozen=True)
class NamedTable:
    """The table ``name`` (with its database) whose versions lie in ``root``."""

    spark: SparkSession
    name: str
    root: str

    def _new_folder(self) -> str:
        return f"{self.root.rstrip('/')}/{uuid.uuid4().hex}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists():
            self.replace(self.spark.createDataFrame([], schema))

    def location(self) -> str:
        """The folder that the name points to now."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"]

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def point_to(self, folder: str, schema: StructType) -> None:
        """Let the name stand for the rows in ``folder``, from now on and in one step."""
        if self.exists():
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{folder}'")
        else:
            self.spark.catalog.createTable(self.name, path=folder, source="parquet", schema=schema)
        self.spark.catalog.refreshTable(self.name)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace all rows; returns them as written, whatever the name stands for later."""
        folder = self._new_folder()
        rows.write.parquet(folder)
        self.point_to(folder, rows.schema)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def _files(self, folder: str, schema: StructType) -> set[str]:
        return set(self.spark.read.schema(schema).parquet(folder).inputFiles())

    def compact(self, schema: StructType | None = None, wait_seconds: float = 600.0) -> int:
        """Merge the table's files into few, as large as Spark makes them; returns how many there were.

        ``schema`` names all columns of the files, where they hold more than the table shows.
        Rows appended meanwhile are kept: their files are merged too, also those of
        writes that began before the switch, which are waited for.
        """
        schema = schema or self.read().schema
        old, new = self.location(), self._new_folder()
        merged: set[str] = set()

        def merge() -> None:
            late = self._files(old, schema) - merged
            if late or not merged:
                rows = self.spark.read.schema(schema).parquet(*(late or [old]))
                rows.hint("rebalance").write.mode("append").parquet(new)
                merged.update(late)

        merge()
        merge()
        self.point_to(new, schema)
        until = time.monotonic() + wait_seconds
        while exists(self.spark, f"{old}/_temporary"):
            if time.monotonic() > until:
                log.warning("A write to %s has not finished; its rows are not in %s", old, self.name)
                break
            time.sleep(1)
        if merged:
            merge()
        self.spark.catalog.refreshTable(self.name)
        return len(merged)
