"""The stored raw table: append-only Parquet in the 13-column raw schema.

A table lives in one folder.  It may be layered over earlier snapshots (for
example a raw table loaded by another system): reading unions the snapshots
with the folder, appending writes only to the folder, so an existing snapshot
is neither copied nor modified.

Appends never update or remove rows, and nothing is written when there is
nothing to add (a zero-row Spark append would still add a file).  The rows
to append are checkpointed before they are counted and written: that fixes
them, so the write cannot see its own output through the anti-join that chose
them, and a lost executor re-reads the checkpoint instead of recomputing the
join.  Use one writer per table; Parquet folders are not transactional.

A load that may be repeated after a stop, such as a streaming micro-batch, names
itself: its files carry the name, so a repetition leaves its own rows out of what it
takes as stored, chooses the same rows again and adds only those still missing.

A table can also go by a name in Spark's catalog (``named``), which is what lets its files
be merged while others read and append.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from perigee.operators.loads import new_rows
from perigee.schemas import RAW_NAMES, raw_schema
from perigee.sources.named_tables import NamedTable

# The load that wrote a row; NULL for loads without a name and for snapshots.
LOAD = "load_id"


@dataclass
class RawTable:
    spark: SparkSession
    location: str
    snapshots: Sequence[str] = field(default_factory=tuple)
    named: NamedTable | None = None

    _created: bool = field(default=False, init=False, repr=False)

    def create_if_absent(self) -> None:
        """Create an empty table with the raw schema unless one exists."""
        if self._created:
            return
        empty = self.spark.createDataFrame([], raw_schema())
        empty.coalesce(1).write.mode("ignore").parquet(self.location)
        self._created = True

    def read(self) -> DataFrame:
        """All stored rows: the snapshots and everything appended here (creating the table if absent)."""
        self.create_if_absent()
        return self.spark.read.schema(raw_schema()).parquet(*self.snapshots, self.location)

    def with_loads(self) -> DataFrame:
        """All stored rows with the load that wrote them."""
        self.create_if_absent()
        return self.spark.read.schema(raw_schema().add(LOAD, "long")).parquet(*self.snapshots, self.location)

    def appended(self) -> DataFrame:
        """The rows appended here, with their load; those of snapshots are left out."""
        self.create_if_absent()
        return self.spark.read.schema(raw_schema().add(LOAD, "long")).parquet(self.location)

    def replace(self, rows: DataFrame) -> None:
        """Replace the rows appended to a named table, in one step."""
        self.named.replace(rows)
        self.location = self.named.location()

    def files(self) -> list[str]:
        """The files that hold the stored rows.  They are listed, not read."""
        return self.read().inputFiles()

    def append(self, rows: DataFrame, load: int | None = None) -> tuple[DataFrame, int]:
        """Append ``rows`` (raw columns, extra columns ignored); returns the fixed rows and their count.

        The returned frame keeps every input column, so callers can report
        per-load counts from exactly the rows that were written.
        """
        self.create_if_absent()
        if self.named:
            # The name may point elsewhere since the table was compacted.
            self.location = self.named.location()
        counted = Observation()
        fixed = rows.observe(counted, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
        n = counted.get.get("rows", 0)
        if n:
            missing = fixed.select(*RAW_NAMES)
            if load is not None:
                # Snapshots hold no row of this table's loads.
                missing = new_rows(missing, self.appended().where(F.col(LOAD) == load)).withColumn(LOAD, F.lit(load).cast("long"))
            # Spark sizes the files, so small loads do not leave many tiny ones.
            missing.hint("rebalance").write.mode("append").parquet(self.location)
            if self.named:
                self.spark.catalog.refreshTable(self.named.name)
        return fixed, n

    def compact(self) -> int:
        """Merge the files of a named table into few; returns how many there were.  Its snapshots stay as they are."""
        files = self.named.compact(raw_schema().add(LOAD, "long"))
        self.location = self.named.location()
        return files
