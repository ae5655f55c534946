"""Data-quality checks of the fact table and the gate that enforces them.

The four checks share one scan and one shuffle: rows are grouped by key with
conditional counts (partial aggregation collapses a hot key on the map side),
then a global aggregate sums the per-key counts.  Only the four totals reach
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    number: int
    column: str
    passed_message: str
    failed_template: str


# The four checks in reporting order: number, count column, message when it
# passes, message when it fails (n is the violation count).
CHECKS: tuple[Check, ...] = (
    Check(1, "null_keys", "No null neo_ids", "{n} rows with null neo_id"),
    Check(2, "duplicate_keys", "No duplicate neo_ids", "{n} duplicate neo_ids found"),
    Check(3, "negative_distances", "No negative miss distances", "{n} rows with negative miss_distance_km"),
    Check(4, "nonpositive_diameters", "All diameters positive", "{n} rows with zero/negative diameter"),
)

FAILURE_PREFIX = "Data validation failed: "


class DataValidationError(ValueError):
    """Raised when at least one check fails; carries the failed messages in check order."""

    def __init__(self, failures: list[str]):
        super().__init__(FAILURE_PREFIX + repr(list(failures)))
        self.failures = list(failures)


def violation_counts(facts: DataFrame, *by: str) -> DataFrame:
    """One row with the violation count of each check, or one for each value of the columns ``by``.

    Duplicate keys count key values on more than one row (NULL is one value,
    three copies count once).  NULL measures count in neither distance nor
    diameter check.  The row and hazardous counts the transform job logs
    ride along in the same aggregate, so one scan serves both.
    """
    per_key = facts.groupBy(*by, "neo_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_potentially_hazardous")).alias("hazardous"),
        F.count_if(F.col("miss_distance_km") < 0).alias("negative"),
        F.count_if(F.col("avg_diameter_km") <= 0).alias("nonpositive"),
    )
    return per_key.groupBy(*by).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_objects"),
        F.coalesce(F.sum("hazardous"), F.lit(0)).cast("bigint").alias("hazardous_objects"),
        F.coalesce(F.sum(F.when(F.col("neo_id").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col("rows") > 1).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum("negative"), F.lit(0)).cast("bigint").alias("negative_distances"),
        F.coalesce(F.sum("nonpositive"), F.lit(0)).cast("bigint").alias("nonpositive_diameters"),
    )


def quality_report(facts: DataFrame) -> DataFrame:
    """Four rows: check_no, violations, passed, message."""
    counts = violation_counts(facts)
    pairs = ", ".join(f"{c.number}, {c.column}" for c in CHECKS)
    long = counts.selectExpr(f"stack({len(CHECKS)}, {pairs}) as (check_no, violations)")
    message = None
    for c in CHECKS:
        failed = F.format_string(c.failed_template.replace("{n}", "%d"), F.col("violations"))
        text = F.when(F.col("violations") == 0, F.lit(c.passed_message)).otherwise(failed)
        cond = F.col("check_no") == c.number
        message = F.when(cond, text) if message is None else message.when(cond, text)
    return long.select(
        F.col("check_no").cast("int").alias("check_no"),
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
        message.alias("message"),
    )


def failed_messages(report_rows) -> list[str]:
    """Messages of failed checks, in check order, from collected report rows."""
    rows = sorted(report_rows, key=lambda r: r["check_no"])
    return [r["message"] for r in rows if not r["passed"]]


def enforce(report_rows) -> None:
    """Raise DataValidationError if any collected check failed."""
    failures = failed_messages(report_rows)
    if failures:
        raise DataValidationError(failures)


def report_rows(counts) -> list[dict]:
    """The four report rows from one collected :func:`violation_counts` row."""
    rows = []
    for c in CHECKS:
        n = int(counts[c.column])
        message = c.passed_message if n == 0 else c.failed_template.format(n=n)
        rows.append({"check_no": c.number, "violations": n, "passed": n == 0, "message": message})
    return rows


REPORT_DDL = "check_no int, violations bigint, passed boolean, message string"


# Reference SQL (DuckDB dialect) over a view named ``neo_raw``: the four-row
# report of the checks, over the fact rows (only the rounded midpoint is
# derived; the other checked columns are copied from the raw rows).
QUALITY_REPORT_SQL = """
WITH facts AS (
  SELECT neo_id, miss_distance_km,
         round(((min_diameter_km + max_diameter_km) / 2) * 1e6) / 1e6 AS avg_diameter_km
  FROM neo_raw
),
counts AS (
  SELECT 1 AS check_no, count_if(neo_id IS NULL) AS violations FROM facts
  UNION ALL
  SELECT 2, count(*) FROM (SELECT neo_id FROM facts GROUP BY neo_id HAVING count(*) > 1)
  UNION ALL
  SELECT 3, count_if(miss_distance_km < 0) FROM facts
  UNION ALL
  SELECT 4, count_if(avg_diameter_km <= 0) FROM facts
)
SELECT CAST(check_no AS INTEGER) AS check_no, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed,
       CASE check_no
         WHEN 1 THEN CASE WHEN violations = 0 THEN 'No null neo_ids'
                          ELSE violations || ' rows with null neo_id' END
         WHEN 2 THEN CASE WHEN violations = 0 THEN 'No duplicate neo_ids'
                          ELSE violations || ' duplicate neo_ids found' END
         WHEN 3 THEN CASE WHEN violations = 0 THEN 'No negative miss distances'
                          ELSE violations || ' rows with negative miss_distance_km' END
         ELSE CASE WHEN violations = 0 THEN 'All diameters positive'
                   ELSE violations || ' rows with zero/negative diameter' END
       END AS message
FROM counts
"""
