"""perigee: near-Earth-object close-approach analytics on Apache Spark.

The package turns saved (or live) responses of a date-ranged NEO feed into an
append-only raw object table, derives a classified fact table and a hazard
summary from it, and checks the result against four data-quality rules.  Every
job is a Spark DataFrame plan; nothing is collected on the driver except
counts and the four-row quality report.

Subpackages
-----------
functions   column expressions: rounding, unit conversions, size and proximity bands
sources     the feed decoder and flattener, request windows, the live feed source, the raw table
operators   loads (first load wins, new and known keys, load counts), facts, summary, quality
plans       end-to-end jobs (ingest, transform, gated publish, full run) and folder-level entry points
streaming   the incremental refresh as a Structured Streaming query
"""

__version__ = "0.1.0"
