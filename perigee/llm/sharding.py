"""Shards of documents that lie close together in several metadata dimensions.

Source, language and text size are quantised so that each step holds about as many rows, each row takes
its place on a Hilbert curve through the resulting grid, and the curve is cut into
runs of equal row counts.  Neighbours on the curve are neighbours in every
dimension, so the files of a shard have narrow value ranges and readers that
filter on any of the dimensions skip most of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from perigee.llm.common import stored, table, with_rank

SHARDS = 8
BITS = 4
MAX_VALUES = 1_000_000


def hilbert_index(cell: tuple[int, ...], bits: int) -> int:
    """Place of a grid cell on the Hilbert curve through a cube of side 2 ** bits.

    From the highest bit down, each sub-cube is entered in its own orientation:
    the axes are reflected or exchanged before the next bit is read (Gray code order).
    """
    axes = list(cell)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i, value in enumerate(axes):
            if value & bit:
                axes[0] ^= low
            else:
                swap = (axes[0] ^ axes[i]) & low
                axes[0] ^= swap
                axes[i] ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flip = 0
    for level in range(bits - 1, 0, -1):
        if axes[-1] >> level & 1:
            flip ^= (1 << level) - 1
    axes = [value ^ flip for value in axes]
    place = 0
    for level in range(bits - 1, -1, -1):
        for value in axes:
            place = place << 1 | value >> level & 1
    return place


def _text_cuts(meta: DataFrame, column: str, steps: int) -> list[str]:
    """Values that cut the rows, ordered by a text column, into at most `steps` parts of about equal size.

    The distinct values are put in order by one task.  Where there are more than
    `MAX_VALUES`, they are told apart by as long a start as keeps to that number.
    """
    lengths = [1024, 256, 64, 32, 16, 8, 4, 2]
    known = meta.agg(*[F.approx_count_distinct(F.substring(column, 1, n)).alias(str(n)) for n in lengths]).first()
    length = next((n for n in lengths if known[str(n)] <= MAX_VALUES), 1)
    values = meta.where(F.col(column).isNotNull()).groupBy(F.substring(column, 1, length).alias("value")).count()
    total = F.sum("count").over(Window.partitionBy())
    before = F.sum("count").over(Window.orderBy("value")) - F.col("count")
    steps_of = values.select("value", F.floor(before * steps / total).alias("step"))
    return sorted((r["value"] for r in steps_of.groupBy("step").agg(F.min("value").alias("value")).collect()), key=lambda x: x.encode())


def shard(docs: DataFrame, shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot, place.

    `size` is the text's UTF-8 bytes plus one.  Row counts of shards differ by one at
    most; `slot` numbers a shard's rows from 0, not in curve order within a cell.
    A null text counts as empty, null metadata sort before all values, and repeated
    rows each get their own slot.
    """
    meta = stored(docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.col("source").cast("string").alias("_source"),
        F.col("lang").cast("string").alias("_lang"),
    ))
    steps = [i / 2**bits for i in range(1, 2**bits)]
    sizes = meta.agg(F.percentile_approx("size", steps, 1000).alias("cuts"), F.count("*").alias("rows")).first()
    # Null lies before the first cut.
    beyond = [[F.col(d) >= cut for cut in _text_cuts(meta, d, 2**bits - 1)] for d in ("_source", "_lang")]
    beyond.append([F.col("size") > cut for cut in sizes["cuts"] or []])
    side = range(2**bits)
    curve = F.lit([hilbert_index((x, y, z), bits) for x in side for y in side for z in side])
    code = F.lit(0)
    for passed in beyond:
        level = sum((F.when(is_beyond, 1).otherwise(0) for is_beyond in passed), F.lit(0))
        code = code * 2**bits + level
    placed = meta.withColumn("place", F.element_at(curve, code + 1))
    # Rows before each cell of the curve; the grid bounds this table.
    cells = placed.groupBy("place").count()
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select(F.col("place").alias("_cell"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    ranked = with_rank(placed, "place", [F.col("doc_id"), F.col("text_crc32")], F.struct("doc_id", "text_crc32"))
    at = F.col("rank") + F.col("_start")
    rows = max(sizes["rows"], 1)
    return (
        ranked.join(F.broadcast(starts), F.col("place") == F.col("_cell"))
        .withColumn("shard", F.floor(at * shards / rows).cast("int"))
        .withColumn("slot", at - F.ceil(F.col("shard") * F.lit(rows) / shards))
        .select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"), "place")
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as one folder per shard, in curve order.  Needs unique doc_ids.

    The folders are named by `shard`, or `shard_` where the documents have such a column.
    """
    name = "shard"
    while name in docs.columns:
        name += "_"
    placed = shard(docs, shards).select(F.col("doc_id").alias("_id"), F.col("shard").alias(name), F.col("place").alias("_place"))
    (
        docs.join(placed, docs["doc_id"] == placed["_id"]).repartitionByRange(name, "_place", "_id")
        .sortWithinPartitions(name, "_place", "_id").drop("_place", "_id")
        .write.partitionBy(name).parquet(path)
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    return shard(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "place",
    )
