"""Helpers shared by the corpus operators: stored intermediates and global ranks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors see.

    A local session without one gets a temporary folder; a cluster must name one.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="perigee-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and read it back.

    Cuts the lineage, so a lost executor costs no recomputation of earlier
    stages, and gives the planner true sizes.  The files go when the session ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/perigee-{uuid.uuid4().hex}"
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def with_rank(df: DataFrame, group: str, order: list[Column], spread: Column, slices: int = 64) -> DataFrame:
    """Add `rank`, a gapless 0-based position of each row within its `group`.

    Every group is cut into `slices` by the hash of `spread`, the slices are
    counted, and only numbering within a slice needs rows together, so no group
    meets in one task.  `group` must take a bounded number of values: the counts,
    `slices` rows a group, are the only thing broadcast.
    """
    df = df.withColumn("_slice", F.pmod(F.xxhash64(spread), F.lit(slices)).cast("int"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(group, "_slice").count()
        .select(F.col(group).alias("_group"), F.col("_slice").alias("_part"), F.coalesce(F.sum("count").over(before.partitionBy(group)), F.lit(0)).alias("_offset"))
    )
    within = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order))
    return (
        df.withColumn("_row", within)
        .join(F.broadcast(offsets), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_part")))
        .withColumn("rank", F.col("_row") - 1 + F.col("_offset"))
        .drop("_slice", "_part", "_group", "_offset", "_row")
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links `a`-`b`: id, component (its smallest id).

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Only linked
    ids are returned.  The number of steps grows with the logarithm of the longest chain.
    """
    def hand_over(edges: DataFrame) -> DataFrame:
        smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        return edges.join(smallest, "a")

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = stored(edges), None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest")).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        larger = hand_over(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        smaller = hand_over(larger)
        edges = stored(
            smaller.select("b", "root").union(smaller.select("a", "root")).toDF("a", "b").where("a <> b").distinct()
        )
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
