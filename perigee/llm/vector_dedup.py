"""Near-duplicate embeddings, found in sorted passes over random projections.

Each pass gives every vector a code of signs against random hyperplanes and sorts all
vectors by it, so close vectors tend to become neighbours.  Vectors are compared
within a bounded window of the order, and the verified links of all passes are united
into groups.  Inside a group, links are then counted exactly.

The more vectors lie between two that are close, the more passes it takes until these
meet in a window.  A sample of the vectors tells how many a given recall needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.common import components, stored, table

COSINE = 0.9
RECALL = 0.999
MIN_PASSES = 16
WINDOW = 512
SAMPLE = 4096
PROBES = 256
TRIALS = 64
BITS = 32
BLOCK = 1024


def _units(vectors: pd.Series) -> np.ndarray:
    """Stored vectors of one length as rows of length 1."""
    rows = np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vector: np.ndarray | None) -> bytes | None:
    if vector is None:
        return None
    values = np.array(vector, dtype=np.float64)
    return values.tobytes() if len(values) and np.isfinite(values).all() and values.any() else None


def _prepared(vectors: DataFrame) -> DataFrame:
    """vec_id, vector as bytes (null where nothing can link with it) and a key of both."""
    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"vec_id": batch["vec_id"], "vector": [_usable(v) for v in batch["embedding"]]})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.select("vec_id", "embedding").mapInPandas(convert, f"vec_id {kind}, vector binary")
    return stored(rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.xxhash64("vec_id", "vector"))))


def _codes(units: np.ndarray, seed: list[int]) -> np.ndarray:
    planes = np.random.default_rng(seed).standard_normal((units.shape[1], BITS))
    return (units @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])


def passes_needed(sample: np.ndarray, rows: int, cosine: float = COSINE, window: int = WINDOW, recall: float = RECALL) -> int:
    """Passes after which a vector at `cosine` from one of `rows` has met a vector it links with, at a chance of `recall`.

    `sample` holds some of the rows, as unit vectors.  Probes are placed at `cosine`
    from some of them, and trial passes over the sample show how often a probe comes
    close enough in the order, in dense regions as in sparse ones.
    """
    random = np.random.default_rng(len(sample))
    near = sample[:PROBES]
    aside = random.standard_normal(near.shape)
    aside -= (aside * near).sum(axis=1, keepdims=True) * near
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    probes = cosine * near + np.sqrt(1 - cosine**2) * aside
    linked = probes @ sample.T >= cosine
    np.fill_diagonal(linked, True)
    # The window in rows of the sample.  One too narrow to see there is widened; each
    # halving back costs the chance that one more sign agrees.
    true_reach = window * len(sample) / rows
    reach = max(true_reach, 8)
    narrowed = (1 - np.arccos(cosine) / np.pi) ** np.log2(reach / true_reach)
    met = np.zeros(len(probes))
    at, of = np.nonzero(linked)
    for trial in range(TRIALS):
        codes = _codes(sample, [trial, len(sample), 1])
        order = np.argsort(codes, kind="stable")
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        own = np.searchsorted(codes[order], _codes(probes, [trial, len(sample), 1]))
        met[np.unique(at[np.abs(place[of] - own[at]) <= reach])] += 1
    missed = 1 - (met + 0.5) / (TRIALS + 1) * narrowed
    passes = MIN_PASSES
    while (missed**passes).mean() > 1 - recall:
        passes += 1
    return passes


def _passes(vectors: DataFrame, cosine: float, window: int, recall: float) -> int:
    """`passes_needed` for stored vectors, by those of the most frequent length in a sample."""
    sample = vectors.select("key", "vector").orderBy("key").limit(SAMPLE).toPandas()["vector"]
    if sample.empty:
        return MIN_PASSES
    lengths = sample.str.len()
    return passes_needed(_units(sample[lengths == lengths.mode()[0]]), vectors.count(), cosine, window, recall)


def _neighbour_links(vectors: DataFrame, cosine: float, passes: int, window: int) -> DataFrame:
    """Verified links `a`-`b` of keys, enough of them to connect all that the windows show."""
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, rows in batch.groupby(batch["vector"].str.len()):
                units = _units(rows["vector"])
                for turn in range(passes):
                    yield pd.DataFrame({"turn": turn, "length": length, "code": _codes(units, [turn, length]), "key": rows["key"].to_numpy(), "vector": rows["vector"].to_numpy()})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            for _, run in rows.groupby(["turn", "length"], sort=False):
                units, keys = _units(run["vector"]), run["key"].to_numpy()
                for start in range(0, max(len(run) - window, 1), window):
                    near, own = units[start : start + 2 * window], keys[start : start + 2 * window]
                    linked = near @ near.T >= cosine
                    np.fill_diagonal(linked, True)
                    # A link adds nothing if both ends link to the same first vector.
                    first = linked.argmax(axis=1)
                    a, b = np.nonzero(linked & ((first[:, None] != first[None, :]) | (np.arange(len(near))[None, :] == first[:, None])))
                    yield pd.DataFrame({"a": own[a], "b": own[b]})[a != b]
            held = rows.iloc[-window:]

    # Equal codes are ordered anew in each pass, so that no group is cut at the same place twice.
    order = ["turn", "length", "code", "tie"]
    return (
        vectors.select("key", "vector").mapInPandas(project, "turn int, length int, code long, key long, vector binary")
        .withColumn("tie", F.xxhash64("key", "turn")).repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInPandas(compare, "a long, b long").distinct()
    )


def _link_counts(members: DataFrame, cosine: float) -> DataFrame:
    """key, n_links for `members` (key, vector, grp), where links never leave a group.

    Vectors within half the angle of their group's first vector all link with each
    other, so they are only counted.  The others are compared with the whole group,
    in blocks.
    """
    half = np.cos(np.arccos(cosine) / 2) + 1e-9

    def near_first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = [bool((_units(pd.Series([v, w])).prod(axis=0)).sum() >= half) for v, w in zip(batch["vector"], batch["first"])]
            yield batch.drop(columns="first").assign(core=near)

    def count(rim: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        if rim.empty or group.empty:
            return pd.DataFrame({"key": [], "n": []})
        linked = _units(rim["vector"]) @ _units(group["vector"]).T >= cosine
        linked &= rim["key"].to_numpy()[:, None] != group["key"].to_numpy()[None, :]
        core = group["core"].to_numpy(dtype=bool)
        return pd.DataFrame({"key": np.concatenate([rim["key"], group["key"][core]]), "n": np.concatenate([linked.sum(axis=1), linked[:, core].sum(axis=0)])})

    firsts = members.where("key = grp").select("grp", F.col("vector").alias("first"))
    rows = stored(members.join(firsts, "grp").select("key", "vector", "grp", "first").mapInPandas(near_first, "key long, vector binary, grp long, core boolean"))
    sizes = stored(rows.groupBy("grp").agg(F.count_if("core").alias("cores"), F.count_if(~F.col("core")).alias("rims")))
    rows = rows.join(sizes, "grp").withColumn("rim_blocks", F.ceil(F.col("rims") / BLOCK).cast("int")).withColumn("blocks", F.ceil((F.col("rims") + F.col("cores")) / BLOCK).cast("int"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    rim = rows.where("not core").select("grp", "key", "vector", own("rim_blocks").alias("i"), every("blocks").alias("j"))
    group = rows.where("rims > 0").select("grp", "key", "vector", "core", every("rim_blocks").alias("i"), own("blocks").alias("j"))
    rim = rim.toDF(*rim.columns)  # columns of its own, as both sides stem from the same rows
    compared = rim.groupBy("grp", "i", "j").cogroup(group.groupBy("grp", "i", "j")).applyInPandas(count, "key long, n long")
    return (
        rows.where("core").select("key", (F.col("cores") - 1).alias("n")).union(compared)
        .groupBy("key").agg(F.sum("n").alias("n_links"))
    )


def near_duplicates(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, window: int = WINDOW) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    `recall` is the chance that a vector just at `cosine` from another joins its group;
    closer ones are found more surely.

    n_links counts the other vectors of the same group with at least that cosine.
    Vectors that are null, empty, zero or not finite, or that differ in length, do
    not link.  Repeated rows are one vector, returned as often as they occur.
    """
    rows = _prepared(vectors)
    distinct = rows.where("key is not null").dropDuplicates(["key"])
    passes = _passes(rows.where("key is not null"), cosine, window, recall)
    groups = components(_neighbour_links(distinct, cosine, passes, window)).toDF("key", "grp")
    members = stored(distinct.join(groups, "key"))
    lowest = members.groupBy("grp").agg(F.min("vec_id").alias("component_id"))
    found = _link_counts(members.select("key", "vector", "grp"), cosine).join(members.select("key", "grp"), "key").join(lowest, "grp")
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "key").join(stored(found.select("key", "n_links", "component_id")), "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def grouped_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(table(spark, folder, "embeddings"))
