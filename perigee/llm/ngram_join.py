"""Documents whose word shingles overlap: a similarity self-join and its groups.

Shingles are ordered from rare to frequent, and a document enters the inverted lists
of its rarest ones only: so many that a partner with the required overlap must share
one of them.  These short lists are merged by the sorted shuffle.  The long lists of
frequent shingles are never read through: a candidate's are probed by binary search
in the partner's sorted set, which gives the exact overlap.  Before that, small
parity sketches rule out pairs that surely differ too much.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.common import components, stored, table
from perigee.llm.hashing import shingles

WORDS = 4
PERCENT = 85
SKETCH_BITS = 20
PARITY_WORDS = 8
BROADCAST_ROWS = 2_000_000


def _name(hashes: np.ndarray) -> int | None:
    """One number for a whole set of shingles; None for an empty set."""
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "big", signed=True) if len(hashes) else None


def _parity(hashes: np.ndarray, words: int = PARITY_WORDS) -> np.ndarray:
    """For each of 64 * `words` hash buckets, whether it holds an odd number of shingles.

    Two sets differ in at least as many shingles as there are bits that differ.
    """
    odd = np.bincount((hashes & np.uint64(64 * words - 1)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _fine_parity(hashes: np.ndarray) -> np.ndarray:
    """Parities of one to two buckets for each shingle, so that those of long texts tell as much."""
    return _parity(hashes, 1 << max((len(hashes) - 1) // 64, 0).bit_length())


def _differ_little(a: str, b: str, percent: int) -> Column:
    """Whether the parities of two sets leave room for the overlap."""
    bits = sum(F.bit_count(F.get(f"{a}.parity", i).bitwiseXOR(F.get(f"{b}.parity", i))) for i in range(PARITY_WORDS))
    return (100 + percent) * bits <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _differ_little_finely(a: str, b: str, percent: int) -> Column:
    """The same by fine parities.  The longer one is folded to the length of the other."""
    x, y = F.col(f"{a}.fine"), F.col(f"{b}.fine")
    short = F.least(F.size(x), F.size(y))

    def word(i: Column) -> Column:
        folded = [F.coalesce(F.get(side, i + short), F.lit(0).cast("long")) for side in (x, y)]
        return F.get(x, i).bitwiseXOR(F.get(y, i)).bitwiseXOR(folded[0]).bitwiseXOR(folded[1])

    bits = F.aggregate(F.sequence(F.lit(0), short - 1), F.lit(0), lambda total, i: total + F.bit_count(word(i)))
    little = (100 + percent) * bits <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))
    # Sets of very unequal size would need more folds; they are left to the exact comparison.
    return little | (F.greatest(F.size(x), F.size(y)) > 2 * short)


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """How many shingles of the corpus fall into each of 2 ** SKETCH_BITS hash buckets."""
    rows = 64

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2**SKETCH_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, (shingles(text, words) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), 1)
        yield pd.DataFrame({"part": range(rows), "counts": [x.tobytes() for x in total.reshape(rows, -1)]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, dtype=np.int64) for x in parts["counts"])
        return pd.DataFrame({"part": parts["part"][:1], "counts": [total.tobytes()]})

    schema = "part int, counts binary"
    parts = docs.select("text").mapInPandas(count, schema).groupBy("part").applyInPandas(add, schema).collect()
    found = {r.part: np.frombuffer(r.counts, dtype=np.int64) for r in parts}
    return np.concatenate([found[i] for i in range(rows)]) if found else np.zeros(2**SKETCH_BITS, dtype=np.int64)


def _short_lists(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Entries of the inverted lists: shingle, name and size of the set, place in its order."""
    frequency = _frequencies(docs, words)
    # Buckets near the mean hold only rare shingles; the order among those is by hash.
    level = np.log2(np.maximum(frequency / max(frequency.mean(), 1.0), 1.0)).round().astype(np.int8)
    levels = docs.sparkSession.sparkContext.broadcast(level)

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, seen = [], set()
            for text in batch["text"]:
                hashes = shingles(text, words)
                name, size = _name(hashes), len(hashes)
                if name is None or name in seen:
                    continue
                seen.add(name)
                order = np.lexsort((hashes, levels.value[(hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)]))
                first = hashes[order[: size - -(-percent * size // 100) + 1]].view(np.int64)
                found.append(pd.DataFrame({"shingle": first, "name": name, "size": np.int32(size), "place": np.arange(len(first), dtype=np.int32)}))
            if found:
                yield pd.concat(found)

    return docs.select("text").mapInPandas(entries, "shingle long, name long, size int, place int")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets can reach the overlap if their first common shingle is the given one."""
    most = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return 100 * most >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size") - most)


def _verified(pairs: DataFrame, docs: DataFrame, names: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs `a`-`b` of set names whose shingles overlap enough."""
    sets = names.where("name is not null").groupBy("name").agg(F.struct(F.first("n_shingles").alias("size"), F.first("fine").alias("fine")).alias("set"))
    pairs = stored(pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").where(_differ_little_finely("x", "y", percent)).select("a", "b"))
    wanted = pairs.select(F.col("a").alias("name")).union(pairs.select("b")).distinct()
    ids = stored(names.join(wanted, "name", "left_semi").groupBy("name").agg(F.min("text_hash").alias("_hash")).select("_hash"))
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text, words) for text in batch["text"]]
            yield pd.DataFrame({"name": [_name(x) for x in found], "hashes": [x.tobytes() for x in found]})

    def overlap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                few, many = sorted((np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)), key=len)
                at = np.minimum(np.searchsorted(many, few), len(many) - 1)
                common = int((many[at] == few).sum())
                keep.append(100 * common >= percent * (len(few) + len(many) - common))
            yield batch.loc[keep, ["a", "b"]]

    texts = docs.select("text").join(ids, F.xxhash64("text") == F.col("_hash"), "left_semi")
    # One text stands for all its copies.  Both joins read the same shuffle.
    known = texts.mapInPandas(listed, "name long, hashes binary").groupBy("name").agg(F.first("hashes").alias("hashes"))
    return stored(
        pairs.join(known.toDF("a", "x"), "a").join(known.toDF("b", "y"), "b").mapInPandas(overlap, "a long, b long")
    )


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """What `similar_groups` returns, with text_hash and grp, a number for each group of linked texts."""
    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text, words) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_shingles": [len(x) for x in found],
                "name": pd.array([_name(x) for x in found], dtype="Int64"), "parity": [_parity(x) for x in found],
                "fine": [_fine_parity(x) for x in found],
            })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = stored(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
        .mapInPandas(name, f"doc_id {id_type}, text_hash long, n_shingles long, name long, parity array<long>, fine array<long>")
    )
    entries = stored(_short_lists(docs, words, percent))
    lists = entries.groupBy("shingle").agg(F.min("name").alias("low"), F.max("name").alias("high")).where("low < high").select("shingle")
    shared = stored(entries.join(lists, "shingle").distinct())
    # First every set against the one whose list entry comes earliest, which settles groups of near copies.
    heads = shared.groupBy("shingle").agg(F.min(F.struct("place", "name", "size")).alias("head"))
    pairs = stored(
        shared.select("shingle", F.struct("name", "size", "place").alias("x")).join(heads, "shingle")
        .where("x.name <> head.name").where(_may_link("x", "head", percent))
        .select(F.greatest("x.name", "head.name").alias("a"), F.least("x.name", "head.name").alias("b")).distinct()
    )
    links = _verified(pairs, docs, names, words, percent)
    # Then the sets that a list holds from different groups.
    groups = components(links).toDF("name", "grp")
    grouped = shared.join(groups, "name", "left").withColumn("grp", F.coalesce("grp", "name"))
    mixed = grouped.groupBy("shingle").agg(F.min("grp").alias("low"), F.max("grp").alias("high")).where("low < high").select("shingle")
    parities = names.where("name is not null").groupBy("name").agg(F.first("parity").alias("parity"))
    grouped = stored(
        grouped.join(mixed, "shingle", "left_semi").join(parities, "name")
        .select("shingle", F.struct("name", "size", "place", "grp", "parity").alias("x"))
    )
    rest = (
        grouped.join(grouped.toDF("shingle", "y"), "shingle")
        .where("x.name > y.name and x.grp <> y.grp").where(_may_link("x", "y", percent)).where(_differ_little("x", "y", percent))
        .select(F.col("x.name").alias("a"), F.col("y.name").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti")
    )
    links = links.union(_verified(stored(rest), docs, names, words, percent))
    smallest = names.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("low"), F.count("*").alias("copies"))
    groups = components(links).toDF("name", "grp")
    linked = smallest.join(groups, "name", "left").where("grp is not null or copies > 1").withColumn("grp", F.coalesce("grp", "name"))
    linked = stored(linked)
    ids = linked.groupBy("grp").agg(F.min("low").alias("component_id"))
    return (
        names.join(linked.join(ids, "grp").select("name", "grp", "component_id"), "name", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash", F.coalesce("grp", "name").alias("grp"))
    )


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents link when `percent` of the union of their `words`-word shingles is
    common to both; component_id is the smallest doc_id reachable by links.  Texts
    that are null or have no words link with nothing.  Repeated rows each count.
    """
    return _grouped(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each group, that with the smallest doc_id, in its own columns.

    Where several rows of a group share that doc_id, repeated ones included, a single
    row stays.  Null texts and those without words all stay.
    """
    rows = stored(_grouped(docs, words, percent).where("grp is not null"))
    first = F.col("component_id").eqNullSafe(F.col("doc_id"))
    others = rows.where(~first).select("doc_id", "text_hash").distinct()
    # Rows of one group under one doc_id: of these, the text with the smallest hash stays, once.
    shared = stored(
        rows.where(first).groupBy("doc_id", "grp", "text_hash").count()
        .groupBy("doc_id", "grp").agg(F.sum("count").alias("rows"), F.min("text_hash").alias("kept")).where("rows > 1")
    )
    repeated = rows.where(first).join(shared, rows.doc_id.eqNullSafe(shared.doc_id) & (rows.grp == shared.grp), "left_semi").select("doc_id", "text_hash")
    gone = stored(others.union(repeated.distinct()).toDF("_id", "_hash"))
    again = shared.select(F.col("doc_id").alias("_id"), F.col("kept").alias("_hash"))
    if gone.count() <= BROADCAST_ROWS:
        gone, again = F.broadcast(gone), F.broadcast(again)

    def among(listed: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(listed["_id"]) & (F.xxhash64(docs["text"]) == listed["_hash"])

    return docs.join(gone, among(gone), "left_anti").union(docs.join(again, among(again), "left_semi").dropDuplicates(["doc_id", "text"]))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    return similar_groups(table(spark, folder, "documents"))
