"""How conversations share their openings: every distinct prefix of turns as a node of a trie.

A prefix is named by 128 bits, the exclusive or of the hashes of its turns and their
places, so that even one very long conversation is named in slices.  Spark counts the
nodes and cuts the trie into units of bounded size: a node belongs to its parent's unit
unless the turns at and below it fall short of another multiple of the limit.  Large
subtrees thus give short paths, all others whole units.

A task numbers the nodes of its units by a minimal perfect hash and verifies each slot
by the name stored there.  It then adds up flat arrays from the deepest nodes to the
highest.  What hangs below a unit comes in as the totals of the units there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perigee.llm.common import stored
from perigee.llm.hashing import mix

# Turns of the conversations in one unit.
UNIT_TURNS = 1 << 15
# Turns of one conversation that are put in order together.
SLICE = 1024
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = ["a", "b"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """The turns with `place`, counted from 1 within each conversation: conv_id, place, role, text.

    Turns without a number come first; those with the same one are ordered by role, then
    text.  A null role or text becomes empty.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-(2**60))).alias("slice"),
    )
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = turns.groupBy("conv_id", "slice").count().withColumn("offset", F.sum("count").over(before)).where("offset > 0").drop("count")
    within = F.row_number().over(Window.partitionBy("conv_id", "slice").orderBy("turn", "role", "text"))
    numbered = turns.withColumn("within", within).join(offsets, ["conv_id", "slice"], "left")
    return numbered.select("conv_id", (F.col("within") + F.coalesce("offset", F.lit(0))).alias("place"), "role", "text")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and prefix, the empty one included.

    `a` and `b` name the prefix, `turn_a` and `turn_b` its last turn; `size` is that turn's length
    in bytes, `length` the conversation's in turns.
    """
    names = {f"turn_{x}": F.xxhash64(F.lit(x), "place", "role", "text") for x in NODE}
    named = turns.select(
        "conv_id", F.col("place").alias("depth"), F.octet_length("text").cast("long").alias("size"),
        F.floor((F.col("place") - 1) / SLICE).alias("slice"), *[name.alias(x) for x, name in names.items()],
    )
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = named.groupBy("conv_id", "slice").agg(F.max("depth").alias("last"), *[F.expr(f"bit_xor(turn_{x})").alias(x) for x in NODE]).select(
        "conv_id", "slice", F.max("last").over(whole).alias("length"), *[F.coalesce(F.bit_xor(x).over(before), F.lit(0)).alias(f"before_{x}") for x in NODE]
    )
    running = Window.partitionBy("conv_id", "slice").orderBy("depth")
    within = named.select("*", *[F.bit_xor(f"turn_{x}").over(running).alias(x) for x in NODE])
    prefixes = within.join(slices, ["conv_id", "slice"]).select(
        "conv_id", "depth", "length", "size", "turn_a", "turn_b", *[F.col(x).bitwiseXOR(F.col(f"before_{x}")).alias(x) for x in NODE]
    )
    lengths = slices.where("slice = 0").select("conv_id", "length")
    none = F.lit(0).cast("long")
    empty = conversations.select("conv_id").distinct().join(lengths, "conv_id", "left").select(
        "conv_id", none.alias("depth"), F.coalesce("length", none).alias("length"), none.alias("size"),
        none.alias("turn_a"), none.alias("turn_b"), none.alias("a"), none.alias("b"),
    )
    return prefixes.unionByName(empty)


def _same(column: str) -> Column:
    """The value that all prefixes of one name share."""
    return F.when(F.min(column) == F.max(column), F.min(column)).otherwise(F.raise_error(F.lit("two prefixes have one name")))


class SlotTable:
    """A minimal perfect hash of distinct names, pairs of 64-bit numbers.

    A name takes the first level's place that it has to itself, or goes on to the next
    level.  The occupied places, counted through, are the slots.
    """

    def __init__(self, names: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.slots = np.full(len(names), -1, dtype=np.int64)
        left, used = np.arange(len(names)), 0
        while len(left):
            places = self._places(names[left], len(self.levels), 2 * len(left))
            single = np.bincount(places, minlength=2 * len(left)) == 1
            ranks = np.cumsum(single) - 1 + used
            self.levels.append((single, ranks))
            alone = single[places]
            self.slots[left[alone]] = ranks[places[alone]]
            left, used = left[~alone], used + int(single.sum())
        self.names = np.empty_like(names)
        self.names[self.slots] = names

    @staticmethod
    def _places(names: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(names[:, 0] + np.uint64(level + 1) * (names[:, 1] | np.uint64(1))) % np.uint64(size)).astype(np.int64)

    def find(self, names: np.ndarray) -> np.ndarray:
        """Slots of the names, -1 for those not in the table."""
        found = np.full(len(names), -1, dtype=np.int64)
        left = np.arange(len(names))
        for level, (single, ranks) in enumerate(self.levels):
            places = self._places(names[left], level, len(single))
            hit = single[places]
            slots = ranks[places[hit]]
            right = (self.names[slots] == names[left[hit]]).all(axis=1)
            found[left[hit][right]] = slots[right]
            left = left[~hit]
        return found


def _pairs(nodes: pd.DataFrame, a: str, b: str) -> np.ndarray:
    return nodes[[a, b]].to_numpy(dtype=np.int64).view(np.uint64)


def accumulate(nodes: pd.DataFrame) -> pd.DataFrame:
    """Adds to `leaves` and `saved` of each node those of all nodes below it, and counts its `children`.

    A node whose `top` is true has its parent elsewhere.  The parent's conv_id becomes
    `parent_conv_id` for the others.
    """
    names = _pairs(nodes, "a", "b")
    table = SlotTable(names)
    parents = np.where(nodes["top"], -1, table.find(_pairs(nodes, "parent_a", "parent_b")))
    if (parents[~nodes["top"].to_numpy(dtype=bool)] < 0).any():
        raise ValueError("a node's parent is missing from its unit")
    slots = table.slots
    columns = {}
    for name in ("conv_id", "children", "leaves", "saved"):
        columns[name] = np.empty(len(nodes), dtype=np.int64)
        columns[name][slots] = nodes[name]
    parent_slots = np.empty(len(nodes), dtype=np.int64)
    parent_slots[slots] = parents
    columns["children"] += np.bincount(parent_slots[parent_slots >= 0], minlength=len(nodes))
    order = np.argsort(-nodes["depth"].to_numpy(), kind="stable")
    depths = nodes["depth"].to_numpy()[order]
    for level in np.split(slots[order], np.flatnonzero(np.diff(depths)) + 1):
        level = level[parent_slots[level] >= 0]
        for name in ("leaves", "saved"):
            np.add.at(columns[name], parent_slots[level], columns[name][level])
    nodes = nodes.assign(**{name: columns[name][slots] for name in ("children", "leaves", "saved")})
    inside = parents >= 0
    nodes.loc[inside, "parent_conv_id"] = columns["conv_id"][parents[inside]]
    return nodes


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in order, joined by commas."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    parts = prefixes.where("depth = length").groupBy(*NODE, F.shiftright("conv_id", 12).alias("part")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["a", "b", "ends"])

    # A node's parts pass one after the other, so even very many ids need little memory.
    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").mapInPandas(digest, "a long, b long, ends string")


def prefix_trie(turns: DataFrame, conversations: DataFrame, unit_turns: int = UNIT_TURNS) -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one included.

    `turns` holds conv_id, place (from 1 without gaps), role and text; `conversations` all
    conv_id, those without turns included.  A node is known by conv_id, its smallest
    member, and depth.  No conversations give no rows.
    """
    prefixes = stored(_prefixes(turns, conversations))
    parent = [F.col(x).bitwiseXOR(F.col(f"turn_{x}")).alias(f"parent_{x}") for x in NODE]
    weight = F.sum(F.col("length") - F.col("depth") + 1)
    nodes = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), _same("depth").alias("depth"), _same("size").alias("size"), F.count("*").alias("n_convs"),
        weight.alias("weight"), _same("turn_a").alias("turn_a"), _same("turn_b").alias("turn_b"),
    )
    nodes = stored(nodes.select(
        *NODE, *parent, "conv_id", "depth", "n_convs", F.floor(F.col("weight") / unit_turns).alias("level"),
        (F.col("weight") == F.col("n_convs")).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    ))
    # The unit of a node starts where its level starts on the way from the root.
    large = nodes.where("level > 0").select(*NODE, "level")
    starts = prefixes.join(large, NODE, "left").groupBy("conv_id", F.coalesce("level", F.lit(0)).alias("level")).agg(
        F.min(F.struct("depth", *NODE)).alias("start")
    )
    nodes = stored(nodes.join(starts, ["conv_id", "level"]).select(
        *nodes.columns, F.struct("start.a", "start.b").alias("unit"), ((F.col("start.a") == F.col("a")) & (F.col("start.b") == F.col("b"))).alias("top")
    ))
    above = nodes.where("level > 0").select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"), F.col("unit").alias("above"))
    tops = nodes.where("top and depth > 0").select(*NODE, "parent_a", "parent_b", "level").join(above, ["parent_a", "parent_b"])
    sums = nodes.groupBy("unit", "level").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.min("depth").alias("depth"))
    units = stored(sums.select("unit.*", "level", "leaves", "saved", "depth").join(tops.drop("level"), NODE, "left"))
    small = units.where("level = 0 and above is not null")
    # Units that are paths have others below them.  There are at most a few for each `unit_turns` turns.
    below = small.groupBy("above").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")).select("above.*", "more_leaves", "more_saved")
    number = F.lit(0).cast("long")
    paths = units.where("level > 0").join(below, NODE, "left").select(
        *NODE, F.coalesce("above.a", number).alias("parent_a"), F.coalesce("above.b", number).alias("parent_b"), "depth", F.col("above").isNull().alias("top"), number.alias("conv_id"),
        number.alias("children"), (F.col("leaves") + F.coalesce("more_leaves", number)).alias("leaves"),
        (F.col("saved") + F.coalesce("more_saved", number)).alias("saved"), number.alias("parent_conv_id"),
    )
    totals = paths.groupBy().applyInPandas(accumulate, paths.schema).select(*NODE, "leaves", "saved")
    hanging = small.select("parent_a", "parent_b", "leaves", "saved").union(
        totals.join(units.where("level > 0 and above is not null").drop("leaves", "saved"), NODE).select("parent_a", "parent_b", "leaves", "saved")
    ).groupBy("parent_a", "parent_b").agg(F.count("*").alias("children"), F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    parts = nodes.count() // unit_turns + 1
    whole = nodes.join(hanging.withColumnsRenamed({"parent_a": "a", "parent_b": "b"}), NODE, "left").join(units.select(*NODE, "parent_conv_id"), NODE, "left").select(
        *NODE, "parent_a", "parent_b", "conv_id", "depth", "n_convs", "top", F.coalesce("parent_conv_id", number).alias("parent_conv_id"), F.coalesce("children", number).alias("children"),
        (F.col("leaves") + F.coalesce("more_leaves", number)).alias("leaves"), (F.col("saved") + F.coalesce("more_saved", number)).alias("saved"),
        F.pmod(F.xxhash64("unit"), F.lit(parts)).alias("shard"),
    )
    added = whole.groupBy("shard").applyInPandas(accumulate, whole.schema)
    return added.join(_end_digests(prefixes), NODE, "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
