"""Removal of long byte strings that occur more than once in the corpus.

As in induced suffix sorting, only a sample of the suffixes is sorted and named: in
every stretch of `length` bytes, the one that starts with the smallest seed hash.
Equal stretches sample the same suffix, so Spark's external sort brings together all
that could be equal.  What the named samples say is then carried over to the
positions around them; bytes are compared anew only where contexts differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.common import stored, table
from perigee.llm.hashing import running_sums, stretch_hashes, text_bytes

LENGTH = 200
# A run of starts is cut into this many pieces, each with a mark of so many bits.
PIECES = 3
MARK_BITS = 21
BROADCAST_ROWS = 2_000_000


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer(text_bytes(text), dtype=np.uint8)


def _seed_and_piece(length: int) -> tuple[int, int]:
    """Bytes in a seed, and starts in a piece of a run."""
    seed = max(length // 3, 1)
    return seed, -(-(length - seed + 1) // PIECES)


def _samples(data: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of starts whose stretches sample the same suffix.

    Each has the hashes of its seed and its context, its first and last start, the
    place of its seed, and the marks of its pieces: short hashes of the bytes that all
    stretches of a piece share.  Pieces are cut by the distance to the seed, so equal
    stretches lie in pieces with equal marks.
    """
    seed, piece = _seed_and_piece(length)
    if len(data) < length:
        return {name: np.zeros(0, dtype=np.int64) for name in ("seed", "context", "first", "last", "seed_at", "marks")}
    sums = running_sums(data)
    at = np.arange(len(data) - seed + 1)
    seeds = stretch_hashes(sums, at, at + seed)
    # The smallest seed of each window, leftmost on ties: positions fill the low half.
    lowest = (seeds & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    window, span = length - seed + 1, 1
    while 2 * span <= window:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < window:
        lowest = np.minimum(lowest[: span - window], lowest[window - span :])
    chosen = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(first[1:], len(chosen)) - 1
    seed_at, marks = chosen[first], np.zeros(len(first), dtype=np.uint64)
    for i in range(PIECES):
        # Only pieces without any start reach over the ends of the text.
        start = np.maximum(seed_at - i * piece, 0)
        end = np.clip(seed_at - (i + 1) * piece + 1 + length, start, len(data))
        marks |= (stretch_hashes(sums, start, end) >> np.uint64(64 - MARK_BITS)) << np.uint64(i * MARK_BITS)
    return {
        "seed": seeds[seed_at].view(np.int64), "context": stretch_hashes(sums, first, last + length).view(np.int64),
        "first": first, "last": last, "seed_at": seed_at, "marks": marks.view(np.int64),
    }


def _open_pieces(contexts: DataFrame, length: int) -> DataFrame:
    """Pieces that may hold stretches found in another context of their seed: key, first, last, known.

    `contexts` has one place for each context, and how often it occurs.  Those that
    occur more than once are known to be repeats.
    """
    _, piece = _seed_and_piece(length)
    mixed = contexts.groupBy("seed").agg(F.count("*").alias("contexts"), F.min("n").alias("fewest")).where("contexts > 1 and fewest = 1").select("seed")
    near = F.col("place.seed_at") - F.col("piece") * piece
    pieces = stored(
        contexts.join(mixed, "seed", "left_semi")
        .select("seed", "place", (F.col("n") > 1).alias("known"), F.explode(F.sequence(F.lit(0), F.lit(PIECES - 1))).alias("piece"))
        .select(
            "seed", "piece", "known", "place.key", F.greatest("place.first", near - piece + 1).alias("first"), F.least("place.last", near).alias("last"),
            F.expr(f"shiftright(place.marks, piece * {MARK_BITS}) & {2**MARK_BITS - 1}").alias("mark"),
        ).where("first <= last")
    )
    marks = ["seed", "piece", "mark"]
    alike = pieces.groupBy(marks).agg(F.count("*").alias("n"), F.min("known").alias("known")).where("n > 1 and not known").select(marks)
    return pieces.join(alike, marks, "left_semi").select("key", "first", "last", "known")


def _repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """Ranges of starts whose stretches occur elsewhere too: key, first, last."""
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text in zip(batch["key"], batch["text"]):
                found.append(pd.DataFrame({"key": key} | _samples(_bytes(text), length)))
            yield pd.concat(found)

    samples = docs.select("key", "text").mapInPandas(sample, "key long, seed long, context long, first int, last int, seed_at int, marks long")
    # Stored, so that the join below reads plain shuffles, of which Spark splits the skewed parts.
    common = stored(samples.groupBy("seed").count().where("count > 1").select("seed"))
    shared = stored(samples.join(common, "seed"))
    place = F.struct("key", "first", "last", "seed_at", "marks")
    contexts = stored(shared.groupBy("seed", "context").agg(F.count("*").alias("n"), F.min(place).alias("place")))
    whole = shared.join(contexts.where("n > 1").select("seed", "context"), ["seed", "context"], "left_semi").select("key", "first", "last")
    # Where a seed stands in several contexts, one of each kind is looked at stretch by stretch.
    open_ranges = _open_pieces(contexts, length)

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, ranges in zip(batch["key"], batch["text"], batch["ranges"]):
                starts = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in ranges])
                known = np.repeat([r["known"] for r in ranges], [r["last"] - r["first"] + 1 for r in ranges])
                hashes = stretch_hashes(running_sums(_bytes(text)), starts, starts + length).view(np.int64)
                # Known repeats are only looked up, so their place is not needed.
                yield pd.DataFrame({"stretch": hashes, "key": np.where(known, 0, key), "first": np.where(known, 0, starts), "known": known})

    listed = open_ranges.groupBy("key").agg(F.collect_list(F.struct("first", "last", "known")).alias("ranges"))
    compared = stored(
        _joined(docs.dropDuplicates(["key"]), stored(listed)).select("key", "text", "ranges")
        .mapInPandas(stretches, "stretch long, key long, first int, known boolean")
    )
    again = compared.groupBy("stretch").agg(F.count("*").alias("n"), F.max("known").alias("known")).where("n > 1 or known").select("stretch")
    single = compared.where("not known").join(again, "stretch", "left_semi").select("key", "first", F.col("first").alias("last"))
    return whole.union(single)


def _joined(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Documents with their rows of `listed`; only the texts of those documents are shuffled."""
    ids = listed.select("key")
    if ids.count() <= BROADCAST_ROWS:
        docs = docs.join(F.broadcast(ids), "key", "left_semi")
    return docs.join(listed, "key")


def _covered(ranges: list, length: int) -> list[tuple[int, int]]:
    """The maximal byte runs that stretches from the given starts cover."""
    runs: list[tuple[int, int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in ranges):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], last + length))
        else:
            runs.append((first, last + length))
    return runs


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, spans (removed byte runs, start and end), kept (the bytes left).

    A byte goes if any string of `length` bytes over it starts anywhere else in the
    input too, in the same document or another.  Null texts count as empty; of
    repeated rows, each is a copy of the other.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, kept = [], []
            for text, ranges in zip(batch["text"], batch["ranges"]):
                data = text_bytes(text)
                runs = _covered(ranges, length)
                edges = [0, *(x for run in runs for x in run), len(data)]
                spans.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans, "kept": kept})

    starts = _repeated_starts(keyed, length)
    listed = stored(starts.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, spans array<struct<start:int,end:int>>, kept binary"
    hit = _joined(keyed, listed).select("doc_id", "text", "ranges").mapInPandas(cut, schema)
    ids = listed.select("key")
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    rest = keyed.join(ids, "key", "left_anti").select("doc_id", F.array().cast("array<struct<start:int,end:int>>").alias("spans"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("kept"))
    return hit.union(rest)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document loses, and the digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, run: total + run.end - run.start)
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
