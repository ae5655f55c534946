"""Packing of documents into training batches with little padding.

Documents are measured in words.  One longer than `max_length` continues in
further pieces, so nothing is cut off.  Dynamic programming over the global
histogram of piece lengths chooses the bucket lengths that minimise padding;
within a bucket, pieces are dealt in hashed order into batches that hold at most
`budget` padded words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.common import stored, table, with_rank

MAX_LENGTH = 2048
BUCKETS = 16
BUDGET = 65536


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def bucket_lengths(counts: dict[int, int], buckets: int) -> list[int]:
    """The at most `buckets` padded lengths that minimise the padding of `counts` (length -> pieces)."""
    lengths = np.array(sorted(counts), dtype=np.float64)
    if not len(lengths):
        return []
    pieces = np.concatenate([[0.0], np.cumsum([counts[int(n)] for n in lengths])])
    best = np.full(len(lengths) + 1, np.inf)
    best[0] = 0.0
    cuts = []
    for _ in range(min(buckets, len(lengths))):
        # A bucket over lengths i..j-1 pads each of its pieces to lengths[j - 1].
        cost = best[None, :-1] + lengths[:, None] * (pieces[1:, None] - pieces[None, :-1])
        cost[np.triu_indices(len(lengths), 1)] = np.inf
        start = cost.argmin(axis=1)
        cuts.append(start)
        best = np.concatenate([[np.inf], cost[np.arange(len(lengths)), start]])
    chosen, end = [], len(lengths)
    for start in reversed(cuts):
        if end == 0:
            break
        chosen.append(int(lengths[end - 1]))
        end = int(start[end - 1])
    return sorted(chosen)


def pack(docs: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, budget: int = BUDGET) -> DataFrame:
    """One row per piece: doc_id, piece, first_word, n_words, padded_length, batch, slot.

    `batch` counts within a `padded_length`.  A document without words has one row
    of no words, in no batch.  Repeated rows are packed as often as they occur.
    """
    if not 0 < max_length <= budget:
        raise ValueError("max_length must be positive and fit the budget")
    words = docs.select("doc_id", word_count(F.col("text")).alias("words"), F.xxhash64("text").alias("_mix"))
    pieces = stored(
        words.select("doc_id", "words", "_mix", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.col("words") - 1) / max_length).cast("int")))).alias("piece"))
        .select("doc_id", "_mix", "piece", (F.col("piece").cast("long") * max_length).alias("first_word"), F.least(F.lit(max_length), F.col("words") - F.col("piece") * max_length).cast("int").alias("n_words"))
    )
    # At most max_length rows come back.
    histogram = {r.n_words: r["count"] for r in pieces.where("n_words > 0").groupBy("n_words").count().collect()}
    padded = F.lit(None).cast("int")
    for length in reversed(bucket_lengths(histogram, buckets)):
        padded = F.when(F.col("n_words") <= length, F.lit(length)).otherwise(padded)
    mix = F.xxhash64("_mix", "doc_id", "piece")
    ranked = with_rank(pieces.withColumn("padded_length", F.when(F.col("n_words") > 0, padded)), "padded_length", [mix, F.col("doc_id"), F.col("piece")], mix)
    rows = F.floor(F.lit(budget) / F.col("padded_length"))
    return ranked.select(
        "doc_id", "piece", "first_word", "n_words", "padded_length",
        F.floor(F.col("rank") / rows).alias("batch"),
        F.when(rows.isNotNull(), F.col("rank") % rows).cast("int").alias("slot"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pack(table(spark, folder, "documents"))
