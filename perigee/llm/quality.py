"""A quality score for documents, learned from labelled ones.

Each text is described by a few statistics of its bytes and words.  Random Fourier
features of them approximate a Gaussian kernel, ridge regression on these comes from
normal equations that are summed by partition, and isotonic regression on rows that
the ridge has not seen turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.common import stored, table
from perigee.llm.hashing import text_bytes, word_hashes

LEARN_ROWS = 50_000
FEATURES = 256
WIDTH = 2.0
PENALTY = 1e-3
THRESHOLD = 0.3
PARTITIONS = 16

# Byte classes whose shares describe a text.
CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",", b"!?", b";:'\"()-", b"|/\\<>{}[]=_~^`", b"#$%&*+@", b"\n",
]


def statistics(text: str | None) -> list[float]:
    """Shares of byte classes, then length and repetition of words.  All are 0 for an empty text."""
    data = np.frombuffer(text_bytes(text), dtype=np.uint8)
    words = word_hashes(data)
    if not len(words):
        return [0.0] * (len(CLASSES) + 5)
    counts = np.bincount(data, minlength=256)
    # Roots spread out the small shares, where most texts differ.
    shares = [float(np.sqrt(counts[list(c)].sum() / len(data))) for c in CLASSES]
    again = float((words[1:] == words[:-1]).sum()) / len(words)
    return [
        *shares, float(np.log1p(len(words))), len(data) / len(words) / 10, again,
        len(np.unique(words)) / len(words), float(np.log1p(np.bincount(np.unique(words, return_inverse=True)[1]).max() / len(words))),
    ]


def _described(rows: DataFrame, keep: str) -> DataFrame:
    """The column `keep` of each row with the statistics of its text."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({keep: batch[keep], "stats": [statistics(t) for t in batch["text"]]})

    kind = rows.schema[keep].dataType.simpleString()
    return rows.select(keep, "text").mapInPandas(describe, f"{keep} {kind}, stats array<double>")


def train(docs: DataFrame, labels: DataFrame, rows: int = LEARN_ROWS) -> Callable[[np.ndarray], np.ndarray]:
    """A function from statistics to scores, learned from `labels` (doc_id, label 0 or 1).

    At most `rows` labelled documents are used, chosen by hash.  With no usable label
    every score is 0.5.
    """
    chosen = labels.where("label in (0, 1)").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    known = stored(_described(texts.select(F.struct("label", (F.xxhash64("doc_id", F.lit(1)) % 4 == 0).alias("later")).alias("row"), "text"), "row").select("row.*", "stats").repartition(PARTITIONS))
    wide = len(CLASSES) + 5
    summary = known.agg(
        F.count("*").alias("rows"), F.avg("label").alias("label"),
        F.array(*(F.avg(F.get("stats", i)) for i in range(wide))).alias("mean"),
        F.array(*(F.stddev_pop(F.get("stats", i)) for i in range(wide))).alias("deviation"),
    ).first()
    if not summary.rows:
        return lambda stats: np.full(len(stats), 0.5)
    if summary.label in (0, 1):
        return lambda stats: np.full(len(stats), float(summary.label))
    mean, deviation = np.array(summary.mean), np.maximum(summary.deviation, 1e-6)
    random = np.random.default_rng(5)
    waves, shifts = random.standard_normal((wide, FEATURES)) / WIDTH, random.uniform(0, 2 * np.pi, FEATURES)

    def features(stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - mean) / deviation, -8, 8)
        return np.hstack([np.cos(scaled @ waves / np.sqrt(wide / 4) + shifts) * np.sqrt(2 / FEATURES), np.ones((len(stats), 1))])

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                x = features(np.stack(batch["stats"]))
                total += x.T @ np.hstack([x, batch[["label"]].to_numpy()])
        yield pd.DataFrame({"total": [total.tobytes()]})

    # One matrix of fixed size for each of a fixed number of partitions.
    parts = known.where("not later").mapInPandas(equations, "total binary").collect()
    total = sum(np.frombuffer(p.total).reshape(FEATURES + 1, FEATURES + 2) for p in parts)
    weights = np.linalg.solve(total[:, :-1] + PENALTY * np.eye(FEATURES + 1), total[:, -1])

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"label": batch["label"].astype(float), "raw": features(np.stack(batch["stats"])) @ weights})

    rest = known.where("later").mapInPandas(raw, "label double, raw double")
    steps = IsotonicRegression(labelCol="label").fit(rest.select("label", array_to_vector(F.array("raw")).alias("features")))
    at, level = np.array(steps.boundaries), np.array(steps.predictions)

    def score(stats: np.ndarray) -> np.ndarray:
        value = features(stats) @ weights
        # A little of the uncalibrated value keeps the order among equal steps.
        return np.clip(0.99 * np.interp(value, at, level) + 0.01 * np.clip(value, 0, 1), 0, 1) if len(at) else np.clip(value, 0, 1)

    return score


def scored(docs: DataFrame, keep: str, score: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The column `keep` of each row and the score of its text; null and empty texts are scored too."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({keep: batch[keep], "score": score(np.array([statistics(t) for t in batch["text"]]))})

    kind = docs.schema[keep].dataType.simpleString()
    return docs.select(keep, "text").mapInPandas(apply, f"{keep} {kind}, score double")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least `threshold`, in their own columns; repeated rows are judged alike."""
    score = train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    judge = F.pandas_udf(lambda texts: pd.Series(score(np.array([statistics(t) for t in texts]).reshape(len(texts), -1))), "double")
    return docs.where(judge("text") >= threshold)


def held_out(doc_id: str = "doc_id"):
    """The fifth of all documents that is kept for measuring and never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return scored(docs, "doc_id", train(docs, labels)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
