"""Exact ranked search: the documents that score highest for each query text.

A document is a sparse vector of term weights that depend on its length and on how
often it uses a term, and its score for a query is an inner product.  Each task puts
its documents into ball trees: a node knows the centre of its documents and the
largest distance from it, which bounds every score below the node.  Nodes are visited
from the highest bound down, and a query is done with a tree once no bound reaches
its worst result so far.  The bounds are floating-point numbers, raised by more than
their rounding error; the scores themselves are integers and exact.

Queries are taken in blocks of bounded size, and vectors hold only the terms of the
block's queries, as all others add nothing to a score.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from perigee.llm.common import stored, table

RESULTS = 10
# Text of the queries that are answered in one pass over the documents.
BLOCK_BYTES = 1_000_000
TREE_DOCUMENTS = 8192
LEAF_DOCUMENTS = 128
SLICE_BYTES = 1 << 20
# More than the rounding error of any sum here, relative to the size of its terms.
ROUNDING = 1e-9

# Letters and digits of ASCII, in lower case, and all bytes of other characters form terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_slices(text: bytes | None) -> Iterator[list[bytes]]:
    """All terms of a text in order, a bounded slice at a time."""
    text = (text or b"").translate(_TERM_BYTES)
    start = 0
    while start < len(text):
        end = text.find(b" ", start + SLICE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _lists(rows: list[list[int]]) -> pa.Array:
    return pa.array(rows, pa.list_(pa.int32()))


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per document with terms: doc_id, length (all its terms), terms (numbers of the known ones), counts."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                length, found = 0, Counter()
                for words in term_slices(text.as_py()):
                    length += len(words)
                    found.update(map(number, words))
                found.pop(None, None)
                lengths.append(length)
                terms.append(list(found))
                counts.append(list(found.values()))
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), _lists(terms), _lists(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "terms", "counts"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, length long, terms array<int>, counts array<int>"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(count, schema).where("length > 0")


class BallTree:
    """Documents in nested balls.  `sizes` terms belong to each document, one document after the other."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, weights: np.ndarray):
        self.weights = weights
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple] = {}
        self._add(ids, sizes, terms, values)
        self.centres = np.array(self.centres)
        self.radii = np.array(self.radii)

    def _add(self, ids, sizes, terms, values) -> int:
        node = len(self.centres)
        starts = np.cumsum(sizes) - sizes
        places = self.weights[terms] * values.astype(np.float64)

        def products(vector: np.ndarray) -> np.ndarray:
            return np.add.reduceat(places * vector[terms], starts)

        def single(at: int) -> np.ndarray:
            vector = np.zeros(len(self.weights))
            own = slice(starts[at], starts[at] + sizes[at])
            vector[terms[own]] = places[own]
            return vector

        squares = np.add.reduceat(places**2, starts)
        centre = np.bincount(terms, places, len(self.weights)) / len(ids)
        # All places are positive, so these sums bound their own rounding errors.
        distances = squares - 2 * products(centre) + centre @ centre
        slack = ROUNDING * (squares.max() + centre @ centre) * 4
        self.centres.append(centre)
        self.radii.append(math.sqrt(max(distances.max(), 0.0) + slack))
        self.children.append(None)
        if len(ids) <= LEAF_DOCUMENTS:
            self.leaves[node] = (ids, starts, terms, values)
            return node
        one = single(int(distances.argmax()))
        to_one = products(one)
        other = single(int((squares - 2 * to_one).argmax()))
        # Half of the documents lie nearer to one of two distant ones.
        near = np.zeros(len(ids), dtype=bool)
        near[np.argsort(products(other) - to_one, kind="stable")[: len(ids) // 2]] = True
        entries = np.repeat(near, sizes)
        self.children[node] = tuple(self._add(ids[s], sizes[s], terms[e], values[e]) for s, e in ((near, entries), (~near, ~entries)))
        return node

    def search(self, terms: np.ndarray, counts: np.ndarray, best: list[tuple[int, int]], results: int) -> list[tuple[int, int]]:
        """`best`, pairs of negative score and document in ascending order, with better ones of this tree."""
        bounds = self.centres[:, terms] @ counts + math.sqrt(counts @ counts) * self.radii
        bounds = bounds * (1 + 4 * ROUNDING) + 1
        query = np.zeros(len(self.weights), dtype=np.int64)
        query[terms] = counts * self.weights[terms]
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            least = -best[-1][0] if len(best) == results else 1
            if -bound < least:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            ids, starts, entries, values = self.leaves[node]
            scores = np.add.reduceat(query[entries] * values, starts)
            good = np.flatnonzero(scores >= least)
            if len(good):
                best = sorted(best + list(zip((-scores[good]).tolist(), ids[good].tolist())))[:results]
        return best


def _search_block(docs: DataFrame, items: list[Row], results: int, id_type: str) -> DataFrame:
    queries = [Counter(word for words in term_slices(bytes(item.text)) for word in words) if item.text else Counter() for item in items]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*queries)))}
    counted = stored(term_counts(docs, vocabulary))
    total = counted.agg(F.count("*").alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    # One row per term of the block.
    frequency = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for row in frequency:
        weights[row["term"]] = math.floor(1000 * math.log((2 * total.documents + 2) / (2 * row["count"] + 1)))
    asked = [
        (item.item_id, np.array([vocabulary[w] for w in query], dtype=np.int64), np.array(list(query.values()), dtype=np.int64))
        for item, query in zip(items, queries) if query
    ]
    shared = docs.sparkSession.sparkContext.broadcast((weights, asked))
    documents, all_terms = int(total.documents), int(total.terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, asked = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_DOCUMENTS):
                part = batch.slice(start, TREE_DOCUMENTS)
                terms, counts = part.column("terms"), part.column("counts")
                sizes = np.diff(terms.offsets.to_numpy())
                length = part.column("length").to_numpy()
                times = counts.flatten().to_numpy().astype(np.int64)
                spread = 25 + (75 * length * documents) // all_terms
                values = (1_000_000_000 * times) // (1000 * times + 8 * np.repeat(spread, sizes))
                tree = BallTree(part.column("doc_id").to_numpy(), sizes, terms.flatten().to_numpy(), values, weights)
                best = [tree.search(terms, counts, found, results) for (_, terms, counts), found in zip(asked, best)]
        rows = [(i, item[0], doc, -score) for i, (item, found) in enumerate(zip(asked, best)) for score, doc in found]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    arrow = {"int": pa.int32(), "bigint": pa.int64()}.get(id_type, pa.string())
    schema = pa.schema([("item_no", pa.int32()), ("item_id", arrow), ("doc_id", pa.int64()), ("score", pa.int64())])
    found = counted.where("size(terms) > 0").mapInArrow(search, f"item_no int, item_id {id_type}, doc_id long, score long")
    order = Window.partitionBy("item_no").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= results)
    return stored(ranked.select("item_id", "rank", "doc_id", "score"))


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    block, size = [], 0
    for item in items.select("item_id", F.col("text").cast("binary").alias("text")).distinct().toLocalIterator():
        if block and size + len(item.text or b"") > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text or b"")
    yield block


def top_documents(docs: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """The `results` best documents for each item: item_id, rank from 1, doc_id, score.

    Only scores above 0 count, and equal ones rank by doc_id.  An item without terms,
    a null text included, gives no rows, and so does a null or empty document.  Repeated
    rows of items are answered once; different texts under one item_id each get their
    own ranks.  Repeated documents each take a rank.  Texts are read whole.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    return reduce(DataFrame.union, [_search_block(docs, block, results, id_type) for block in _blocks(items)])


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return top_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
