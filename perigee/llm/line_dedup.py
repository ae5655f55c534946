"""Removal of line runs that an earlier document, or the same one, already holds.

A run is a stretch of consecutive lines, blank ones skipped, that reaches
`min_words` words.  Prefix doubling names the runs that start at each line: the name
of 2 * n lines is made of the names of its two halves, so equal names mark an
interval of the corpus's suffix array whose common prefix is at least that long.
Every run of such an interval but the first in (doc_id, line) order is deleted.  Where
a run overlaps that first one, only its lines beyond the first one go.
For each line, the shortest long-enough run that starts there and the one that ends
there are compared.  Any line of a longer repeat lies in one of these that stays
within the repeat, so longer repeats go whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.common import stored, table

MIN_WORDS = 10
# Documents with deleted lines, and such lines, up to which their list goes to every task.
BROADCAST_ROWS = 500_000
BROADCAST_LINES = 4_000_000


def _words(line: Column) -> Column:
    return F.regexp_count(line, F.lit(r"\S+"))


def _lines_needed(counts: Column, min_words: int) -> Column:
    """For each line's word count, how many lines from there reach `min_words`; null where the text ends before."""
    def add(a: Column, words: Column) -> Column:
        return F.when(a.words >= min_words, a).otherwise(F.struct((a.words + words).alias("words"), (a.lines + 1).alias("lines")))

    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
    return F.transform(counts, lambda words, i: F.when(words >= min_words, 1).otherwise(
        F.aggregate(F.slice(counts, i + 1, min_words), start, add, lambda a: F.when(a.words >= min_words, a.lines))))


def _doubled(names: str, lines: int) -> Column:
    """Names of runs of twice as many `lines` as `names` stand for."""
    return F.transform(names, lambda name, i: F.xxhash64(name, F.get(names, i + lines)))


def line_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The shortest long-enough runs from and up to each line: doc_id, version, first, last (line numbers), name."""
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line")))
    runs = (
        docs.select("doc_id", F.xxhash64("text").alias("version"), F.filter(numbered, lambda x: x.line != "").alias("lines"))
        .select("doc_id", "version", F.col("lines.at").alias("at"),
                F.transform("lines", lambda x: _words(x.line)).alias("words"),
                F.transform("lines", lambda x: F.xxhash64(x.line)).alias("name0"))
        .withColumn("backwards", F.reverse("words"))
        .withColumn("need", _lines_needed(F.col("words"), min_words))
        .withColumn("need_before", F.reverse(_lines_needed(F.col("backwards"), min_words)))
    )
    levels = min_words.bit_length()
    for k in range(1, levels):
        runs = runs.withColumn(f"name{k}", _doubled(f"name{k - 1}", 2 ** (k - 1)))

    def span(first: Column, need: Column) -> Column:
        return F.struct(first.alias("first"), need.alias("need"))

    def run(at: Column) -> Column:
        # Two overlapping runs of 2 ** k lines cover any length from there to twice that.
        name = F.lit(None).cast("long")
        for k in range(levels):
            name = F.when(at.need >= 2**k, F.xxhash64(at.need, F.get(f"name{k}", at.first), F.get(f"name{k}", at.first + at.need - 2**k))).otherwise(name)
        return F.struct(F.get("at", at.first).alias("first"), F.get("at", at.first + at.need - 1).alias("last"), name.alias("name"))

    # Later levels take precedence, so the chain above ends with the longest name that fits.
    starting = F.transform("need", lambda need, i: F.when(need.isNotNull(), span(i, need)))
    # A run up to a line is new unless it is also the shortest from its first line.
    ending = F.transform("need_before", lambda need, i: F.when(F.get("need", i - need + 1) < need, span(i - need + 1, need)))
    spans = F.array_compact(F.concat(starting, ending))
    return runs.select("doc_id", "version", F.explode(F.transform(spans, run)).alias("run")).select("doc_id", "version", "run.*")


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Line numbers to delete, sorted: doc_id, version (hash of the text), lines."""
    runs = stored(line_runs(docs, min_words))
    place = F.struct("doc_id", "version", "first", "last")
    first = stored(runs.groupBy("name").agg(F.min(place).alias("kept"), F.max(place).alias("other")).where("kept <> other").select("name", "kept"))
    same_text = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("version") == F.col("kept.version"))
    return (
        runs.join(first, "name").where(place != F.col("kept"))
        .select("doc_id", "version", F.when(same_text, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first")).alias("first"), "last")
        .select("doc_id", "version", F.explode(F.sequence("first", "last")).alias("line"))
        .groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("line")).alias("lines"))
    )


def deduplicate_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with later copies of line runs deleted; the columns stay as they are.

    A document that loses all its words is dropped: everything it said stands in an
    earlier one.  Null and blank texts stay.  Rows that repeat both doc_id and text
    count as one document and keep the same lines.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_version"))
    copies = stored(later_copies(docs, min_words))
    listed = copies.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.size("lines")), F.lit(0)).alias("lines")).first()
    if listed["rows"] <= BROADCAST_ROWS and listed["lines"] <= BROADCAST_LINES:
        # The texts then stay where they are.
        copies = F.broadcast(copies)
    lines = F.split("row.text", "\n")
    edges = F.concat(F.array(F.lit(-1)), F.col("lines"), F.array(F.size(lines)))
    kept = F.flatten(F.transform(F.slice(edges, 1, F.size("lines") + 1), lambda cut, i: F.slice(lines, cut + 2, F.get(edges, i + 1) - cut - 1)))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    joined = rows.join(copies, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_version") == F.col("version")), "left")
    return (
        joined.select(F.col("row").withField("text", text).alias("row"), "lines")
        .where(F.col("lines").isNull() | (F.trim(F.replace("row.text", F.lit("\n"), F.lit(""))) != ""))
        .select("row.*")
    )


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicate_lines(table(spark, folder, "documents"))
