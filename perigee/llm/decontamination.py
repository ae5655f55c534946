"""Documents that hold benchmark questions, also with other numbers or names.

Words are brought to a template: a number becomes `#`, the unit after it `%`, a
capitalised word within a sentence `@`, any other word its lower case.  Windows of
five template words are joined by hash with those of the benchmark.  Windows with a
`@` are compared in lower case too, so that copies in capitals are found.  Characters
of scripts written without spaces are words of their own.  A document
holds an item when it has at least 80 % of the item's windows and, where the item
has placeholders, each of its values stands for one value throughout the copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perigee.llm.common import stored, table

WINDOW = 5
SHARE = 0.8
BROADCAST_WINDOWS = 1_000_000
# Thai, Lao, Burmese, Khmer, Japanese kana and Chinese characters.
UNSPACED = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
WORD = r"[\p{L}\p{M}]+[.!?:]?|\d+(?:[.,]\d+)*"
# Gives the same words as WORD where a text has no such character, but takes longer.
ANY_WORD = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED}]]+[.!?:]?|\d+(?:[.,]\d+)*|[\p{{L}}\p{{M}}]"
UNITS = [
    "mm", "cm", "m", "km", "inches", "feet", "miles", "g", "kg", "pounds", "tons", "ml", "l", "liters", "litres",
    "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent", "dollars", "euros", "cents",
    "degrees", "km/h", "mph", "watts", "volts",
]


def _template(words: Column) -> Column:
    """Each word as a struct of `form`, what is compared, and `value`, what a placeholder stands for."""
    def typed(word: Column, i: Column) -> Column:
        before = F.get(words, i - 1)
        plain = F.lower(F.rtrim(word, F.lit(".!?:")))
        follows_number = F.substring(before, 1, 1).between("0", "9")
        in_sentence = (i > 0) & ~F.substring(before, -1, 1).isin(".", "!", "?", ":")
        head = F.substring(word, 1, 1)
        return (
            F.when(head.between("0", "9"), "#")
            .when(follows_number & plain.isin(UNITS), "%")
            .when((head != F.lower(head)) & in_sentence, "@")
            .otherwise(plain)
        )

    return F.transform(words, typed)


def _with_words(texts: DataFrame) -> DataFrame:
    words = F.when(F.rlike("text", F.lit(f"[{UNSPACED}]")), F.regexp_extract_all("text", F.lit(ANY_WORD), F.lit(0))).otherwise(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    return texts.withColumn("words", words).withColumn("forms", _template(F.col("words")))


def _window_hashes(window: int) -> tuple[Column, Column]:
    """For the window from each word on, the hash of its template and that with capitalised words in lower case.

    The first is null where the template is all placeholders, the second where no word is capitalised.
    """
    def templated(_: Column, i: Column) -> Column:
        forms = [F.get("forms", i + k) for k in range(window)]
        literal = ~F.lit(True)
        for form in forms:
            literal = literal | ~form.isin("#", "%", "@")
        return F.when(literal, F.xxhash64(*forms))

    def lowered(form: Column, i: Column) -> Column:
        forms = [F.get("forms", i + k) for k in range(window)]
        capital = form == "@"
        for other in forms[1:]:
            capital = capital | (other == "@")
        plain = [F.when(other == "@", F.lower(F.rtrim(F.get("words", i + k), F.lit(".!?:")))).otherwise(other) for k, other in enumerate(forms)]
        return F.when(capital, F.xxhash64(*plain))

    starts = F.slice("forms", 1, F.greatest(F.size("forms") - window + 1, F.lit(0)))
    return F.transform(starts, templated), F.transform(starts, lowered)


def _windows(texts: DataFrame, keys: list[str], window: int) -> DataFrame:
    """Rows of keys, `at`, `part` and `hash` for each window with a word that is no placeholder.

    `part` is the hash of the template.  A window with capitalised words has a second
    row, whose `hash` is that of the words in lower case; `part` is null if it has no other.
    """
    part, lower = _window_hashes(window)
    both = F.arrays_zip(part.alias("part"), lower.alias("lower"))
    rows = _with_words(texts).select(*keys, F.posexplode(both).alias("at", "window")).select(*keys, "at", F.col("window.part").alias("part"), F.col("window.lower").alias("lower"))
    return rows.select(*keys, "at", "part", F.explode(F.array_compact(F.array("part", "lower"))).alias("hash"))


def _candidates(seen: DataFrame, known: DataFrame, sizes: DataFrame, share: float) -> DataFrame:
    """Pairs of doc and item_id that share one of the item's rarest windows.

    An item has so many of these that a document without any falls short of `share`.
    Windows that many items have in common thus add no pairs, unless an item has no others.
    """
    items = known.groupBy("hash").agg(F.countDistinct("item_id").alias("items"))
    parts = known.join(items, "hash").groupBy("item_id", "part").agg(F.max("items").alias("items"))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy("items", "part"))
    rare = parts.withColumn("place", place).join(sizes, "item_id").where(F.col("place") <= F.col("windows") - F.ceil(share * F.col("windows")) + 1)
    return seen.join(known.join(rare, ["item_id", "part"], "left_semi"), "hash").select("doc", "item_id").distinct()


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: float = SHARE) -> DataFrame:
    """Pairs of a document and an item it holds: doc_id, version, item_id, share.

    `version` is the hash of the text.  Items with under `window` words are too
    short to recognise and match nothing, as do null and empty texts.  Repeated
    rows count once; a null doc_id is an id like any other.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    parts = stored(_windows(items, ["item_id"], window).where("part is not null"))
    sizes = parts.groupBy("item_id").agg(F.countDistinct("part").alias("windows"))
    known = stored(parts.select("item_id", "part", "hash").distinct())
    # The distinct windows are what a document is compared with: broadcast while they are few.
    hashes = known.select("hash").distinct()
    if known.count() <= BROADCAST_WINDOWS:
        hashes = F.broadcast(hashes)
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc"), "text")
    windows = _with_words(texts).select("doc", F.explode(F.array_compact(F.concat(*_window_hashes(window)))).alias("hash"))
    seen = stored(windows.join(hashes, "hash", "left_semi").distinct())
    found = stored(
        _candidates(seen, known, sizes, share).join(known, "item_id").join(seen, ["doc", "hash"])
        .groupBy("doc", "item_id").agg(F.countDistinct("part").alias("found"))
        .join(sizes, "item_id").where(F.col("found") >= share * F.col("windows"))
        .select("doc", "item_id", (F.col("found") / F.col("windows")).alias("share"))
    )
    held = found.join(_inconsistent(texts, items, parts, found, window, share), ["doc", "item_id"], "left_anti")
    return held.select("doc.doc_id", "doc.version", "item_id", "share")


def _inconsistent(texts: DataFrame, items: DataFrame, parts: DataFrame, found: DataFrame, window: int, share: float) -> DataFrame:
    """Pairs of `found` whose placeholders do not stand for one value each.

    A placeholder's value is read from a matching window around it, so words added or
    left out elsewhere do not matter.  Of several, the one in line with most others counts.
    """
    slots = stored(
        _with_words(items).select("item_id", F.posexplode(F.arrays_zip("words", "forms")).alias("at", "word"))
        .where(F.col("word.forms").isin("#", "%", "@")).select("item_id", F.col("at").alias("slot"), F.lower("word.words").alias("value"))
    )
    suspects = stored(found.join(slots.select("item_id").distinct(), "item_id", "left_semi"))
    texts = texts.join(suspects.select("doc").distinct(), "doc", "left_semi").distinct()
    around = parts.join(slots, "item_id").where(F.col("slot").between(F.col("at"), F.col("at") + window - 1))
    around = around.groupBy("item_id", "at", "hash").agg(F.collect_set(F.struct("slot", "value")).alias("slots")).withColumnRenamed("at", "item_at")
    pair = ["doc", "item_id"]
    values = (
        _windows(texts, ["doc"], window).drop("part").join(around, "hash").join(suspects, pair, "left_semi")
        .withColumn("shift", F.col("at") - F.col("item_at"))
        .withColumn("count", F.count("*").over(Window.partitionBy(*pair, "shift")))
        .select(*pair, "shift", "count", F.explode("slots").alias("slot")).select(*pair, "shift", "count", "slot.*")
        .groupBy(*pair, "slot", "value").agg(F.max_by("shift", F.struct("count", -F.col("shift"))).alias("shift"))
    )
    words = _with_words(texts).select("doc", F.posexplode("words").alias("at", "word"))
    return (
        values.withColumn("at", F.col("slot") + F.col("shift"))
        .join(words, ["doc", "at"])
        .groupBy(*pair, "value").agg(F.countDistinct(F.lower(F.rtrim("word", F.lit(".!?:")))).alias("stands_for"))
        .groupBy(*pair).agg(F.avg((F.col("stands_for") == 1).cast("int")).alias("consistent"))
        .where(F.col("consistent") < share)
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, in their own columns."""
    hits = stored(contaminated(docs, benchmark).select("doc_id", "version").distinct())
    return docs.join(hits, docs["doc_id"].eqNullSafe(hits["doc_id"]) & (F.xxhash64(docs["text"]) == hits["version"]), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark")).select("doc_id", "item_id", "share")
