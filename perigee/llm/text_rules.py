"""Quality rules for documents: simple counts, then a comparison with what their language looks like.

The corpus itself gives the references: for each language, how often its characters
fall into a few classes and how often its small, common words occur.  A document whose
histograms are far from those of its language, by Jensen-Shannon distance, is
rejected: lists of fragments, text in capitals, words mixed with symbols.  Short texts
vary by chance, so the distance allowed grows as a histogram rests on fewer counts,
and a histogram under a minimum is not judged at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.common import stored, table

MIN_WORDS = 50
REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
MARKS = ".,;:!?'\"()-"
# The sixteen words or so that prose of each language can hardly do without.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on", "with", "as", "be", "by"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "nicht"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"],
    "it": ["di", "e", "il", "la", "che", "in", "a", "per", "un", "del", "non", "una", "i", "le", "con", "si"],
    "pt": ["de", "a", "o", "que", "e", "do", "da", "em", "um", "para", "é", "com", "não", "uma", "os", "no"],
    "nl": ["de", "van", "het", "een", "en", "in", "is", "dat", "op", "te", "met", "voor", "zijn", "niet", "aan", "er"],
}
# Largest distances allowed between long texts and their language.
CHARACTER_DISTANCE = 0.15
WORD_DISTANCE = 0.2
MIN_CHARACTERS = 200
MIN_COMMON = 100

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SPACE = r"[\x20\x09-\x0D]"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), 0)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{_SPACE}+"), "")


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows of three words that the text holds twice or more."""
    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    def repeated(windows: Column) -> Column:
        at = F.transform(windows, lambda name, i: F.struct(name.alias("name"), i.alias("at")))
        return _let(F.sort_array(at), lambda order: _let(
            F.sort_array(F.transform(
                F.filter(order, lambda x, i: (F.get(order, i + 1)["name"] == x["name"]) | ((i > 0) & (F.get(order, i - 1)["name"] == x["name"]))),
                lambda x: x["at"])),
            covered))

    def windows(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)))

    return _let(_let(words, windows), lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), repeated(found)).otherwise(0))


def _without(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def _one_of(characters: str) -> str:
    return "[" + "".join(f"\\{c}" for c in characters) + "]"


def base_measures(docs: DataFrame) -> DataFrame:
    """`docs` with the counts that need no reference, and `classes`, the characters in each class.

    The classes are capitals, other letters, digits, white space, punctuation and the rest.
    """
    text = F.coalesce("text", F.lit(""))
    # Without its letters a text is short, so the other classes cost little.
    bare = docs.withColumn("_bare", _without(text, r"[\p{L}\p{M}]+"))
    size, left = F.length(text), F.length("_bare")

    def count(pattern: str) -> Column:
        return left - F.length(_without(F.col("_bare"), f"{pattern}+"))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    capitals = size - F.length(_without(text, r"\p{Lu}+"))
    measured = bare.withColumns({
        "_words": _words(text), "_lines": lines, "_capitals": capitals, "_letters": size - left,
        "_space": count(_SPACE), "_digits": count(r"\p{Nd}"), "_marks": count(_one_of(MARKS)), "_symbols": count(_one_of(SYMBOLS)),
    })
    other = left - F.col("_space") - F.col("_digits") - F.col("_marks")
    classes = [F.col("_capitals"), F.col("_letters") - F.col("_capitals"), F.col("_digits"), F.col("_space"), F.col("_marks"), other]
    return measured.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": (size - F.col("_space")).cast("long"), "n_symbols": F.col("_symbols").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words")).cast("long"), "classes": F.array(*[c.cast("long") for c in classes]),
    })


def _common_counts(words: Column, lang: Column, common: dict[str, list[str]]) -> Column:
    """How often each common word of the language occurs, then all other words together; null without a list."""
    lists = F.create_map(*[F.lit(x) if isinstance(x, str) else F.array(*map(F.lit, x)) for pair in common.items() for x in pair])

    def count(listed: Column) -> Column:
        return _let(F.filter(words, lambda word: F.array_contains(listed, word)), lambda found: F.concat(
            F.transform(listed, lambda word: F.size(F.filter(found, lambda x: x == word)).cast("long")),
            F.array((F.size(words) - F.size(found)).cast("long"))))

    return _let(F.element_at(lists, lang), lambda listed: F.when(listed.isNotNull(), count(listed)))


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda total, x: total + x)


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms of the same cells, from 0 (alike) to 1; null if one is empty."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def distance(totals: Column) -> Column:
        terms = F.zip_with(counts, reference, lambda x, y: part(x / totals["x"], y / totals["y"]) + part(y / totals["y"], x / totals["x"]))
        return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x), F.lit(0.0)) / 2)

    totals = F.struct(_total(counts).alias("x"), _total(reference).alias("y"))
    return _let(totals, lambda t: F.when((t["x"] > 0) & (t["y"] > 0), distance(t)))


def _is_far(counts: Column, reference: Column, allowed: float, least: int) -> Column:
    """Whether a histogram of at least `least` counts is farther from the reference than chance explains."""
    # The squared distance to expect between a reference and a sample of n counts from it.
    chance = F.size(counts) / (8 * F.log(F.lit(2.0)) * _total(counts))
    return F.coalesce((_total(counts) >= least) & (F.pow(divergence(counts, reference), 2) > allowed**2 + chance), F.lit(False))


def _compared(measured: DataFrame, likely: Column, cells: int) -> DataFrame:
    """`measured` with the distances to its language, as the `likely` documents write it, and `far`."""
    # Sums by cell: as many rows as there are languages.
    sums = [F.array(*[F.coalesce(F.sum(F.get(name, i)), F.lit(0)) for i in range(n)]).alias(f"{name}_of_lang") for name, n in (("classes", 6), ("common", cells))]
    references = measured.where(likely).groupBy("lang").agg(*sums).withColumnRenamed("lang", "_lang")
    joined = measured.join(references, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    common = F.slice("common_of_lang", 1, F.size("common"))
    far = (
        _is_far(F.col("classes"), F.col("classes_of_lang"), CHARACTER_DISTANCE, MIN_CHARACTERS)
        | _is_far(F.col("common"), common, WORD_DISTANCE, MIN_COMMON)
    )
    return joined.select(
        *measured.columns, far.alias("far"),
        divergence(F.col("classes"), F.col("classes_of_lang")).alias("character_distance"), divergence(F.col("common"), common).alias("word_distance"),
    )


def judge(docs: DataFrame, common: dict[str, list[str]] = COMMON_WORDS) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, kept, and both distances.

    `lang` names the reference; documents without it share one.  Null and blank texts
    have no words and fail the base rules, as does any text under `MIN_WORDS` words.
    Long texts are read whole.  Repeated rows are judged alike.  A language without a
    list of common words is judged by its characters alone.
    """
    words = base_measures(docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    measured = stored(words.select(
        "doc_id", "lang", *MEASURES, "classes", _common_counts(F.col("_words"), F.col("lang"), common).alias("common"), failed.alias("base_failed")
    ))
    cells = 1 + max(map(len, common.values()))
    # What lies far from all text of its language must not blur the reference.
    first = _compared(measured, ~F.col("base_failed"), cells)
    usual = first.select(*measured.columns, (~F.col("base_failed") & ~F.col("far")).alias("usual"))
    return _compared(usual, F.col("usual"), cells).select(
        "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & ~F.col("far")).alias("kept"), "character_distance", "word_distance"
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    return judge(table(spark, folder, "documents"))
