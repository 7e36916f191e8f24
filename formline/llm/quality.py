"""Quality rules: text measures compared with a table of thresholds, all in Spark expressions.

Every document is judged on its own, in one pass without a shuffle. A null text has no
words. Documents fail when they are very short or mostly repeat themselves, and else when a
measure leaves the range that ``THRESHOLDS`` gives for it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm.words import SPACES, once, words

SYMBOLS = "#*$%&|<>"

#: Bits that hold a word's place in its text while windows are sorted: texts of up to 2^30 words.
POSITION_BITS = 30

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "as", "was", "on", "are", "be", "this",
    "der", "die", "das", "und", "von", "zu", "mit", "den", "ein", "eine", "ist", "im", "für", "auf", "dem", "nicht",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "en", "que", "est", "dans", "par", "pour", "au",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "su", "para", "al", "lo", "como",
)

#: (measure, least, most): a document is kept while each measure lies in its range; None is no limit.
THRESHOLDS = (
    ("mean_word_length", 2.0, 20.0),
    ("symbols_per_word", None, 1.0),
    ("stop_word_share", 0.02, None),
    ("dup_line_share", None, 0.5),
)


def repeated_words(tokens: Column, width: int = 3) -> Column:
    """Words that lie in a window of ``width`` words found at least twice in the text."""

    def windows(h: Column) -> Column:
        inside = F.slice(h, 1, F.greatest(F.size(h) - (width - 1), F.lit(0)))
        return F.transform(inside, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, width)]))

    def alike(w: Column) -> Column:
        """Windows whose leading hash bits occur twice: few, and all that repeat are among them."""
        marked = F.transform(w, lambda x, i: x.bitwiseAND(F.lit(-1 << POSITION_BITS)).bitwiseOR(i.cast("long")))
        lead = lambda x: F.shiftright(x, POSITION_BITS)
        near = lambda m: F.filter(m, lambda x, i: (lead(x) == lead(F.get(m, i - 1))) | (lead(x) == lead(F.get(m, i + 1))))
        place = lambda x: x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
        return F.transform(once(F.sort_array(marked), near), lambda x: F.struct(F.get(w, place(x)).alias("h"), place(x).alias("i")))

    def covered(s: Column) -> Column:
        repeats = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))
        starts = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        gaps = lambda p: F.transform(p, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(p, i + 1) - x, F.lit(width))))
        return F.aggregate(once(starts, gaps), F.lit(0).cast("long"), lambda total, x: total + x)

    def count(w: Column) -> Column:
        none = F.size(F.array_distinct(w)) == F.size(w)
        return F.when(none, F.lit(0).cast("long")).otherwise(once(F.sort_array(alike(w)), covered))

    return once(F.transform(tokens, lambda x: F.xxhash64(x)), lambda h: once(windows(h), count))


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts and ratios of every text; columns of the same names are replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    held = docs.withColumns({"_words": words(body), "_lines": F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")})
    counted = held.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.size(F.split(body, f"[{SYMBOLS}]")) - 1).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
        "n_stop_words": F.size(F.filter("_words", lambda x: F.lower(x).isin(*STOP_WORDS))).cast("long"),
    }).drop("_words", "_lines")
    per_word = lambda c: F.try_divide(F.col(c), F.col("n_words"))
    return counted.withColumns({
        "mean_word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "stop_word_share": per_word("n_stop_words"),
        "dup_line_share": F.try_divide(F.col("n_dup_lines"), F.col("n_lines")),
    })


def within(thresholds: Iterable[tuple[str, float | None, float | None]]) -> Column:
    """One condition from a table of ranges; a measure that is null (no words) passes."""
    passed = F.lit(True)
    for name, least, most in thresholds:
        value = F.col(name)
        if least is not None:
            passed = passed & F.coalesce(value >= least, F.lit(True))
        if most is not None:
            passed = passed & F.coalesce(value <= most, F.lit(True))
    return passed


def judge(docs: DataFrame, thresholds=THRESHOLDS, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add the measures, ``base_failed`` (too short or too repetitive) and ``kept``."""
    measured = measures(docs)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & within(thresholds))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).drop("text")
