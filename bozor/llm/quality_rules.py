"""Quality rules: a table of thresholds turned into one projection of built-in expressions.

``THRESHOLDS`` names a measure, the least and the most it may be, and from how
many words on the rule holds. Adding a rule adds a row, not code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.sources.tables import table_path

# Frequent short words of English, French, German and Spanish.
STOP_WORD_LANGUAGES = ["en", "fr", "de", "es"]
STOP_WORDS = (
    "the of and to in is that it for on with as by this be are was from at or "
    "le la les de des du un une et est dans que qui pour par sur au avec "
    "der die das und von den mit ein eine zu ist im auf nicht sich dem für "
    "el los las en una por con para se su como del al es lo"
).split()

# measure, least, most, from this number of words on. The share of stop words counts only where the list can fit.
THRESHOLDS: list[tuple[str, float | None, float | None, int]] = [
    ("mean_word_chars", 2.0, 25.0, 50),
    ("symbols_per_word", None, 0.3, 0),
    ("stop_word_share", 0.02, None, 50),
    ("dup_line_share", None, 0.5, 0),
    ("bullet_line_share", None, 0.9, 50),
]

GAP = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
MOST_REPEATED = 0.5


def held_once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The words of a text: maximal runs without blanks, tabs or line breaks. Null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds more than once.

    Windows are sorted by hash with their positions; neighbours that agree are
    repeats. Each repeat adds the words that the repeat before it doesn't cover.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(ordered: Column) -> Column:
        same = lambda x, i: (x["h"] == F.get(ordered, i)["h"]).eqNullSafe(True)
        twice = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return held_once(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda at, k: F.least(F.coalesce(F.get(p, k + 1) - at, F.lit(3)), F.lit(3))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    placed = lambda w: F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return held_once(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            held_once(F.sort_array(placed(w)), covered)
        ),
    )


def measures(text: Column) -> Column:
    """A struct of the counts that the rules use, from one pass of splitting each text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    line_counts = held_once(
        lines,
        lambda x: F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
            F.size(F.filter(x, lambda y: y.rlike(r"^[\x20\x09-\x0D]*[-*•·][\x20\x09]"))).alias("n_bullets"),
        ),
    )
    return held_once(
        words_of(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
            repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"),
            F.length(F.regexp_replace(text, r"[\P{L}\p{IsLatin}]+", "")).alias("n_other_letters"),
            line_counts.alias("lines"),
        ),
    )


def _within(thresholds, values: dict[str, Column], n_words: Column) -> Column:
    verdict = F.lit(True)
    for name, least, most, since in thresholds:
        fits = F.lit(True)
        if least is not None:
            fits = fits & (values[name] >= least)
        if most is not None:
            fits = fits & (values[name] <= most)
        verdict = verdict & (fits | (n_words < since))
    return verdict


def judge_quality(docs: DataFrame, thresholds=None) -> DataFrame:
    """One row per document: its counts, the verdict of the base rules, and whether it is kept.

    The base rules refuse texts of fewer than 50 words and texts in which more
    than half of the words lie in repeated three-word windows. Null, empty and
    blank texts count as 0 everywhere and are refused. A share of stop words is
    asked only of texts in Latin script, and not where a column ``lang`` names a
    language without a list. Other columns are not read.
    """
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    thresholds = THRESHOLDS if thresholds is None else thresholds
    m = docs.select("doc_id", lang.alias("lang"), measures(F.col("text").cast("string")).alias("m")).select(
        "doc_id",
        (F.coalesce(F.col("lang").isin(STOP_WORD_LANGUAGES), F.lit(True)) & (2 * F.col("m.n_other_letters") <= F.col("m.word_chars"))).alias("has_list"),
        *[F.col(f"m.{c}").cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols")],
        *[F.col(f"m.lines.{c}").cast("long").alias(c) for c in ("n_dup_lines", "n_lines", "n_bullets")],
        *[F.col(f"m.{c}").cast("long").alias(c) for c in ("n_repeat_words", "n_stop_words")],
    )
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    values = {
        "mean_word_chars": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.when(F.col("has_list"), F.col("n_stop_words") / words).otherwise(F.lit(1.0)),
        "dup_line_share": F.col("n_dup_lines") / lines,
        "bullet_line_share": F.col("n_bullets") / lines,
    }
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return m.withColumn("base_failed", failed).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & _within(thresholds, values, F.col("n_words"))).alias("kept"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdicts of every stored document."""
    return judge_quality(spark.read.parquet(table_path(root, "documents")))
