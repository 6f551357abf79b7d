"""Benchmark passages in documents: exact weighted similarity, sought from each item's rarest shingles.

An item's shingles of five words weigh the more, the fewer items have them. A
window that holds a given share of an item's weight can't lack all of its
rarest shingles, once these weigh more than what may be missing. So a document
is compared only with items of which it holds such a leading shingle, and no
match is missed. Words that several items open with seldom lead.

Of each document only the shingles that some item has are kept. They are stored
once, with a key for each row, so neither a missing nor a shared ``doc_id``
mixes up texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bozor.llm.quality_rules import held_once
from bozor.llm.scratch import Scratch
from bozor.sources.tables import table_path

SHINGLE = 5
SIMILARITY = 0.8
#: An item table of up to so many shingles (about 50 MB) is sent to every executor; a larger one is joined by shuffle.
BROADCAST_SHINGLES = 1_000_000


def normal_words(text: Column) -> Column:
    """Words of letters, marks and digits in lower case; punctuation and layout don't count."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def shingles(words: Column) -> Column:
    """The hash of each window of five words, in text order. Fewer words are one shingle as a whole."""
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (SHINGLE - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, SHINGLE)]),
    )
    return F.when(F.size(words).between(1, SHINGLE - 1), F.array(F.xxhash64(F.size(words), words))).otherwise(windows)


def weighted_shingles(benchmark: DataFrame, similarity: float) -> DataFrame:
    """(item, item_id, n_words, shingle, weight, total, leads) for each distinct shingle of an item.

    ``leads`` marks the rarest ones, which together weigh more than a match may lack.
    """
    items = (
        benchmark.select("item_id", normal_words(F.col("text").cast("string")).alias("words"))
        .where(F.size("words") > 0)
        .dropDuplicates()
        .select(F.xxhash64("item_id", "words").alias("item"), "item_id", F.size("words").alias("n_words"), shingles(F.col("words")).alias("s"))
    )
    spots = items.select("item", "item_id", "n_words", F.explode(F.array_distinct("s")).alias("shingle"))
    weights = spots.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    whole = Window.partitionBy("item")
    rarer = whole.orderBy(F.desc("weight"), "shingle").rowsBetween(Window.unboundedPreceding, -1)
    return (
        spots.join(weights, "shingle")
        .withColumns({"total": F.sum("weight").over(whole), "_rarer": F.coalesce(F.sum("weight").over(rarer), F.lit(0.0))})
        .withColumn("leads", F.col("_rarer") <= (1 - similarity + 1e-6) * F.col("total"))
        .drop("_rarer")
    )


def best_window(hits: Column, n_words: Column) -> Column:
    """(weight, -first word) of the heaviest window of ``n_words``. ``hits`` holds an item's shingles in text order.

    Some heaviest window starts with a hit: one that doesn't can be moved on to its first hit without loss.
    """
    width = F.greatest(n_words - (SHINGLE - 1), F.lit(1))
    # A shingle that the window holds again later counts there.
    again = lambda h: F.transform(
        h,
        lambda x, i: F.struct(
            x["at"].alias("at"),
            x["weight"].alias("weight"),
            F.get(h, i + F.nullif(F.array_position(F.slice(h["shingle"], i + 2, width), x["shingle"]), F.lit(0)).cast("int"))["at"].alias("next"),
        ),
    )
    weigh = lambda h: F.array_max(
        F.transform(
            h,
            lambda first, i: F.struct(
                F.aggregate(
                    F.slice(h, i + 1, width),
                    F.lit(0.0),
                    lambda sum_, x: sum_
                    + F.when(
                        (x["at"] < first["at"] + width) & (x["next"].isNull() | (x["next"] >= first["at"] + width)), x["weight"]
                    ).otherwise(0.0),
                ).alias("weight"),
                (-first["at"]).alias("back"),
            ),
        )
    )
    return held_once(held_once(hits, again), weigh)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", scratch: Scratch | None = None
) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity) for each item that a document holds.

    ``similarity`` is the share of the item's shingles, weighted by how few
    items have each, that lie in the best window of the item's length;
    ``first_word`` is where the first of them starts. An item of fewer than five
    words can't be told from ordinary text inside a longer one; it matches only
    documents that hold nothing else. Null and empty texts match nothing. Every row is searched by itself; rows that agree in ``key``,
    null included, are then listed once for each item, with their best window.
    ``key`` names the column to list in place of ``doc_id``. Other columns are
    not read.
    """
    scratch = scratch or Scratch(docs.sparkSession, "leaks")
    weighed = scratch.keep(weighted_shingles(benchmark, similarity), "items")
    small = weighed.count() <= BROADCAST_SHINGLES
    sent = F.broadcast if small else lambda df: df

    own = docs.select(F.col(key), F.monotonically_increasing_id().alias("row"), F.col("text").cast("string").alias("text")).select(
        key, "row", F.posexplode(held_once(normal_words(F.col("text")), shingles)).alias("at", "shingle")
    )
    held = (
        own.join(sent(weighed.select("shingle", "weight").distinct()), "shingle")
        .groupBy("row")
        .agg(F.first(key).alias(key), F.sort_array(F.collect_list(F.struct("at", "shingle", "weight"))).alias("hits"))  # no more than the text has words
    )
    held = scratch.keep(held, "hits")

    # A match lies in the stretch of hits around one of its leading shingles: the part that holds it and the parts beside.
    leading = weighed.where("leads").select("shingle", "item", "n_words")
    parts = (
        held.select("row", F.posexplode("hits").alias("i", "hit")).select("row", "i", "hit.shingle")
        .join(sent(leading), "shingle")
        .select("row", "item", "n_words", F.floor(F.col("i") / F.col("n_words")).cast("int").alias("part"))
        .distinct()
        .groupBy("row")
        .agg(F.collect_list(F.struct("item", "n_words", "part")).alias("parts"))
    )
    start = lambda x: F.greatest((x["part"] - 1) * x["n_words"], F.lit(0))
    near = held.join(parts, "row").select(
        "row", key,
        F.explode(
            F.transform("parts", lambda x: F.struct(
                x["item"].alias("item"), F.slice("hits", start(x) + 1, (x["part"] + 2) * x["n_words"] - start(x)).alias("hits")))
        ).alias("p"),
    ).select(key, "p.*")
    wanted = weighed.groupBy("item", "item_id", "n_words", "total").agg(F.collect_list("shingle").alias("wanted"))
    common = F.filter("hits", lambda h: F.array_contains("wanted", h["shingle"]))
    return (
        near.join(sent(wanted), "item")
        .withColumn("best", best_window(common, F.col("n_words")))
        .withColumn("similarity", F.round(F.col("best.weight") / F.col("total"), 9))
        .where(F.col("similarity") >= similarity)
        .groupBy(key, "item_id")
        .agg(F.max(F.struct("similarity", "best.back", "n_words")).alias("best"))
        .select(key, "item_id", (-F.col("best.back")).alias("first_word"), "best.n_words", "best.similarity")
    )


def documents_without_leaks(docs: DataFrame, benchmark: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """The rows of ``docs`` (text, ...) whose text holds no benchmark item, whatever their ``doc_id``."""
    scratch = scratch or Scratch(docs.sparkSession, "leaks")
    stored = scratch.keep(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")
    leaks = find_benchmark_passages(stored, benchmark, key="_row", scratch=scratch)
    return stored.join(leaks.select("_row").distinct(), "_row", "left_anti").drop("_row")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stored documents hold."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return find_benchmark_passages(docs, spark.read.parquet(table_path(root, "benchmark")))
