"""Joins that equality can't express: the latest earlier row, the best partner, and nearly equal names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bozor.session import checkpoint_root


def latest_before(left: DataFrame, right: DataFrame, key: str, moment: str, span: int) -> DataFrame:
    """``left`` with ``latest``: the other columns of the last ``right`` row of its key at or before its moment.

    `moment` is a number in both tables, and `right` holds a key and moment
    once. Time is cut into spans of length `span`. A row looks back within its
    own span; what an earlier span ended with is carried over from one row for
    each span, so no task sorts all rows of a busy key. Null without such a row.
    """
    value = F.struct(F.col(moment).alias("_at"), *[c for c in right.columns if c != key])
    known = right.select(key, moment, F.lit(None).cast(left.schema).alias("_row"), value.alias("_seen"))
    asked = left.select(key, moment, F.struct(*left.columns).alias("_row"), F.lit(None).cast(known.schema["_seen"].dataType).alias("_seen"))
    events = known.union(asked).withColumn("_span", F.floor(F.col(moment) / span))
    so_far = Window.partitionBy(key, "_span").orderBy(moment, F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    ends = events.groupBy(key, "_span").agg(F.max("_seen").alias("_end"))
    carried = ends.select(key, "_span", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    seen = events.withColumn("_now", F.last("_seen", ignorenulls=True).over(so_far)).filter(F.col("_row").isNotNull())
    found = seen.join(carried, [key, "_span"]).select("_row.*", F.coalesce("_now", "_carried").alias("latest"))
    return found.withColumn("latest", F.col("latest").dropFields("_at"))


def best_partners(pairs: DataFrame, left: str, right: str, order: list[str]) -> DataFrame:
    """One-to-one pairs, taken by `order` (smallest first) as long as both sides are still free.

    `order` must tell all pairs apart. In each round every side names its best
    pair, and pairs that both sides name are taken: no other pair could take
    them later. So a round settles pairs all over the table at once. Each round
    is checkpointed.
    """
    checkpoint_root(pairs.sparkSession)
    rank = F.struct(*order)
    open_pairs, taken = pairs.checkpoint(), pairs.limit(0)
    while not open_pairs.isEmpty():
        best = lambda side, name: open_pairs.groupBy(side).agg(F.min(rank).alias(name))
        named = open_pairs.join(best(left, "_left"), left).join(best(right, "_right"), right)
        chosen = named.filter((rank == F.col("_left")) & (rank == F.col("_right"))).select(*pairs.columns).checkpoint()
        taken = taken.union(chosen)
        rest = open_pairs.join(chosen.select(left), left, "left_anti").join(chosen.select(right), right, "left_anti")
        open_pairs = rest.checkpoint()
    return taken


def nearly_equal(names: DataFrame, column: str, edits: int, same: Column) -> DataFrame:
    """(a, b): every two different values of `column` that `edits` insertions, deletions or replacements turn into each other.

    `same` is an expression over the value that both must share. A text is cut
    into one part more than there are edits, so at least one part of the shorter
    text stands unchanged in the longer one, shifted by `edits` places at most.
    Texts meet only on such a part, never all with all.
    """
    parts = edits + 1
    text, size = F.col(column), F.length(column)
    texts = names.select(column).distinct().withColumn("_same", same).filter(text != "")
    start = lambda length, i: F.floor(length * i / parts).cast("int")
    part = lambda text, at, length, i: F.xxhash64(
        "_same", length, F.lit(i), F.substring(text, at + 1, start(length, i + 1) - start(length, i))
    )
    held = texts.select(
        text.alias("a"), F.explode(F.array(*[part(text, start(size, i), size, i) for i in range(parts)])).alias("_part")
    )
    # The longer text looks for every part of a shorter one at each place that the edits allow.
    places = [
        F.when((size > shorter) & (start(size - shorter, i) + shift >= 0), part(text, start(size - shorter, i) + shift, size - shorter, i))
        for shorter in range(edits + 1) for i in range(parts) for shift in range(-edits, edits + 1)
    ]
    sought = texts.select(text.alias("b"), F.explode(F.array_distinct(F.array_compact(F.array(*places)))).alias("_part"))
    met = held.join(sought, "_part").filter((F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b"))))
    close = F.levenshtein("a", "b", edits)
    return met.filter((close >= 0) & (close <= edits)).select("a", "b").distinct()
