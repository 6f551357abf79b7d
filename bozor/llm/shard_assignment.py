"""Shards of equal size that keep linked documents together: balanced label propagation.

Documents with the same text are linked. They start on shards picked by hash.
In each round the documents of a group move to the shard that holds most of
their group, as far as that shard has room. Members of a group are alike, so
the state is one number for each group and shard it lies on, and a round is a
few aggregations and joins over these. Documents without links fill what is left.

Full shards leave no room to move. Groups that are still split then trade
places: they are laid out one after another over the places that they hold, so
only a group at the end of a shard is split. Every shard gets its exact share
of rows, and shards' ends split fewer groups than there are shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bozor.llm.ranks import running_total
from bozor.llm.scratch import Scratch
from bozor.sources.tables import table_path

SHARDS = 8


def _loads(cells: DataFrame, shards: int) -> list[int]:
    found = {r.shard: r.n for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _laid_out(groups: DataFrame, places: list[int]) -> DataFrame:
    """(group, shard, n) when the groups (group, n) fill the shards' places one after another."""
    ends = [sum(places[: s + 1]) for s in range(len(places))]
    ranked = running_total(groups, [], ["group"], F.col("n"), "start")
    shared = lambda s: F.least(F.col("start") + F.col("n"), F.lit(ends[s])) - F.greatest("start", F.lit(ends[s] - places[s]))
    parts = F.array(*[F.struct(F.lit(s).alias("shard"), shared(s).cast("long").alias("n")) for s in range(len(places))])
    return ranked.select("group", F.explode(F.filter(parts, lambda p: p["n"] > 0)).alias("p")).select("group", "p.*")


def trade_places(cells: DataFrame, shards: int, scratch: Scratch) -> DataFrame:
    """Gather the split groups on the places that they hold together, if that splits fewer."""
    split = cells.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("parts")).where("parts > 1")
    split = scratch.keep(split, "split")
    if (split.agg(F.sum(F.col("parts") - 1)).first()[0] or 0) < shards:
        return cells
    held = _loads(cells.join(split.select("group"), "group"), shards)
    whole = cells.join(split.select("group"), "group", "left_anti").select("group", "shard", "n")
    return scratch.keep(whole.unionByName(_laid_out(split.select("group", "n"), held)), "cells")


def propagate_groups(cells: DataFrame, room: list[int], scratch: Scratch) -> DataFrame:
    """Gather groups on few shards. ``cells`` holds (group, shard, n); ``room`` the rows each shard may hold."""
    shards = len(room)
    while True:  # each move gathers a group further, so moves come to an end
        free = [max(0, r - n) for r, n in zip(room, _loads(cells, shards), strict=True)]
        free_of = lambda column, free=free: F.array(*[F.lit(n).cast("long") for n in free])[F.col(column)]
        tie = F.xxhash64("group", "shard")
        # The shard with the most of a group among those with room; smaller parts of the group want to go there.
        target = (
            cells.where(free_of("shard") > 0)
            .groupBy("group")
            .agg(F.max(F.struct("n", tie.alias("tie"), "shard")).alias("to"))
        )
        wishes = (
            cells.withColumn("tie", tie)
            .join(target, "group")
            .where((F.col("shard") != F.col("to.shard")) & (F.struct("n", "tie") < F.struct("to.n", "to.tie")))
            .select("group", "shard", "n", F.col("to.shard").alias("to"))
        )
        wishes = scratch.keep(wishes, "wishes")
        asked = running_total(wishes, ["to"], ["group", "shard"], F.col("n"), "before")
        moves = asked.withColumn("moved", F.least("n", free_of("to") - F.col("before"))).where("moved > 0")
        moves = scratch.keep(moves.select("group", "shard", "to", "moved"), "moves")
        if moves.isEmpty():
            scratch.drop(wishes, moves)
            break
        changed = (
            cells.select("group", "shard", "n")
            .union(moves.select("group", "shard", -F.col("moved")))
            .union(moves.select("group", "to", "moved"))
            .groupBy("group", "shard")
            .agg(F.sum("n").alias("n"))
            .where("n > 0")
        )
        following = scratch.keep(changed, "cells")
        scratch.drop(cells, wishes, moves)
        cells = following
    return cells


def assign_shards(rows: DataFrame, shards: int, scratch: Scratch) -> DataFrame:
    """``rows`` (doc_id, row, group, ...) with shard and slot. ``row`` is unique; rows of one ``group`` are linked."""
    rows = scratch.keep(rows, "rows")
    total = rows.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    counts = rows.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    linked = scratch.keep(rows.join(counts.select("group"), "group"), "linked")
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    cells = scratch.keep(linked.groupBy("group", start.alias("shard")).agg(F.count("*").alias("n")), "cells")
    # Chance may start more linked rows on a shard than it has room for; such rows take the first free places.
    spare = [r - n for r, n in zip(room, _loads(cells, shards), strict=True)]
    if min(spare) < 0:
        cells = scratch.keep(_laid_out(counts.select("group", F.col("members").alias("n")), room), "cells")
    cells = propagate_groups(cells, room, scratch)
    traded = trade_places(cells, shards, scratch)
    if traded is not cells:  # what the ends of shards still split may fit into places that are free
        cells = propagate_groups(traded, room, scratch)

    free = [r - n for r, n in zip(room, _loads(cells, shards), strict=True)]
    before = Window.partitionBy("group").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # at most one row per shard
    spans = cells.select("group", "shard", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    members = running_total(linked, ["group"], ["doc_id", "row"], F.lit(1), "rank")
    inside = (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("start") + F.col("n"))
    gathered = members.join(spans, "group").where(inside).drop("start", "n", "rank")

    alone = running_total(rows.join(counts, "group", "left_anti"), [], ["doc_id", "row"], F.lit(1), "rank")
    ends = [sum(free[: s + 1]) for s in range(shards - 1)]
    place = sum(((F.col("rank") >= e).cast("int") for e in ends), F.lit(0))
    placed = scratch.keep(gathered.unionByName(alone.withColumn("shard", place).drop("rank")), "placed")
    return running_total(placed, ["shard"], ["doc_id", "row"], F.lit(1), "slot", rows=total)


def text_facts(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, group, row): what sharding needs to know of each text. Null counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text), F.crc32(text)).alias("group"),
        (F.monotonically_increasing_id() if row is None else row).alias("row"),
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS, scratch: Scratch | None = None) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs`` (doc_id, text).

    The law is ``rows``: shards differ by one row at most, and ``slot`` numbers a
    shard's rows from 0. ``grown_shard`` is null, as a row's place depends on all
    rows. Rows that repeat are linked like any equal texts, and so are null and
    empty texts. Other columns are not read.
    """
    scratch = scratch or Scratch(docs.sparkSession, "shards")
    placed = assign_shards(text_facts(docs), shards, scratch)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(docs: DataFrame, shards: int = SHARDS, scratch: Scratch | None = None) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``shard`` and ``slot``; these two replace columns of the same names."""
    scratch = scratch or Scratch(docs.sparkSession, "shards")
    stored = scratch.keep(docs.drop("shard", "slot").withColumn("_row", F.monotonically_increasing_id()), "documents")
    facts = text_facts(stored, F.col("_row"))
    placed = assign_shards(facts.select("doc_id", "group", "row"), shards, scratch)
    return stored.join(placed.select(F.col("row").alias("_row"), "shard", "slot"), "_row").drop("_row")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents on eight shards of equal row counts."""
    return shard_documents(spark.read.parquet(table_path(root, "documents")))
