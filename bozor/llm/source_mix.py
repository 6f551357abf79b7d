"""Mixing sources to target weights with fixed-length blocks of words.

Each source's texts, one after another, form a stream that is cut into blocks of
``BLOCK_WORDS`` words. A source's target sets how many block slots it gets. The
slots are dealt to output shards by multinomial draws. Slot by slot a source
then reads its blocks in a pseudorandom order, a new one for every pass, so no
block comes again before all others have come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from bozor.llm.quality_rules import held_once
from bozor.llm.ranks import running_total
from bozor.llm.scratch import Scratch
from bozor.llm.shingles import mix
from bozor.sources.tables import table_path

BLOCK_WORDS = 64
WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating; a null source comes last
MOST_PASSES = 3  # a source is read at most so often
SHARD_WORDS = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """(source, source_size, target) from one row per source (source, source_size).

    All targets together equal all sizes. None exceeds ``most`` times its
    source's size; what is cut off goes to the others by weight. Sources fill up
    in the order of size over weight, so the level at which the rest share is
    found with running sums over the source table.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])[F.pmod(rank, F.lit(len(weights)))]
    room = F.col("source_size") * float(most)
    order = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    ahead, behind = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("room").over(ahead), F.lit(0.0))) / F.sum("weight").over(behind)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = sizes.withColumns({"weight": weight, "room": room}).withColumn("total", F.sum("source_size").over(every))
    leveled = ranked.withColumn("level", level)
    # The first source that isn't full sets the level; reckoned from any later one it would be lower.
    open_level = F.max(F.when(F.col("weight") * F.col("level") <= F.col("room"), F.col("level"))).over(every)
    share = F.least(F.col("room"), F.col("weight") * F.coalesce(F.col("shared"), F.lit(0.0)))
    return leveled.withColumn("shared", open_level).select("source", "source_size", share.alias("target"))


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1, computed for single indices: a Feistel cipher walked into range."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    shift = np.uint64(half)
    out = index.astype(np.uint64)
    todo = np.ones(out.size, bool)
    while todo.any():
        left, right = out[todo] >> shift, out[todo] & low
        for turn in range(4):
            salt = mix(np.array([(key * 4 + turn) % (1 << 64)], np.uint64))
            left, right = right, left ^ (mix(right ^ salt) & low)
        out[todo] = (left << shift) | right
        todo &= out >= np.uint64(size)
    return out.astype(np.int64)


def _slots(shard_count: int, seed: int):
    """Deal each source's slots to shards and name the block that each slot reads."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                key = int(row.source_key) % (1 << 62) + seed
                # Multinomial counts for this part of the source's slots, one number per output shard.
                counts = np.random.default_rng([key, row.first_slot]).multinomial(row.n_slots, np.full(shard_count, 1 / shard_count))
                shards = np.repeat(np.arange(shard_count), counts)
                slot = np.arange(row.first_slot, row.first_slot + row.n_slots)
                block = np.empty_like(slot)
                for turn in np.unique(slot // row.n_blocks):
                    mine = slot // row.n_blocks == turn
                    block[mine] = permuted(slot[mine] % row.n_blocks, row.n_blocks, key + int(turn))
                yield pd.DataFrame({"source_key": row.source_key, "block": block, "pass": slot // row.n_blocks, "shard": shards})

    return run


SLOTS_PER_ROW = 100_000


def block_plan(targets: DataFrame, shard_words: int = SHARD_WORDS, seed: int = 0) -> DataFrame:
    """(source_key, block, pass, shard): the block that each output slot reads.

    A target that isn't a whole number of blocks is rounded. Slots are listed in
    parts of at most ``SLOTS_PER_ROW``, so a large source is spread over tasks.
    """
    total = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("n")).first().n
    shard_count = max(1, -(-total // shard_words))
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    # Counted in filled blocks: the last block of a source is seldom full.
    slots = F.least(F.round(F.col("target") * blocks / F.col("source_size")).cast("long"), blocks * MOST_PASSES)
    parts = (
        targets.where("source_size > 0")
        .select(source_key(F.col("source")).alias("source_key"), blocks.alias("n_blocks"), slots.alias("slots"))
        .where("slots > 0")
        .withColumn("first_slot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1, F.lit(SLOTS_PER_ROW).cast("long"))))
        .withColumn("n_slots", F.least(F.col("slots") - F.col("first_slot"), F.lit(SLOTS_PER_ROW)))
        .drop("slots")
    )
    tasks = total * MOST_PASSES // (BLOCK_WORDS * SLOTS_PER_ROW) + 1  # a stated number, as Spark would merge these tiny parts
    return parts.repartition(tasks, "source_key", "first_slot").mapInPandas(
        _slots(shard_count, seed), "source_key long, block long, pass long, shard long"
    )


def source_key(source: Column) -> Column:
    """A number for each source, null included."""
    return F.xxhash64(source.isNull(), source)


def placed_documents(docs: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """(documents, sources): ``docs`` (doc_id, text_key, source, size, ...) with each text's place in its source's stream.

    Places follow from doc_id and text alone, not from how the files are split for reading.
    """
    sized = scratch.keep(docs, "sizes")
    placed = scratch.keep(running_total(sized, ["source"], ["doc_id", "text_key"], F.col("size"), "first_word"), "places")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = scratch.keep(source_targets(sources), "targets")
    return placed.join(targets, placed["source"].eqNullSafe(targets["source"])).drop(targets["source"]), targets


def taken_pieces(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """(source_key, first_word, pass, shard, block, start, words): the stretch of a text that each slot takes from it.

    ``source_key`` and ``first_word`` identify the text: no two texts with words begin at one place.
    """
    blocks = F.sequence(
        F.floor(F.col("first_word") / BLOCK_WORDS), F.floor((F.col("first_word") + F.col("size") - 1) / BLOCK_WORDS)
    )
    pieces = placed.where("size > 0").select(
        source_key(F.col("source")).alias("source_key"), "first_word", "size", F.explode(blocks).alias("block")
    )
    start = F.greatest(F.col("block") * BLOCK_WORDS - F.col("first_word"), F.lit(0))
    end = F.least((F.col("block") + 1) * BLOCK_WORDS - F.col("first_word"), F.col("size"))
    # The plan grows with the corpus, which Spark can't see from the few sources it is made from: never broadcast it.
    return pieces.join(block_plan(targets).hint("merge"), ["source_key", "block"]).select(
        "source_key", "first_word", "pass", "shard", "block", start.alias("start"), (end - start).alias("words")
    )


def mixed_sizes(docs: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs`` (doc_id, text, source).

    ``taken`` counts the words that the mix takes from the text, repeats included.
    Null, empty and blank texts have size 0 and give nothing. Null is a source
    like any other. Repeated rows each take part. Other columns are not read.
    """
    scratch = scratch or Scratch(docs.sparkSession, "source-mix")
    text = F.col("text").cast("string")
    sized = docs.select("doc_id", "source", word_count(text).alias("size"), F.xxhash64(text).alias("text_key"))
    placed, targets = placed_documents(sized, scratch)
    taken = taken_pieces(placed, targets).groupBy("source_key", "first_word").agg(F.sum("words").alias("taken"))
    keyed = placed.withColumn("source_key", F.when(F.col("size") > 0, source_key(F.col("source"))))
    return keyed.join(taken, ["source_key", "first_word"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def _stored_texts(docs: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(texts, places, pieces): ``docs`` with a row number, which rows have which place, and what the mix takes of each."""
    text = F.col("text").cast("string")
    stored = scratch.keep(docs.withColumns({"_row": F.monotonically_increasing_id(), "_size": word_count(text)}), "documents")
    sized = stored.select("doc_id", "source", "_row", F.col("_size").alias("size"), F.xxhash64(text).alias("text_key"))
    placed, targets = placed_documents(sized, scratch)
    keyed = placed.where("size > 0").select(source_key(F.col("source")).alias("source_key"), "first_word", "_row")
    return stored, keyed, taken_pieces(placed, targets)


def mixed_documents(docs: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """The mix itself: ``docs`` (doc_id, text, source, ...) with the stretches of text that the mix takes.

    A text read in several passes gives a row for each pass, of which only the
    first and last may hold parts of it. Texts that aren't taken give no row.
    All other columns pass unchanged.
    """
    names = docs.columns
    stored, keyed, pieces = _stored_texts(docs, scratch or Scratch(docs.sparkSession, "source-mix"))
    stretches = pieces.groupBy("source_key", "first_word", "pass").agg(
        F.sort_array(F.collect_list(F.struct("start", "words"))).alias("_stretches"), F.sum("words").alias("_taken")
    )
    taken = keyed.join(stretches, ["source_key", "first_word"]).select("_row", "_stretches", "_taken")
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))  # with the space after each
    cut = held_once(
        words, lambda w: F.array_join(F.flatten(F.transform("_stretches", lambda s: F.slice(w, s["start"] + 1, s["words"]))), "")
    )
    text = F.when(F.col("_taken") == F.col("_size"), F.col("text")).otherwise(cut)
    return stored.join(taken, "_row").withColumn("text", text).select(*[F.col(f"`{c}`") for c in names])


def packed_blocks(docs: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """The mix as training blocks: (shard, source, pass, block, words, text), one row for each slot that was dealt.

    A block holds ``BLOCK_WORDS`` words of its source, joined by blanks, from as
    many texts as it takes; only a source's last block is shorter.
    """
    stored, keyed, pieces = _stored_texts(docs, scratch or Scratch(docs.sparkSession, "source-blocks"))
    # A text has as many pieces as it fills blocks, times the passes.
    wanted = pieces.groupBy("source_key", "first_word").agg(F.collect_list(F.struct("shard", "pass", "block", "start", "words")).alias("_pieces"))
    taken = keyed.join(wanted, ["source_key", "first_word"]).select("_row", "first_word", "_pieces")
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    cut = held_once(
        words, lambda w: F.transform("_pieces", lambda p: p.withField("text", F.array_join(F.slice(w, p["start"] + 1, p["words"]), " ")))
    )
    parts = stored.join(taken, "_row").select("source", "first_word", F.explode(cut).alias("p")).select("source", "first_word", "p.*")
    texts = F.sort_array(F.collect_list(F.struct("first_word", "text")))
    blocks = parts.groupBy("shard", "source", "pass", "block").agg(F.sum("words").alias("words"), texts.alias("texts"))
    return blocks.select("shard", "source", "pass", "block", "words", F.array_join(F.transform("texts", lambda t: t["text"]), " ").alias("text"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all stored documents takes from each of them."""
    return mixed_sizes(spark.read.parquet(table_path(root, "documents")))
