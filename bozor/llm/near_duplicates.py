"""Near-duplicate documents: similarity sketches, banding, exact verification.

Each distinct shingle set gets one sketch of ``COORDINATES`` numbers. Rounds of
hashing place every shingle in a bin; a bin keeps its first round's smallest
hash. After as many rounds as there are bins, each further round fills one bin
with certainty, so no coordinate stays empty whatever the size of the set.
Sets that agree on all rows of one band are compared on their full sets.

A large band bucket is not turned into pairs. Its members are compared with a
few members of it first; what then still lies in other components is compared
block by block, so that no link between two different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.llm.components import connected_components
from bozor.llm.scratch import Scratch
from bozor.llm.shingles import mix, shingle_set
from bozor.llm.worker_memory import returning_memory
from bozor.sources.tables import table_path

COORDINATES = 256
MISSED_LINK_CHANCE = 1e-5
TEXTS_AT_ONCE = 500  # whose full sets a task holds together
_U = np.uint64
_FULL = _U(0xFFFFFFFFFFFFFFFF)

# Orders in which a bucket's first member is chosen: node ids are compared after an XOR with these.
LEADER_MASKS = [0, 0x1FFFFFFFFFFFFF, 0x0AAAAAAAAAAAAA, 0x15555555555555]
OUTSIDER_ITEMS, MEMBER_ITEMS = 500_000, 2_000_000  # shingles in a block of documents, which bounds its memory


def similarity_sketch(items: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """One uint64 per bin for a non-empty set of uint64 hashes; equal values mean equal elements."""
    sketch = np.full(size, _FULL, _U)
    at = 0
    while at < 2 * size:
        end = min(at + max(1, 4096 // items.size), size if at < size else 2 * size)
        rounds = np.arange(at, end, dtype=_U)[:, None]
        hashes = mix(items[None, :] ^ mix(rounds + _U(1)))
        bins = (hashes & _U(size - 1) if at < size else np.broadcast_to(rounds - _U(size), hashes.shape)).astype(np.int64)
        np.minimum.at(sketch, bins.ravel(), ((rounds << _U(54)) | (hashes >> _U(10))).ravel())
        if sketch.max() != _FULL:
            break
        at = end
    return sketch


def band_rows(threshold: float, size: int = COORDINATES) -> int:
    """The most rows per band that miss a pair at the threshold with a chance of at most 1 in 100,000."""
    fits = [r for r in range(1, 33) if (1 - threshold**r) ** (size // r) <= MISSED_LINK_CHANCE]
    return max(fits, default=1)


def _sketches(width: int, lower: bool, rows: int):
    bands = COORDINATES // rows
    salts = mix(np.arange(bands, dtype=_U) + _U(11))

    @returning_memory
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, first, second, keys = [], [], [], []
            for text in batch["text"]:
                items = shingle_set(text, width, lower)
                sizes.append(items.size)
                first.append(int(mix(items).sum(dtype=_U).astype(np.int64)))
                second.append(int(mix(items ^ _U(0x5BD1E995)).sum(dtype=_U).astype(np.int64)))
                if items.size:
                    key = salts
                    for part in similarity_sketch(items)[: bands * rows].reshape(bands, rows).T:
                        key = mix(key * _U(0x9E3779B97F4A7C15) + part)
                    keys.append(key.astype(np.int64))
                else:
                    keys.append(None)
            own = {"n_shingles": sizes, "set_a": first, "set_b": second, "bands": keys}
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], **own})

    return run


def _full_sets(width: int, lower: bool):
    @returning_memory
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                sets = [shingle_set(text, width, lower) for text in batch["text"].iloc[at : at + TEXTS_AT_ONCE]]
                yield pd.DataFrame(
                    {
                        "set_a": [int(mix(s).sum(dtype=_U).astype(np.int64)) for s in sets],
                        "set_b": [int(mix(s ^ _U(0x5BD1E995)).sum(dtype=_U).astype(np.int64)) for s in sets],
                        "items": [s.tobytes() for s in sets],
                    }
                )

    return run


def _similar(common: int, size_a: int, size_b: int, percent: int) -> bool:
    return 100 * common >= percent * (size_a + size_b - common)


def _verified(percent: int):
    @returning_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["items_a"], batch["items_b"], strict=True):  # read where Arrow holds them, not copied
                x, y = np.frombuffer(x.as_buffer(), _U), np.frombuffer(y.as_buffer(), _U)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                keep.append(_similar(int((both[1:] == both[:-1]).sum()), x.size, y.size, percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _links_across(percent: int):
    """Link the outsiders of a block with members of other components: one link for each pair of components."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        outside = block[block["outsider"]]
        members = block[~block["outsider"]]
        found: dict[tuple[int, int], tuple[int, int]] = {}
        if len(outside) and len(members):
            sets = [np.frombuffer(x, _U) for x in outside["items"]]
            sizes = np.array([s.size for s in sets])
            owner = np.repeat(np.arange(len(sets)), sizes)
            items = np.concatenate(sets)
            order = np.argsort(items, kind="stable")
            items, owner = items[order], owner[order]
            nodes, parts = outside["node"].to_numpy(), outside["component"].to_numpy()
            for node, part, held in zip(members["node"], members["component"], members["items"], strict=True):
                held = np.frombuffer(held, _U)
                low, high = np.searchsorted(items, held, "left"), np.searchsorted(items, held, "right")
                runs = high - low
                spots = np.repeat(low - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
                common = np.bincount(owner[spots], minlength=len(sets))
                close = (100 * common >= percent * (sizes + held.size - common)) & (parts != part)
                for i in np.flatnonzero(close):
                    found.setdefault((int(parts[i]), int(part)), (int(nodes[i]), int(node)))
        return pd.DataFrame(list(found.values()), columns=["a", "b"], dtype="int64")

    return run


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, lower: bool = True, scratch: Scratch | None = None
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, group, text_key) for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths; ``component_id`` is
    the smallest doc_id that links lead to. Texts without words (null, empty or
    blank) have an empty set and are linked with nothing. Rows that repeat a
    doc_id each get a row. Other columns of ``docs`` are not read. A null
    doc_id counts as larger than any other. ``group`` numbers the groups, apart
    from doc_id, and is null for empty sets. ``text_key`` is ``xxhash64(text)``.
    """
    scratch = scratch or Scratch(docs.sparkSession, "near-duplicates")
    no_id = F.lit(2**63 - 1)
    text = F.col("text").cast("string")
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), no_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text")
    )
    sketched = scratch.keep(
        texts.mapInPandas(
            _sketches(width, lower, band_rows(percent / 100)),
            "doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>",
        ),
        "sketches",
    )
    filled = sketched.where("n_shingles > 0")
    # One node for each distinct shingle set: exact copies take part once.
    nodes = scratch.keep(
        filled.groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("n_shingles").cast("long").alias("items"))
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    rows = nodes.select("node", F.col("items").alias("size"), F.explode("bands").alias("bucket"))
    mask = F.array(*[F.lit(m).cast("long") for m in LEADER_MASKS])[F.pmod("bucket", F.lit(len(LEADER_MASKS))).cast("int")]
    buckets = (
        rows.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.min(F.col("node").bitwiseXOR(mask)).alias("first"))
        .where("members > 1")
        .select("bucket", "members", F.col("first").bitwiseXOR(mask).alias("leader"))
    )
    shared = scratch.keep(rows.join(buckets, "bucket"), "shared-buckets")

    wanted = shared.select("node").distinct().join(nodes.select("node", "first_id", "set_a", "set_b"), "node")
    sets = scratch.keep(
        texts.join(wanted.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .mapInPandas(_full_sets(width, lower), "set_a long, set_b long, items binary")
        .join(wanted, ["set_a", "set_b"])
        .dropDuplicates(["node"])
        .select("node", "items"),
        "full-sets",
    )
    pairs = (
        shared.where("node <> leader")
        .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
        .distinct()
    )
    side = lambda end: sets.select(F.col("node").alias(end), F.col("items").alias(f"items_{end}"))
    links = scratch.keep(
        pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_verified(percent), "a long, b long"), "links"
    )
    stars = connected_components(links, scratch)

    # Buckets of three and more whose members still lie in several components.
    placed = (
        shared.where("members > 2")
        .join(stars, "node", "left")
        .select("bucket", "members", "node", "size", F.coalesce("component", "node").alias("component"))
    )
    # Most members of a large bucket lie in one component; the few others are compared with the bucket.
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("most")).select("bucket", F.col("most.component").alias("main"))
    open_buckets = (
        placed.join(main, "bucket")
        .groupBy("bucket", "members", "main")
        .agg(
            F.sum(F.when(F.col("component") != F.col("main"), F.col("size"))).alias("outside"),
            F.sum("size").alias("inside"),
            F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"),
        )
        .where("outside > 0")
        .dropDuplicates(["members", "who"])  # bands often hold the same documents
        .withColumns(
            {
                "out_blocks": F.ceil(F.col("outside") / OUTSIDER_ITEMS),
                "in_blocks": F.ceil(F.col("inside") / MEMBER_ITEMS),
            }
        )
    )
    spread = placed.join(open_buckets.drop("members"), "bucket")
    column = F.pmod(F.xxhash64("node"), "out_blocks")
    row = F.pmod(F.xxhash64("node"), "in_blocks")
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    outsiders = spread.where("component <> main").select(
        "bucket", "node", "component", F.lit(True).alias("outsider"), column.alias("i"), each("in_blocks").alias("j")
    )
    members = spread.select(
        "bucket", "node", "component", F.lit(False).alias("outsider"), each("out_blocks").alias("i"), row.alias("j")
    )
    late = scratch.keep(
        outsiders.union(members)
        .join(sets, "node")
        .groupBy("bucket", "i", "j")
        .applyInPandas(_links_across(percent), "a long, b long"),
        "late-links",
    )
    scratch.drop(shared, sets, links)
    if not late.isEmpty():
        stars = connected_components(
            late.union(stars.select(F.col("node").alias("a"), F.col("component").alias("b"))), scratch
        )

    joined = nodes.select("node", "set_a", "set_b", "first_id").join(stars, "node", "left")
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(smallest, "component").select("set_a", "set_b", "component_id", F.col("component").alias("group"))
    return (
        sketched.drop("bands")
        .join(named, ["set_a", "set_b"], "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select(
            F.nullif("doc_id", no_id).alias("doc_id"),
            "n_shingles",
            F.nullif("component_id", no_id).alias("component_id"),
            (F.col("doc_id") == F.col("component_id")).alias("kept"),
            "group",
            "text_key",
        )
    )


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80, scratch: Scratch | None = None) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest doc_id stays.

    Of rows that share that doc_id, one stays. Texts without words have no duplicates and all stay.
    """
    groups = near_duplicate_groups(docs, width, percent, scratch=scratch)
    own = ["doc_id", "text_key"]
    filled = groups.where("n_shingles > 0")
    first = filled.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), *own)).alias("row"))
    copies = filled.groupBy(*own).agg(F.count("*").alias("copies")).where("copies > 1")
    wanted = first.select(*[F.col(f"row.{c}").alias(c) for c in own])
    same = lambda a, b: a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])
    single = wanted.join(copies, same(wanted, copies), "left_anti").union(groups.where("n_shingles = 0").select(*own).distinct())
    repeated = wanted.join(copies, same(wanted, copies), "left_semi")

    def rows_of(chosen: DataFrame) -> DataFrame:
        named = chosen.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        is_row = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"].cast("string")) == F.col("_key"))
        return docs.join(named, is_row, "left_semi")

    # Only rows that are repeated as they stand are shuffled once more.
    return rows_of(single).unionByName(rows_of(repeated).dropDuplicates(["doc_id", "text"]))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, similarity of 85 hundredths or more."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return near_duplicate_groups(docs, width=3, percent=85).drop("group", "text_key")
