"""A manifest of a corpus as a Merkle tree: one root names every row, and a short proof ties a row to it.

The rows of each language, in order of doc_id, are the leaves of a tree whose
nodes are digests of up to eight nodes below. The languages' roots are the
leaves of one more tree. Trees are kept as a log: an aligned builder takes
``FANOUT ** levels`` neighbouring leaves and appends every node as soon as it is
complete, children before parents. Where a node stands in that log follows from
the sizes of the complete subtrees before it, so a proof's siblings are read by
position, without links between nodes or a search.

Builders are independent groups of bounded size. Their roots are the leaves of
the next tier, until each tree has one root; a corpus of 10 billion rows needs
three tiers of builders.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.llm.ranks import numbered_in_order
from bozor.llm.scratch import Scratch
from bozor.sources.tables import table_path

FANOUT = 8
BUILDER_LEVELS = 4  # 4,096 leaves in one builder
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
PROOF = "array<struct<before: string, after: string>>"


def row_digest(columns: dict[str, Column] | None = None) -> Column:
    """The SHA-256 of a row: each value as its UTF-8 length, a colon and its text, or ``-`` if it is null."""
    parts = []
    for name in LEAF_COLUMNS:
        value = (columns or {}).get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to; a changed leaf leads to another one."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def log_position(height: int, index: int, leaves: int) -> int:
    """Where the log of a tree with so many leaves holds the ``index``-th node of a height (leaves: 0).

    A node is complete with its last leaf. Before that leaf stand all earlier
    leaves and the nodes of every height that these completed.
    """
    last = min((index + 1) * FANOUT**height, leaves) - 1
    at, done = last + height, last // FANOUT
    while done:
        at += done
        done //= FANOUT
    return at


def tree_height(leaves: int) -> int:
    height = 0
    while FANOUT**height < leaves:
        height += 1
    return height


def append_nodes(leaves: list[str], height: int) -> list[str]:
    """The log of a tree: every node in the order of completion, the root last."""
    log, waiting = [], [[] for _ in range(height + 1)]
    for i, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        for level in range(height):
            if len(waiting[level]) < FANOUT and i < len(leaves):
                break
            log.append(sha256("".join(waiting[level]).encode()).hexdigest())
            waiting[level] = []
            waiting[level + 1].append(log[-1])
    return log


def siblings(log: list[str], leaf: int, leaves: int, height: int) -> list[dict[str, str]]:
    """For each height below the root, the nodes that share a parent with the leaf's ancestor: those before, those after."""
    proof = []
    for level in range(height):
        own = leaf // FANOUT**level
        first = own - own % FANOUT
        end = min(first + FANOUT, -(-leaves // FANOUT**level))
        run = [log[log_position(level, i, leaves)] for i in range(first, end)]
        proof.append({"before": "".join(run[: own - first]), "after": "".join(run[own - first + 1 :])})
    return proof


def _builder(levels: int):
    def run(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("at")
        total = int(nodes["leaves"].iloc[0])
        height = min(levels, tree_height(total))
        log = append_nodes(nodes["digest"].tolist(), height)
        held = {"ids": [nodes["doc_id"].tolist()], "claims": [nodes["claimed"].tolist()]}
        return pd.DataFrame(
            {"tree": [key[0]], "part": [key[1]], "leaves": [total], "height": [height], "log": [log], "root": [log[-1]], **held}
        )

    return run


def build_logs(nodes: DataFrame, scratch: Scratch, levels: int = BUILDER_LEVELS) -> list[DataFrame]:
    """Tiers of builders, lowest first, over ``nodes`` (tree, at, leaves, digest, doc_id, claimed).

    ``at`` numbers the leaves of a tree from 0 and ``leaves`` counts them. Each
    builder gives a row with its log. A tree's root is the root of its only
    builder in the last tier that it reaches.
    """
    size = FANOUT**levels
    most = nodes.agg(F.max("leaves")).first()[0] or 0
    tiers = []
    while most:
        built = nodes.groupBy("tree", F.floor(F.col("at") / size).alias("part")).applyInPandas(
            _builder(levels),
            "tree string, part long, leaves long, height int, log array<string>, root string, "
            "ids array<string>, claims array<string>",
        )
        tiers.append(scratch.keep(built, "log"))
        most = -(-most // size) if most > size else 0
        nodes = tiers[-1].where(F.col("leaves") > size).select(
            "tree", F.col("part").alias("at"), F.ceil(F.col("leaves") / size).alias("leaves"), F.col("root").alias("digest"),
            F.lit(None).cast("string").alias("doc_id"), F.lit(None).cast("string").alias("claimed"),
        )
    return tiers


def tree_roots(tiers: list[DataFrame], levels: int = BUILDER_LEVELS) -> DataFrame:
    """(tree, root) of every tree."""
    alone = [tier.where(F.col("leaves") <= FANOUT**levels).select("tree", "root") for tier in tiers]
    roots = alone[0]
    for more in alone[1:]:
        roots = roots.union(more)
    return roots


def _proofs(batches):
    """One row for each leaf of a builder, its siblings read from the log by position."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            leaves = len(row.ids)
            log = list(row.log)
            above = [] if row.above is None else [dict(run) for run in row.above]
            proofs = [siblings(log, i, leaves, row.height) + above for i in range(leaves)]
            at = range(row.part * row.builder_size, row.part * row.builder_size + leaves)
            digests = [log[log_position(0, i, leaves)] for i in range(leaves)]
            yield pd.DataFrame(
                {"tree": row.tree, "at": at, "doc_id": list(row.ids), "leaf": digests, "claimed": list(row.claims), "proof": proofs}
            )


def leaf_proofs(tiers: list[DataFrame], above: DataFrame | None = None, levels: int = BUILDER_LEVELS) -> DataFrame:
    """(tree, at, doc_id, leaf, claimed, proof) of every leaf of the lowest tier.

    ``above`` (tree, above) continues the proofs of a tree beyond its root.
    """
    size = FANOUT**levels
    upper = None
    for tier in reversed(tiers):
        alone = tier.where(F.col("leaves") <= size)
        if above is None:
            alone = alone.withColumn("above", F.lit(None).cast(PROOF))
        else:
            further = above.select(F.col("tree").alias("_tree"), "above")
            alone = alone.join(further, alone["tree"].eqNullSafe(further["_tree"]), "left").drop("_tree")
        if upper is not None:  # builders of larger trees go on where their root is a leaf of the tier above
            further = upper.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), F.col("proof").alias("above"))
            shared = tier.where(F.col("leaves") > size)
            same = shared["tree"].eqNullSafe(further["_tree"]) & (shared["part"] == further["_at"])
            alone = alone.unionByName(shared.join(further, same).drop("_tree", "_at"))
        upper = alone.withColumn("builder_size", F.lit(size)).mapInPandas(
            _proofs, f"tree string, at long, doc_id string, leaf string, claimed string, proof {PROOF}"
        )
    return upper


def corpus_manifest(
    docs: DataFrame, claimed: Column | None = None, levels: int = BUILDER_LEVELS, scratch: Scratch | None = None
) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, folded_root, verified) for every row of ``docs``.

    ``docs`` holds doc_id, source, lang, n_chars and text; other columns are not
    read, and any of these may be null. A null lang is a language of its own and
    comes first. Rows that share a doc_id follow each other by digest; equal rows
    have equal leaves. An empty table gives no rows. ``claimed`` is the digest of
    each row as somebody else holds it (default: the row's own); ``folded_root``
    is the root that it leads to with the row's siblings, and ``verified`` tells
    whether that is the manifest's root.
    """
    scratch = scratch or Scratch(docs.sparkSession, "manifest")
    leaf = row_digest()
    digests = docs.select(
        F.col("lang").cast("string").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("digest"),
        (leaf if claimed is None else claimed).alias("claimed"),
    )
    digests = scratch.keep(digests, "digests")  # texts are read once
    placed = numbered_in_order(digests, "tree", ["doc_id", "digest"], scratch, "at", "leaves")
    placed = placed.withColumn("doc_id", F.col("doc_id").cast("string"))  # text keeps large ids exact in pandas
    tiers = build_logs(placed, scratch, levels)
    if not tiers:
        empty = "doc_id long, leaf string, subroot string, root string"
        return docs.sparkSession.createDataFrame([], f"{empty}, proof {PROOF}, folded_root string, verified boolean")

    subroots = scratch.keep(tree_roots(tiers, levels), "subroots")
    whole = subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("lang"), F.col("root").alias("digest"), F.lit(None).cast("string").alias("doc_id")
    )
    languages = numbered_in_order(whole, "tree", ["lang"], scratch, "at", "leaves").withColumn("claimed", F.col("lang"))
    top = build_logs(languages, scratch, levels)
    root = tree_roots(top, levels).first()["root"]
    above = leaf_proofs(top, levels=levels).select(
        F.col("claimed").alias("tree"), F.col("proof").alias("above"), F.col("leaf").alias("subroot")
    )
    above = scratch.keep(above, "language-proofs")

    proofs = leaf_proofs(tiers, above.select("tree", "above"), levels)
    named = above.select(F.col("tree").alias("_tree"), "subroot")
    folded = folded_root(F.col("claimed"), F.col("proof"))
    return (
        proofs.join(named, proofs["tree"].eqNullSafe(named["_tree"]))
        .select(F.col("doc_id").cast("long").alias("doc_id"), "leaf", "subroot", F.lit(root).alias("root"), "proof", folded.alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document with its proof, checked against copies of which a third were altered.

    The altered copies have their text in lower case (A to Z only), so a text
    without such letters is still the same and verifies.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    claimed = F.when(altered, row_digest({"text": lowered})).otherwise(row_digest())
    runs = F.transform("proof", lambda run: F.concat(run["before"], run["after"]))
    return corpus_manifest(docs, claimed).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(runs, ""), 256).alias("proof_sha256"), "folded_root", "verified"
    )
