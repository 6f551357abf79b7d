"""The manifest's trees and proofs against a plain recursive tree."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from bozor.llm.merkle_manifest import append_nodes, corpus_manifest, log_position, row_digest, tree_height


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"]]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and each leaf's siblings from the bottom up."""
    proofs, holders = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for i, leaves in enumerate(holders[at : at + 8]):
                for leaf in leaves:
                    proofs[leaf] += run[:i] + run[i + 1 :]
            above.append(digest(*run))
            held.append([leaf for leaves in holders[at : at + 8] for leaf in leaves])
        nodes, holders = above, held
    return nodes[0], proofs


def plain_manifest(rows) -> Counter:
    langs = defaultdict(list)
    for row in rows:
        langs[row["lang"]].append(((row["doc_id"] is not None, row["doc_id"] or 0, plain_leaf(row)), row["doc_id"]))
    order = sorted(langs, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([key[2] for key, _ in sorted(langs[lang])]) for lang in order}
    root, upper = plain_tree([trees[lang][0] for lang in order])
    found = Counter()
    for lang, further in zip(order, upper, strict=True):
        subroot, proofs = trees[lang]
        for (key, doc_id), proof in zip(sorted(langs[lang]), proofs, strict=True):
            found[doc_id, key[2], subroot, root, "".join(proof + further)] += 1
    return found


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 63, 64, 65, 73, 520])
def test_positions_follow_from_subtree_sizes(leaves):
    height = tree_height(leaves)
    log = append_nodes([f"{i:03d}" for i in range(leaves)], height)
    nodes = [f"{i:03d}" for i in range(leaves)]
    for level in range(height + 1):
        assert [log[log_position(level, i, leaves)] for i in range(len(nodes))] == nodes
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    assert len(log) == log_position(height, 0, leaves) + 1


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_equal_a_plain_tree(spark, odd_docs, levels):
    more = spark.range(700).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("Text "), F.col("id") % 50).alias("text"),
        F.when(F.col("id") % 7 > 0, F.element_at(F.array(*map(F.lit, ["en", "de", "é", "Z"])), (F.col("id") % 11 % 4 + 1).cast("int"))).alias("lang"),
        F.lit("web").alias("source"), F.length(F.lit("x")).cast("long").alias("n_chars"),
    )
    docs = odd_docs.select(more.columns).union(more)
    found = corpus_manifest(docs, levels=levels).collect()
    joined = lambda proof: "".join(run.before + run.after for run in proof)
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, joined(r.proof)) for r in found) == plain_manifest(docs.collect())
    assert all(r.verified and r.folded_root == r.root for r in found)


def test_a_changed_row_leads_to_another_root(spark, odd_docs, no_docs):
    changed = F.when(F.col("doc_id") == 10, row_digest({"text": F.lower("source")})).otherwise(row_digest())
    found = corpus_manifest(odd_docs, changed).collect()
    assert {r.doc_id for r in found if not r.verified} == {10}
    assert corpus_manifest(no_docs).collect() == []
