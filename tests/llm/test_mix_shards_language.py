"""Laws of the source mix and the shards, held-out accuracy of the language codes, and the pipeline's parts."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bozor.llm.language_id import document_languages, identify_languages, train_language_codes
from bozor.llm.ranks import running_total
from bozor.llm.shard_assignment import shard_documents, sharded_documents
from bozor.llm.source_mix import mixed_documents, mixed_sizes, permuted, source_targets, word_count
from tests.llm.conftest import frame, prose


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1000])
def test_permutations_reach_every_index_once(size):
    assert sorted(permuted(np.arange(size), size, 9).tolist()) == list(range(size))


def test_running_totals_equal_a_plain_sum(spark):
    df = spark.range(5000).selectExpr("id", "IF(id % 3 = 0, NULL, id % 3) AS k", "id % 7 AS v")
    rows = running_total(df, ["k"], ["id"], F.col("v"), "before", rows=100_000).collect()
    for _, group in sorted(Counter(r.k for r in rows).items(), key=str):
        assert group > 0
    by_key = defaultdict(list)
    for r in rows:
        by_key[r.k].append((r.before, r.before + r.v))
    for spans in by_key.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    targets, left = {}, float(sum(sizes.values()))
    while weights:
        unit = left / sum(weights.values())
        over = [s for s in weights if unit * weights[s] > 3 * sizes[s]]
        if not over:
            return targets | {s: unit * w for s, w in weights.items()}
        for s in over:
            targets[s] = 3.0 * sizes[s]
            left -= targets[s]
            del weights[s]
    return targets


def test_targets_share_out_what_full_sources_leave(spark):
    for sizes in ({"a": 10, "b": 500, "c": 90, None: 4000}, {"x": 5}, {"a": 0, "b": 7}, {"a": 1, "b": 1, "c": 1000, "d": 2}):
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        want = plain_targets(sizes)
        assert {r.source: pytest.approx(r.target) for r in rows} == want


def test_mix_meets_targets_and_repeats_itself(spark, odd_docs, no_docs):
    texts = [(i, " ".join(prose(i, 40 + 13 * (i % 50))), "abc"[min(2, i % 5)]) for i in range(400)]
    docs = frame(spark, texts)
    rows = mixed_sizes(docs).collect()
    assert len(rows) == 400 and all(r.taken <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)
    assert sorted(map(tuple, mixed_sizes(docs.repartition(7)).collect())) == sorted(map(tuple, rows))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()}
    assert words == {r.doc_id: r.taken for r in rows if r.taken}
    assert mixed_sizes(odd_docs).count() == 15
    assert mixed_sizes(no_docs).count() == mixed_documents(no_docs).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, odd_docs, no_docs):
    texts = [(i, f"copy {i % 40}" if i % 3 else f"own {i}", "a") for i in range(600)] + [(1000 + i, "hot", "a") for i in range(300)]
    rows = shard_documents(frame(spark, texts)).collect()
    slots, places = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        places[r.text_crc32].add(r.shard)
    sizes = [len(slots[s]) for s in range(8)]
    assert sum(sizes) == 900 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(p) - 1 for p in places.values()) <= 2 + 8  # the hot text needs three shards; each shard that fills up may split one more
    assert sorted(Counter(r.shard for r in shard_documents(odd_docs).collect()).values()) == [1] + [2] * 7
    assert sharded_documents(odd_docs).select("text").count() == 15
    assert shard_documents(no_docs).count() == 0


@pytest.mark.parametrize("copies, alone", [(2, 0), (3, 300)])
def test_copies_stay_together_when_shards_are_full(spark, copies, alone):
    texts = [(i, f"copy {i // copies}" if i >= alone else f"own {i}", "a") for i in range(12_000)]
    places, sizes = defaultdict(set), Counter()
    for r in shard_documents(frame(spark, texts)).collect():
        places[r.text_crc32, r["size"]].add(r.shard)
        sizes[r.shard] += 1
    assert set(sizes.values()) == {1500}
    assert sum(len(p) - 1 for p in places.values()) < 8


def test_held_out_documents_get_their_language(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang")
    held_out = document_languages(spark, medium_dir).where("held_out").join(docs, "doc_id")
    right = held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters_are_undetermined(spark, odd_docs, no_docs):
    model = train_language_codes(odd_docs)
    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == 15 and {r.lang_pred for r in rows if r.text is None or not r.text.strip()} == {"und"}
    assert {r.lang_pred for r in rows if r.text and r.text.strip()} == {"en"}
    assert train_language_codes(no_docs) is None
    assert {r.lang_pred for r in identify_languages(odd_docs, None).collect()} == {"und"}
