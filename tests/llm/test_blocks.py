"""Packed blocks of the source mix, and results that don't depend on how files are split."""

from __future__ import annotations

from collections import Counter

from bozor.llm.source_mix import BLOCK_WORDS, mixed_sizes, packed_blocks
from tests.llm.conftest import frame, prose


def test_blocks_hold_what_the_mix_takes(spark):
    texts = [(i, " ".join(prose(i, 20 + i % 90)), "ab"[i % 3 == 0]) for i in range(120)]
    docs = frame(spark, texts)
    blocks = packed_blocks(docs).collect()
    taken = sum(r.taken for r in mixed_sizes(docs).collect())
    assert sum(r.words for r in blocks) == taken == sum(len(r.text.split()) for r in blocks)
    assert max(Counter((r.source, r["pass"], r.block) for r in blocks).values()) == 1
    for source in "ab":
        last = max(r.block for r in blocks if r.source == source)
        assert all(r.words == BLOCK_WORDS for r in blocks if r.source == source and r.block < last)
        stream = {r.block: r.text for r in blocks if r.source == source}
        words = {word for _, text, own in texts if own == source for word in text.split()}
        assert set(" ".join(stream.values()).split()) <= words


def test_the_mix_does_not_depend_on_file_splits(spark):
    texts = [(i, " ".join(prose(i % 500, 8)), "abc"[i % 3]) for i in range(5_000)]
    found = [
        sorted((r.doc_id, r.taken) for r in mixed_sizes(frame(spark, texts).repartition(parts)).collect()) for parts in (1, 7)
    ]
    assert found[0] == found[1] and len(found[0]) == 5_000
