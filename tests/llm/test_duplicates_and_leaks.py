"""Near duplicates and benchmark passages against brute force."""

from __future__ import annotations

import re

import numpy as np
import pytest

from bozor.llm.decontamination import documents_without_leaks, find_benchmark_passages
from bozor.llm.near_duplicates import band_rows, near_duplicate_groups, one_of_each_group, similarity_sketch
from bozor.llm.shingles import shingle_set, word_hashes
from tests.llm.conftest import frame, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_shingles(text, width):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def plain_components(texts, width, percent):
    sets = [plain_shingles(t, width) for _, t, _ in texts]
    ids = [2**63 if i is None else i for i, _, _ in texts]
    part = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and part[i] != part[j] and 100 * len(a & b) >= percent * len(a | b):
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    least = {p: min(ids[k] for k in range(len(ids)) if part[k] == p) for p in part}
    return sorted((ids[k], len(sets[k]), least[part[k]]) for k in range(len(ids)))


def found(df):
    big = lambda x: 2**63 if x is None else x
    return sorted((big(r.doc_id), r.n_shingles, big(r.component_id)) for r in df.collect())


def test_word_hashes_tell_words_apart():
    words = prose(5, 3000) + ["a", "b", "ab", "ba", "Ab"]
    hashes = word_hashes(" \n".join(words)).tolist()
    assert len(hashes) == len(words) and len(set(hashes)) == len(set(words))
    long_text = "x" * 3_000_000 + " tail " + "y z " * 500_000
    assert word_hashes(long_text).size == 2 + 1_000_000
    assert word_hashes(long_text)[1] == word_hashes("tail")[0]
    assert shingle_set("A b C", 3, True).tolist() == shingle_set("a B c", 3, True).tolist()


@pytest.mark.parametrize("size", [1, 2, 40, 5000])
def test_every_coordinate_is_filled_and_agreement_follows_similarity(size):
    items = np.arange(1, 2 * size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    a, b = items[: size + size // 2], items[size // 2 :]
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    assert (similarity_sketch(a) != full).all()
    expected = np.intersect1d(a, b).size / np.union1d(a, b).size
    assert abs((similarity_sketch(a) == similarity_sketch(b)).mean() - expected) < 0.2


def test_bands_miss_hardly_any_link():
    for threshold in (0.5, 0.8, 0.85, 0.95):
        r = band_rows(threshold)
        assert (1 - threshold**r) ** (256 // r) <= 1e-5


@pytest.mark.parametrize("width, percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force_on_odd_rows(odd_docs, odd_texts, width, percent):
    assert found(near_duplicate_groups(odd_docs, width, percent)) == plain_components(odd_texts, width, percent)


def test_links_between_members_of_a_large_bucket_are_found(spark):
    """Copies with two changes each: most resemble the original, few resemble each other."""
    base = prose(7, 200)
    texts = [(1000, " ".join(base), "a")]
    for i in range(60):
        copy = list(base)
        for k in range(1 + i % 6):
            copy[(17 * i + 31 * k) % 200] = f"w{i}x{k}"
        texts.append((i, " ".join(copy), "a"))
    assert found(near_duplicate_groups(frame(spark, texts), 3, 85)) == plain_components(texts, 3, 85)


def test_one_row_of_each_group_stays(odd_docs, no_docs):
    kept = one_of_each_group(odd_docs, 3, 85).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [10, 12, 14, 15, 16, 17, 19, 21, 21]
    assert one_of_each_group(no_docs).count() == 0


def test_planted_items_are_found_and_others_are_not(spark, odd_texts, no_docs):
    items = {1: prose(50, 40), 2: prose(51, 25), 3: ["too", "short"], 4: prose(52, 60)}
    edited = [*items[4][:30], "other", *items[4][31:]]
    texts = [
        *odd_texts,
        (100, " ".join([*prose(8, 50), *items[1], *prose(9, 50)]), "a"),
        (101, ", ".join(items[2]).upper() + ".", "a"),
        (102, " ".join([*prose(10, 10), *edited]), "a"),
        (103, " ".join(items[1][:20]), "a"),
        (104, "too short", "a"),
    ]
    benchmark = spark.createDataFrame(
        [(k, " ".join(v), 5) for k, v in items.items()] + [(5, None, 5), (6, "", 5), (1, " ".join(items[1]), 5)],
        "item_id long, text string, n_words long",
    )
    docs = frame(spark, texts)
    leaks = find_benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(100, 1), (101, 2), (102, 4), (104, 3)]
    assert {r.doc_id: r.first_word for r in leaks} == {100: 50, 101: 0, 102: 10, 104: 0}
    assert find_benchmark_passages(no_docs, benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_cut_passages_and_items_with_a_shared_opening_are_found(spark):
    """Even items are cut to 80 % of their shingles; odd ones share an opening that the document leaves out."""
    own = {i: prose(100 + i, 24 + i % 30) for i in range(120)}
    items = {i: [*prose(60, 20), *words] if i % 2 else words for i, words in own.items()}
    held = {i: words if i % 2 else words[: 4 + -(-(len(words) - 4) * 8 // 10)] for i, words in own.items()}
    texts = [(i, " ".join([*prose(300 + i, 60), *words, *prose(500 + i, 60)]), "a") for i, words in held.items()]
    # The 16 shingles of the opening weigh 1/60 each; the 4 that lead over from it are missing too.
    similar = {i for i, words in own.items() if i % 2 == 0 or (len(words) - 4) / (len(words) + 16 / 60) >= 0.8}
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    leaks = find_benchmark_passages(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in leaks) == [(i, i) for i in sorted(similar)]


def test_leaks_are_removed_by_row_not_by_id(spark):
    item = " ".join(prose(70, 30))
    texts = [(None, item, "a"), (None, "clean one", "a"), (7, f"so {item} it", "a"), (7, "clean two", "a"), (8, None, "a")]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = frame(spark, texts)
    assert {r.doc_id for r in find_benchmark_passages(docs, benchmark).collect()} == {None, 7}
    kept = documents_without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(str(r.text) for r in kept.collect()) == ["None", "clean one", "clean two"]
