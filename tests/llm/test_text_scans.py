"""Quality rules, personal data and secrets against plain Python over random and odd texts."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np

from bozor.llm import personal_data, secret_scan
from bozor.llm.quality_rules import judge_quality
from tests.llm.conftest import frame

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def random_texts(pieces, count, longest, seed):
    pick = random.Random(seed)
    return [(i, "".join(pick.choice(pieces) for _ in range(pick.randint(0, longest))), "a") for i in range(count)]


def plain_quality(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed,
    )


def test_quality_counts_equal_plain_python(spark, odd_texts, no_docs):
    texts = odd_texts[:-1] + [(i + 1000, t, s) for i, t, s in random_texts(["a", "b ", " ", "\n", "é ", "#", "c d ", "\t"], 200, 200, 1)]
    got = Counter(tuple(r)[:7] for r in judge_quality(frame(spark, texts)).collect())
    assert got == Counter((i, *plain_quality(t)) for i, t, _ in texts)
    assert judge_quality(no_docs).count() == 0


def test_rules_refuse_junk_and_keep_prose(spark):
    clean = " ".join(f"the word{i} of it{i}" for i in range(40))
    junk = " ".join(f"word{i}###" for i in range(80))
    got = {r.doc_id: r.kept for r in judge_quality(frame(spark, [(1, clean, "a"), (2, junk, "a"), (3, None, "a")])).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_stop_words_are_asked_only_where_the_list_fits(spark):
    letters = "абвгдежзиклмнопрст"
    cyrillic = " ".join(a + b + "о" for a in letters for b in letters)
    latin = " ".join(f"{a}{b}ow" for a in "bcdfghklmn" for b in "bcdfghklmnprst")
    docs = spark.createDataFrame([(1, cyrillic, None), (2, latin, "pl"), (3, latin, "en"), (4, latin, None)], "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in judge_quality(docs).collect()} == {1: True, 2: True, 3: False, 4: False}
    assert not any(r.kept for r in judge_quality(docs.select("doc_id", "text").where("doc_id > 1")).collect())


# The patterns as stated, each run from left to right.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    spans = [("email", *m.span()) for m in EMAIL.finditer(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return spans + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def test_pattern_spans_equal_the_plain_patterns():
    # Addresses and numbers made up for the test.
    pieces = ["a", "@", ".", "_", "1", "+", "-", " ", "25", "b", "%", "(", "é", "4111111111111111", "0"]
    for _, text, _ in random_texts(pieces, 20_000, 25, 2):
        assert personal_data.pattern_spans(text) == plain_spans(text)


def test_field_adds_forms_that_the_patterns_miss(spark, odd_docs, no_docs):
    # Names and numbers made up for the test.
    docs = frame(spark, [(1, "call us on 202.555.0188 today", "a"), (2, "in 1987 we sold 12 units on page 3", "a"), (3, "mail a@b.cd", "a")])
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in rows[1].added] == [("phone", 11, 23)]
    assert not rows[2].added and not rows[2].patterns
    assert [(s.kind, s.start, s.end) for s in rows[3].patterns] == [("email", 5, 11)]
    assert personal_data.find_personal_data(odd_docs).count() == 15
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_chains_and_words_of_any_length_are_read_whole():
    # Numbers made up for the test.
    field = personal_data.TagChain()
    add = lambda text: personal_data.added_spans([text], [personal_data.pattern_spans(text)], field)[0]
    ending = "and then call us on (202) 555-0188 today"
    for before in range(190, 205):
        text = "page 12 " * (before // 2) + "and " * (before % 2) + ending
        start = text.index("(202)")
        assert ("phone", start, start + 14) in add(text), before
    words = [f"w{i}" if i % 7 else f"{i}-{i}" for i in range(1000)]
    whole = field.emissions(words)
    short, personal_data.WORDS_AT_ONCE = personal_data.WORDS_AT_ONCE, 64
    try:
        assert (field.emissions(words) == whole).all()
    finally:
        personal_data.WORDS_AT_ONCE = short
    long = "x" * 70
    assert (field.emissions([long + "1"]) != field.emissions([long + "@"])).any()


def test_best_tags_equal_trying_every_chain():
    field = personal_data.TagChain(rounds=3)
    pick = np.random.default_rng(5)
    lengths = np.array([1, 2, 3, 5, 5])
    scores = np.where(np.arange(5)[None, :, None] < lengths[:, None, None], pick.normal(size=(5, 5, 5)), 0)
    field.step = pick.normal(size=(5, 5))
    for row, tags in enumerate(field.best_tags(scores, lengths)):
        n = lengths[row]
        weigh = lambda t, row=row: sum(scores[row, i, x] for i, x in enumerate(t)) + sum(field.step[a, b] for a, b in itertools.pairwise(t))
        assert tuple(tags[:n]) == max(itertools.product(range(5), repeat=int(n)), key=weigh)


def test_field_finds_data_in_lines_that_it_was_not_trained_on():
    # Names, addresses and numbers made up for the test.
    lines = [
        ("you may call {202.555.0164} before noon", "phone"), ("my phone: {(303) 555-0121} is on all day", "phone"),
        ("tel. {030 5550 0182} from 8 to 16", "phone"), ("fax {0049 30 5550 0173} still works", "phone"),
        ("send it to {r_diaz [at] garden.example} please", "email"), ("write to {press (at) museum.example} for photos", "email"),
        ("mail {root@localhost} when it stops", "email"), ("the host {2001:db8::1f70:999:7348} was slow", "ip"),
        ("server {fe80::2aa:ff:fe9a:4ca2} is back", "ip"), ("card {4012.8888.8888.1881} was refused", "card"),
        ("paid by card {3714 496353 98431} in may", "card"),
    ]
    clean = [
        "in 2011 the village had 2,340 people and 12 shops", "see table 7 on page 212 for all 48 results",
        "release 3.14.2 came on 2023-11-05 at 09:30", "the bridge is 1,280 m long and 32 m wide", "order 88213 holds 4 items for 75.20 in total",
    ]
    field = personal_data.TagChain()
    spans = lambda text: (found := personal_data.pattern_spans(text)) + personal_data.added_spans([text], [found], field)[0]
    hits = 0
    for line, kind in lines:
        start, end = line.index("{"), line.index("}") - 1
        hits += any(k == kind and s < end and e > start for k, s, e in spans(line.replace("{", "").replace("}", "")))
    assert hits >= 0.8 * len(lines)
    assert sum(bool(spans(line)) for line in clean) == 0


def plain_secrets(text):
    assign = re.compile(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(spans)


def test_secrets_equal_the_plain_patterns(spark, odd_texts, no_docs):
    # Credentials made up for the test.
    pieces = ["token", "ApiKey", "api_key", "PASSWORD", "=", ": ", '"', "abcd1234", "AKIA", "ABCDEFGHIJKLMN", " ", "é", "deadbeef"]
    texts = odd_texts + [(i + 1000, t, s) for i, t, s in random_texts(pieces, 500, 12, 3)]
    base = [r for r in secret_scan.RULES if r.base]
    got = Counter((r.doc_id, *map(tuple, r.spans)) for r in secret_scan.find_secrets(frame(spark, texts), base).collect())
    assert got == Counter((i, *plain_secrets(t or "")) for i, t, _ in texts)
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_trigram_queries_hold_for_every_match():
    query = secret_scan.trigram_query(r"(?i:api_?key)=[a-z]+done")
    assert query == [[frozenset({"api", "pi_", "i_k", "_ke", "key", "ey="}), frozenset({"api", "pik", "ike", "key", "ey="})], [frozenset({"don", "one"})]]
    assert secret_scan.trigram_query(r"[0-9a-f]{16,}") == []


def test_digests_are_of_the_listed_spans(spark, small_dir):
    for row in secret_scan.document_secrets(spark, small_dir).collect():
        base = ",".join(s for s in row.spans.split(",") if s.split(":")[0] in ("assign", "access", "hex"))
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()


def test_each_labelled_form_is_found_in_a_document():
    # Addresses and numbers made up for the test.
    field = personal_data.TagChain()
    marked = [line for line in personal_data.LABELLED if "{" in line]
    others = ["you can mail {email|m_lee [at] books.example} for a copy", "ask {email|sales (at) tools.example} about it"]
    for line in marked + others:
        mark = re.search(r"\{(\w+)\|([^}]*)\}", line)
        text = "Some words before it. " * 5 + line.replace(mark[0], mark[2]) + " and some words after it" * 5
        start = text.index(mark[2])
        found = personal_data.pattern_spans(text)
        spans = found + personal_data.added_spans([text], [found], field)[0]
        assert [k for k, s, e in spans if s < start + len(mark[2]) and e > start] == [mark[1]], (line, spans)
