"""Personal data in texts: fixed patterns, and a linear-chain conditional random field that adds to them.

The patterns find well-formed e-mail addresses, IP addresses, card numbers and
phone numbers. The field is trained on word shapes from a small labelled table
and finds the same kinds of data in forms that the patterns don't cover, such as
phone numbers without a country code. Each of these forms holds a digit, an at
sign or a bracketed "at", so only such words and their neighbours are decoded.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits is entered at its first digit only: from a later one the outcome would be the same.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    """Go from at sign to at sign: what stands before it back to the last match, then the domain."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        else:
            done = max(done, at + 1)
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) in code points, by kind, then start. A match that fails its check is passed over."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c in "0123456789" for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


# The small labelled table: made-up lines in which {kind|value} marks the data to find.
LABELLED = [
    "please write to {email|anna.berg@mail.example} before noon",
    "contact {email|j_roe [at] shop.example} for the invoice",
    "my address is {email|kim@localhost} at work",
    "reach me at {email|office (at) firm.example} or come by",
    "{email|info@shop.example} answers within 2 days",
    "the server {ip|10.0.0.12} did not answer",
    "blocked {ip|192.168.1.77:8080} after 3 tries",
    "login from {ip|fe80::1ff:fe23:4567:890a} at night",
    "host {ip|2001:db8::8a2e:370:7334} is down",
    "card {card|4111 1111 1111 1111} expires 12/27",
    "paid with {card|5500-0000-0000-0004} on monday",
    "card number {card|4111.1111.1111.1111} was charged",
    "use card {card|3782 822463 10005} for the deposit",
    "call {phone|+1 202 555 0143} after 5",
    "tel {phone|(202) 555-0178} in the morning",
    "phone {phone|0044 20 7946 0958} or leave a note",
    "tel. {phone|020 7946 0991} between 9 and 17",
    "phone: {phone|555-0199} ask for room 12",
    "call us on {phone|202.555.0117} today",
    "the order 10045 has 3 lines and costs 249.90 in total",
    "on 2024-03-17 at 10:45 we sold 1200 units",
    "version 2.10.3 fixes 14 faults of release 2.9",
    "see page 318, table 4, rows 10-25",
    "between 1998 and 2004 the town had 15,300 people",
    "section 4.2.1 lists 7 rules and 12 exceptions",
    "it weighs 12.5 kg and measures 30 x 40 x 25 cm",
    "invoice 2024/0012345 of 03.05.2024 is open",
    "part no 4410-22-871 fits models 300 and 400",
    "a score of 3:2 after 90 minutes in group b4",
    "token 24be64439e3e49cf46b2d7c90f3602a3 expired",
    "id 4785380592391139 of batch 77120045 was closed",
    "follow @daily and @news24 for updates",
    "room 12b, floor 3, seats 100-140, row 7",
    "the 2nd edition of 1987 has isbn 978-3-16-148410-0",
    "sum 1 000 000 divided by 8 gives 125 000",
    "temperatures of -12 to +15 degrees over 30 days",
]
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MARK = re.compile(r"\{(\w+)\|([^}]*)\}")
_TRIGGER = re.compile(r"[0-9@]|[\[({<][Aa][Tt][\])}>]")
_CUES = {"call", "tel", "tel.", "tel:", "phone", "phone:", "mobile", "fax", "card", "server", "host", "ip", "mail", "email"}
CONTEXT = 2
BUCKETS = 4096
# What a task holds at once, which bounds its memory; neither changes the result.
WORDS_AT_ONCE, CHAINS_AT_ONCE = 20_000, 512


def word_features(words: list[str]) -> np.ndarray:
    """Hashed shape features of each word and of its neighbours, as bucket numbers."""
    shapes = []
    for word in words:
        shape = re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "0", word))
        digits = sum(c.isdigit() for c in word)
        shapes.append(
            (re.sub(r"(.)\1+", r"\1", shape), shape[:12], f"d{min(digits, 16)}", "cue " + word.lower() if word.lower() in _CUES else "word")
        )
    edge = ("", "", "", "")
    padded = [edge, *shapes, edge]
    bucket = lambda name: int.from_bytes(hashlib.blake2b(name.encode(), digest_size=4).digest(), "little") % BUCKETS
    known: dict[str, int] = {}
    rows = []
    for i in range(1, len(padded) - 1):
        names = [f"0{k}{x}" for k, x in enumerate(padded[i])]
        names += [f"-{k}{padded[i - 1][k]}" for k in (0, 2, 3)] + [f"+{k}{padded[i + 1][k]}" for k in (0, 2)]
        rows.append([known[n] if n in known else known.setdefault(n, bucket(n)) for n in names])
    return np.array(rows, np.int64).reshape(len(words), 9)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class TagChain:
    """Linear-chain conditional random field over the tags: 0 for other words, then one for each kind."""

    def __init__(self, rounds: int = 150, rate: float = 0.3, decay: float = 0.002):
        n = len(KINDS) + 1
        self.emit, self.step = np.zeros((BUCKETS, n)), np.zeros((n, n))
        examples = [self._example(line) for line in LABELLED]
        sums = [np.full_like(self.emit, 1e-6), np.full_like(self.step, 1e-6)]
        for _ in range(rounds):
            slopes = [decay * self.emit, decay * self.step]
            for features, tags in examples:
                share, pairs = self._shares(self.emit[features].sum(1))
                share[np.arange(len(tags)), tags] -= 1
                np.add.at(slopes[0], features, share[:, None, :])
                slopes[1] += pairs
                np.subtract.at(slopes[1], (tags[:-1], tags[1:]), 1)
            for weights, slope, total in zip((self.emit, self.step), slopes, sums, strict=True):
                total += slope**2
                weights -= rate * slope / np.sqrt(total)

    @staticmethod
    def _example(line: str) -> tuple[np.ndarray, np.ndarray]:
        words, tags = [], []
        at = 0
        for m in [*_MARK.finditer(line), None]:
            plain = _WORD.findall(line[at : m.start() if m else len(line)])
            words += plain
            tags += [0] * len(plain)
            if m:
                data = _WORD.findall(m[2])
                words += data
                tags += [KINDS.index(m[1]) + 1] * len(data)
                at = m.end()
        return word_features(words), np.array(tags)

    def _shares(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tag probabilities of each word, and the expected number of each pair of neighbouring tags."""
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(scores)):
            ahead[t] += _logsum(ahead[t - 1][:, None] + self.step, 0)
        for t in range(len(scores) - 2, -1, -1):
            back[t] = _logsum(self.step + (scores[t + 1] + back[t + 1])[None, :], 1)
        whole = _logsum(ahead[-1], 0)
        pairs = np.exp(ahead[:-1, :, None] + self.step + (scores[1:] + back[1:])[:, None, :] - whole).sum(0)
        return np.exp(ahead + back - whole), pairs

    def emissions(self, words: list[str]) -> np.ndarray:
        """What each word and its neighbours say for each tag."""
        parts = []
        for at in range(0, len(words), WORDS_AT_ONCE):
            skip = min(at, 1)  # the word before the block is there as a neighbour only
            features = word_features(words[at - skip : at + WORDS_AT_ONCE + 1])
            parts.append(self.emit[features[skip : skip + WORDS_AT_ONCE]].sum(1))
        return np.concatenate(parts)

    def best_tags(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi over a batch (chains, words, tags); words past a chain's length are 0."""
        chains, longest, n = scores.shape
        came = np.zeros((chains, longest, n), np.int8)
        best = scores[:, 0].copy()
        for t in range(1, longest):
            options = best[:, :, None] + self.step
            came[:, t] = options.argmax(1)
            live = (t < lengths)[:, None]
            came[:, t] = np.where(live, came[:, t], np.arange(n))
            best = np.where(live, options.max(1) + scores[:, t], best)
        tags = np.zeros((chains, longest), np.int8)
        tags[:, -1] = best.argmax(1)
        for t in range(longest - 1, 0, -1):
            tags[:, t - 1] = np.take_along_axis(came[:, t], tags[:, t][:, None].astype(np.int64), 1)[:, 0]
        return np.where(np.arange(longest) < lengths[:, None], tags, 0)


def _chains(text: str) -> Iterator[list[re.Match]]:
    """Words with a digit or an at sign, plain or spelled out, with their neighbours; chains that touch are one."""
    held: list[re.Match] = []
    last = None
    for i, m in enumerate(_WORD.finditer(text)):
        held.append(m)
        if _TRIGGER.search(m[0]):
            last = i
        elif last is None or i - last > CONTEXT:
            if last is not None:
                yield held
                last, held = None, held[-CONTEXT:]
            held = held[-CONTEXT:]
    if last is not None:
        yield held


def _batches(chains: list[list[re.Match]]) -> Iterator[list[int]]:
    """Numbers of chains of like length, few enough to be padded to the longest one."""
    batch: list[int] = []
    for c in sorted(range(len(chains)), key=lambda c: len(chains[c])):
        if batch and (len(batch) == CHAINS_AT_ONCE or (len(batch) + 1) * len(chains[c]) > 10 * WORDS_AT_ONCE):
            yield batch
            batch = []
        batch.append(c)
    if batch:
        yield batch


def added_spans(texts: list[str], found: list[list[Span]], field: TagChain) -> list[list[Span]]:
    """Spans that the field finds apart from those already ``found``, for a batch of texts."""
    owners, chains = [], []
    for i, text in enumerate(texts):
        if _TRIGGER.search(text):
            for chain in _chains(text):
                owners.append(i)
                chains.append(chain)
    out: list[list[Span]] = [[] for _ in texts]
    for batch in _batches(chains):
        lengths = np.array([len(chains[c]) for c in batch])
        scores = np.zeros((len(batch), lengths[-1], len(KINDS) + 1))
        for row, c in enumerate(batch):
            scores[row, : lengths[row]] = field.emissions([m[0] for m in chains[c]])
        for row, tags in enumerate(field.best_tags(scores, lengths)):
            if tags.any():
                out[owners[batch[row]]] += _joined(chains[batch[row]], tags.tolist())
    for i, spans in enumerate(out):
        if spans:
            taken = sorted((s, e) for _, s, e in found[i])
            starts = [s for s, _ in taken]
            reach = np.maximum.accumulate([e for _, e in taken]).tolist() if taken else []
            free = lambda s, e: not (k := bisect.bisect_left(starts, e)) or reach[k - 1] <= s
            out[i] = [x for x in spans if free(x[1], x[2])]
    return out


def _joined(words: list[re.Match], tags: list[int]) -> Iterator[Span]:
    """One span for each run of words with the same kind, without the punctuation around it."""
    at = 0
    while at < len(words):
        end = at
        while end + 1 < len(words) and tags[end + 1] == tags[at]:
            end += 1
        if tags[at]:
            first, last = words[at], words[end]
            start = first.start() + len(first[0]) - len(first[0].lstrip(",.;:!?\"'<>[]{}#*$%&|="))
            stop = last.end() - (len(last[0]) - len(last[0].rstrip(",.;:!?\"'<>[]{}#*$%&|=")))
            held = "".join(m[0] for m in words[at : end + 1])
            if start < stop and _TRIGGER.search(held):
                yield KINDS[tags[at] - 1], start, stop
        at = end + 1


def find_personal_data(docs: DataFrame, field: TagChain | None = None) -> DataFrame:
    """(doc_id, patterns, added) for every row of ``docs`` (doc_id, text).

    ``patterns`` and ``added`` are arrays of (kind, start, end), in code points,
    end exclusive: what the fixed patterns find, and what the trained field adds.
    Null and empty texts have none. Repeated rows each give a row; other columns
    are not read.
    """
    field = field or TagChain()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            found = [pattern_spans(t) for t in texts]
            extra = added_spans(texts, found, field)
            rows = lambda all_spans: [[{"kind": k, "start": s, "end": e} for k, s, e in x] for x in all_spans]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "patterns": rows(found), "added": rows(extra)})

    spans = "array<struct<kind:string,start:long,end:long>>"
    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {ids}, patterns {spans}, added {spans}")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every stored document: counts and digest of the pattern matches, and all spans."""
    found = find_personal_data(spark.read.parquet(table_path(root, "documents")))
    rank = lambda s: F.array_position(F.array(*[F.lit(k) for k in KINDS]), s["kind"])
    listed = lambda spans: F.array_join(
        F.transform(
            F.sort_array(F.transform(spans, lambda s: F.struct(rank(s), s["start"], s["end"], s["kind"].alias("kind")))),
            lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
        ),
        ",",
    )
    count = lambda kind: F.size(F.filter("patterns", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.col("patterns")), 256).alias("base_sha256"),
        listed(F.concat("patterns", "added")).alias("spans"),
    )
