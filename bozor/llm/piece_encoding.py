"""SentencePiece encoding that keeps track of the text: every piece with the bytes of the source it stands for.

A model first rewrites a text by its compiled character map: at each place the
longest listed prefix is replaced. Here this step records, for every character
written, where its source begins. The rewritten text is then cut into pieces,
and the cuts are carried back to byte offsets of the original text.

The library that cuts the text gets the same model without rewriting rules, so
that all of these are applied here, once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.sources.tables import table_path

SPACE = "▁"  # how a model writes a blank
BATCH_BYTES = 4_000_000  # encoded texts are handed on after about so many bytes of text
# Fields of a stored model and the piece types used here.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
UNKNOWN, USER_DEFINED, BYTE = 2, 4, 6


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield field, data[at : at + size]
            at += size


def _field(number: int, value: bytes) -> bytes:
    size, out = len(value), bytearray()
    while size > 127:
        out.append(size & 127 | 128)
        size >>= 7
    return bytes([number * 8 + 2, *out, size]) + value


def character_map(compiled: bytes) -> dict[str, str]:
    """The replacements of a compiled character map, which is a double-array trie and the texts it points to."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, np.uint32, size // 4, 4).astype(np.int64)
    texts = compiled[4 + size :]
    children = lambda node: node ^ (units[node] >> 10 << ((units[node] & 512) >> 6))
    found, labels = {}, np.arange(1, 256)
    nodes, keys = np.array([0]), [b""]
    while nodes.size:  # one level of the trie at a time
        reached = children(nodes)[:, None] ^ labels
        known = reached < units.size
        known &= (units[np.where(known, reached, 0)] & (1 << 31 | 255)) == labels
        parents, taken = np.nonzero(known)
        nodes = reached[parents, taken]
        keys = [keys[p] + bytes([label]) for p, label in zip(parents, labels[taken], strict=True)]
        for i in np.flatnonzero(units[nodes] & 256):
            start = int(units[children(nodes[i])]) & (1 << 31) - 1
            found[keys[i].decode()] = texts[start : texts.index(b"\0", start)].decode()
    return found


def _one_of(characters: set[str]) -> str:
    return "[" + "".join(map(re.escape, sorted(characters))) + "]" if characters else "(?!)"


def _lead_bytes(data: bytes) -> np.ndarray:
    return (np.frombuffer(data, np.uint8) & 0xC0) != 0x80


class PieceEncoder:
    """A stored SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        parts = list(_fields(model))
        pieces = [{1: b"", 3: 1} | dict(_fields(value)) for field, value in parts if field == PIECES]
        rules = dict(_fields(b"".join(value for field, value in parts if field == NORMALIZER)))
        trainer = dict(_fields(b"".join(value for field, value in parts if field == TRAINER)))
        self.prefix, self.squeeze, self.escape = (bool(rules.get(i, 1)) for i in (3, 4, 5))
        self.space_last = bool(trainer.get(24, 0))
        self.replace = character_map(rules.get(2, b""))
        own = [piece[1].decode() for piece in pieces if piece[3] == USER_DEFINED]
        # Where a replacement may begin: a character that has one, or one before a later character of a longer entry.
        later = {c for key in self.replace for c in key[1:]}
        spots = [f"(?:{'|'.join(map(re.escape, sorted(own, key=len, reverse=True)))})"] if own else []
        spots += [f"{_one_of({k for k in self.replace if len(k) == 1})}", f"(?s:.)(?={_one_of(later)})"] if self.replace else []
        self.own, self.longest = set(own), max(map(len, self.replace), default=0)
        self.spots = re.compile("|".join(spots)) if spots else None
        plain = _field(NORMALIZER, _field(1, b"identity") + bytes([3 * 8, 0, 4 * 8, 0, 5 * 8, 0]))
        rest = b"".join(_field(field, value) for field, value in parts if field != NORMALIZER)
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=rest + plain)
        self.end_id = self.cutter.eos_id()
        self.sizes = np.array([1 if piece[3] == BYTE else len(piece[1]) for piece in pieces])
        self.unknown = next((i for i, piece in enumerate(pieces) if piece[3] == UNKNOWN), -1)

    def _replaced(self, text: str) -> tuple[str, np.ndarray]:
        """The text after all replacements, and for each character where its source character stands."""
        if self.spots is None:
            return text, np.arange(len(text))
        out, sources, at = [], [], 0
        spot = self.spots.search(text)
        while spot:
            start, found = spot.start(), spot.group()
            end, new = start + 1, None
            if found in self.own:
                end, new = spot.end(), found
            else:
                for size in range(min(self.longest, len(text) - start), 0, -1):
                    new = self.replace.get(text[start : start + size])
                    if new is not None:
                        end = start + size
                        break
            if new is not None:
                out += [text[at:start], new]
                sources += [np.arange(at, start), np.full(len(new), start)]
                at = end
            spot = self.spots.search(text, end)
        return "".join([*out, text[at:]]), np.concatenate([*sources, np.arange(at, len(text))])

    def normalized(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the model sees it, and the source position of each of its characters and of its end."""
        new, source = self._replaced(text)
        end = len(text)
        if self.squeeze:  # no blanks at the start, one between words
            codes = np.frombuffer(new.encode("utf-32-le"), np.uint32)
            blank = codes == 32
            keep = ~(blank & np.append(True, blank)[:-1])
            new, source = codes[keep].tobytes().decode("utf-32-le"), source[keep]
        if not new:
            return "", np.array([end])
        extra = SPACE if self.escape else " "
        if self.escape:
            new = new.replace(" ", SPACE)
        if self.prefix and not self.space_last:
            new, source = extra + new, np.concatenate([source[:1], source])
        if self.squeeze:
            short = new.rstrip(extra)
            if len(short) < len(new):
                end = int(source[len(short)])
            new, source = short, source[: len(short)]
        if self.prefix and self.space_last:
            new, source = new + extra, np.append(source, end)
        return new, np.append(source, end)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): piece ``i`` stands for the bytes from ``bounds[i]`` to ``bounds[i + 1]`` of the text.

        A character that is written in several byte pieces belongs to the last of them.
        """
        new, source = self.normalized(text)
        ids = self.cutter.encode(new, return_type="numpy")
        if (ids == self.unknown).any():
            sizes = [len(piece.encode()) if i == self.unknown else self.sizes[i]
                     for i, piece in zip(ids, self.cutter.encode(new, return_type=str), strict=True)]
        else:
            sizes = self.sizes[ids]
        cuts = np.append(0, np.cumsum(sizes, dtype=np.int64))
        character = np.append(np.cumsum(_lead_bytes(new.encode())) - 1, len(source) - 1)[cuts]
        old = text.encode()
        starts = np.append(np.flatnonzero(_lead_bytes(old)), len(old))
        return ids, starts[source[character]].astype(np.int32)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """The arrays as one column, without a Python object for each entry."""
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)], dtype=np.int32), np.concatenate(arrays))


def _encoded(model: bytes, add_end: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        end = np.array([encoder.end_id] if add_end else [], np.int32)
        for batch in batches:
            done = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0)) // BATCH_BYTES
            edges = [0, *(np.flatnonzero(np.diff(done)) + 1).tolist(), batch.num_rows]
            for first, last in pairwise(edges):
                if first < last:
                    part = batch.slice(first, last - first)
                    ids, bounds = zip(*(encoder.encode(text or "") for text in part["text"].to_pylist()), strict=True)
                    ids = [np.concatenate([i, end]) for i in ids]
                    bounds = [np.concatenate([b, b[-1:].repeat(end.size)]) for b in bounds]
                    yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(ids), _lists(bounds)], ["doc_id", "ids", "bounds"])

    return run


def encode_documents(docs: DataFrame, model_file: str, add_end: bool = True) -> DataFrame:
    """(doc_id, ids, bounds) for every row of ``docs`` (doc_id, text).

    ``ids`` are those that the model's own library gives for the whole text.
    Piece ``i`` stands for the UTF-8 bytes from ``bounds[i]`` to ``bounds[i + 1]``
    (from 0). ``add_end`` appends the model's end id, which stands for no bytes.
    Null counts as empty and has no other ids. Repeated rows each give a row;
    other columns are not read. The model is read once, where the job starts.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_encoded(model, add_end), "doc_id long, ids array<int>, bounds array<int>")


def decoded_text(model_file: str, ids: Column) -> Column:
    """The text that the model's library makes of an array of ids; end ids add nothing."""
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            held, edges = batch.values.to_numpy(), batch.offsets.to_pylist()
            texts = [decoder.decode(held[first:last].tolist()) for first, last in pairwise(edges)]
            yield pa.array(texts, pa.string(), mask=batch.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(run, "string")(ids)


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Every stored document encoded and decoded again: its number of ids, and digests of the ids and of the decoded text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(spark.read.parquet(table_path(root, "documents")), model_file)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(decoded_text(model_file, F.col("ids")), 256).alias("decoded_sha256"),
    )
