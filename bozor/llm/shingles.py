"""Hashed words and shingles of one text, computed with numpy on its UTF-8 bytes.

Words are maximal runs of characters other than blank, tab, line feed, vertical
tab, form feed and carriage return. A text's shingles are the distinct windows
of ``width`` consecutive words; a text with fewer words has its whole word
sequence as its only shingle, and a text without words has none. Words and
shingles are represented by 64-bit hashes, the same in every process.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BLOCK = 1 << 20
_EMPTY = np.empty(0, _U)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection on uint64)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTES = np.arange(256, dtype=np.uint8)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_LOWERED = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(_U)
_CODES = {False: mix(_BYTES.astype(_U) + _U(1)), True: mix(_LOWERED + _U(1))}
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = [_powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)]


def _block_hashes(data: np.ndarray, lower: bool) -> np.ndarray:
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    if not edges.size:
        return _EMPTY
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS if data.size <= _BLOCK else (_powers(_BASE, data.size), _powers(_INVERSE, data.size))
    sums = np.zeros(data.size + 1, _U)
    np.cumsum(_CODES[lower][data] * up[: data.size], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U))


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """One uint64 per word, in text order; ``lower`` folds A-Z to a-z first."""
    if not text:
        return _EMPTY
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if data.size <= _BLOCK:
        return _block_hashes(data, lower)
    blocks, at = [], 0
    while at < data.size:  # long texts go block by block, cut at white space
        end = min(at + _BLOCK, data.size)
        if end < data.size:
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            if gaps.size:
                end = at + int(gaps[-1]) + 1
            else:
                later = np.flatnonzero(_SPACE[data[end:]])
                end = end + int(later[0]) + 1 if later.size else data.size
        blocks.append(_block_hashes(data[at:end], lower))
        at = end
    return np.concatenate(blocks)


def shingle_set(text: str | None, width: int, lower: bool = False) -> np.ndarray:
    """The sorted, distinct shingle hashes of a text."""
    words = word_hashes(text, lower)
    if not words.size:
        return _EMPTY
    span = min(width, words.size)
    out = np.full(words.size - span + 1, span, _U)
    for k in range(span):
        out = mix(out * _U(_BASE) + words[k : words.size - span + 1 + k])
    return np.unique(out)
