"""Distinct word n-grams of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import hashlib

import numpy as np

# a word is a run of other characters than space and the controls from tab to carriage return
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
BASE = 0x9E3779B97F4A7C15 | 1
UNDO = pow(BASE, -1, 1 << 64)
STEP = np.uint64(0xD6E8FEB86659FD93)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The powers of an odd number modulo 2**64, kept between calls."""
    have = _powers.get(base, np.ones(1, np.uint64))
    while len(have) < count:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    _powers[base] = have
    return have[:count]


def mix(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * STEP
    value = (value ^ (value >> np.uint64(32))) * STEP
    return value ^ (value >> np.uint64(32))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, A-Z in lower case, and each text's number of words."""
    pieces = [text.encode() for text in texts]
    data = np.frombuffer(b"\n".join([*pieces, b""]).translate(LOWER), np.uint8)
    edges = np.diff(np.concatenate([[True], IS_SPACE[data]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(UNDO, len(data) + 1)[starts])
    limits = np.cumsum([len(piece) + 1 for piece in pieces])
    return hashes, np.diff(np.searchsorted(starts, limits), prepend=0)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``words`` words, as sorted 64-bit hashes.

    A text with fewer words has its whole sequence as its only run; one without
    words has none.
    """
    hashes, counts = word_hashes(texts)
    total = len(hashes)
    runs = np.zeros(total, np.uint64)
    rising = []
    # no text here has more words than all together
    for n in range(min(words, total)):
        runs[: total - n] = mix(runs[: total - n] * STEP + hashes[n:])
        rising.append(runs.copy() if n < words - 1 else runs)
    out, start = [], 0
    for count in counts.tolist():
        if count >= words:
            own = np.sort(runs[start : start + count - words + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            out.append(rising[count - 1][start : start + 1].copy() if count else np.zeros(0, np.uint64))
        start += count
    return out


def set_digest(values: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()
