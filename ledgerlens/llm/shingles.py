"""Hashed word shingles of texts and their count vectors."""

from __future__ import annotations

import hashlib

import numpy as np

#: An odd number whose powers weigh the bytes of a word, and its inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
PIECE = 1 << 20
#: Bytes from which a word gets a cryptographic hash: sums of powers can agree for long words that are made for it.
LONG_WORD = 512
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def powers(base: int) -> np.ndarray:
    out = np.full(PIECE + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UP, DOWN = powers(BASE), powers(INVERSE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of the text, A-Z lower-cased; words are cut at ASCII white space."""
    lower, found = text.lower(), []
    open_sum = open_length = np.empty(0, np.uint64)  # of a word that goes on in the next piece
    open_end = 0

    def finished(sums: np.ndarray, lengths: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = mix(sums + lengths)
        for k in np.flatnonzero(lengths >= LONG_WORD):
            word = lower[int(ends[k]) - int(lengths[k]):int(ends[k])]
            hashes[k] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "big")
        return hashes

    for start in range(0, len(lower), PIECE):
        raw = np.frombuffer(lower, np.uint8, min(PIECE, len(lower) - start), start)
        gaps = np.concatenate([[True], SPACE[raw], [True]])
        edges = np.flatnonzero(gaps[1:] != gaps[:-1])
        begins, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * UP[:len(raw)])])
        sums, lengths = (sums[ends] - sums[begins]) * DOWN[begins], (ends - begins).astype(np.uint64)
        if len(open_sum) and not SPACE[raw[0]]:
            sums[:1] = open_sum + sums[:1] * np.uint64(pow(BASE, int(open_length[0]), 1 << 64))
            lengths[:1] += open_length
        elif len(open_sum):
            sums, lengths = np.concatenate([open_sum, sums]), np.concatenate([open_length, lengths])
            ends = np.concatenate([[0], ends])
        done = len(sums) - (not SPACE[raw[-1]])
        found.append(finished(sums[:done], lengths[:done], start + ends[:done]))
        open_sum, open_length, open_end = sums[done:], lengths[done:], start + len(raw)
    return np.concatenate([*found, finished(open_sum, open_length, np.full(len(open_sum), open_end))])


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The distinct hashed shingles of ``words`` words, ascending.

    A text with fewer words has all of them as its only shingle; one without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(BASE) + hashes[i:len(hashes) - width + 1 + i])
    return np.unique(total)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of the set, equal for equal sets."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True)


def count_vector(shingles: np.ndarray, groups: int) -> np.ndarray:
    """How many shingles fall into each of ``groups`` groups, a power of two."""
    shift = np.uint64(64 - (groups.bit_length() - 1))
    return np.bincount((shingles >> shift).astype(np.int64), minlength=groups).astype(np.int32)
