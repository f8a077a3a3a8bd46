"""Hashed word shingles of many texts at once, in numpy.

A-Z count as lower case; words are runs of characters other than blanks and the control
characters 9 to 13. Hashes have 64 bits.
"""

from functools import cache

import numpy as np


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def _weights(bits: int) -> np.ndarray:
    return mixed(np.arange(1 << bits, dtype=np.uint64)) | np.uint64(1)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    data = np.where((data >= 65) & (data <= 90), data + 32, data)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    before = np.concatenate([[True], blank[:-1]])
    starts = np.flatnonzero(~blank & before)
    ends = np.concatenate([[0], np.cumsum([len(e) + 1 for e in encoded])])
    counts = np.diff(np.searchsorted(starts, ends))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    data, blank = data[starts[0]:], blank[starts[0]:]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff([*starts, len(data)]))
    weights = _weights(max(10, int(place.max()).bit_length()))
    valued = np.where(blank, np.uint64(0), (data.astype(np.uint64) + np.uint64(1)) * weights[place])
    return mixed(np.add.reduceat(valued, starts)), counts


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The distinct shingles of ``size`` words of each text, sorted.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    words, counts = word_hashes(texts)
    partial = [words]
    for k in range(1, size):
        longer = partial[-1][:len(words) - k]
        partial.append(mixed(longer * np.uint64(3) + words[k:]))
    first, out = 0, []
    for count in counts.tolist():
        if count >= size:
            out.append(np.unique(partial[-1][first:first + count - size + 1]))
        else:
            out.append(partial[count - 1][first:first + 1] if count else words[:0])
        first += count
    return out
