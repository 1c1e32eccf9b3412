"""Word shingles of texts as sets of 64-bit hashes, and similarity sketches of such sets."""

from __future__ import annotations

import math

import numpy as np
from xxhash import xxh3_64_intdigest

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words of the whole UTF-8 text.

    Words lie between ASCII white space; A-Z count as a-z. A text with fewer
    words has its whole word sequence as its one shingle, an empty one none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * ODD + hashes[k : k + len(runs)]
    return np.unique(mix(runs))


def similarity_sketch(items: np.ndarray, places: int) -> np.ndarray:
    """A sketch of ``places`` coordinates; two sets agree in each with a probability of their Jaccard similarity.

    In each round every item falls with a random value into a random place,
    and a place keeps its smallest value, earlier rounds first. Rounds go on
    until every place is full; from round ``places`` on, each round serves
    one place with all items, so that the last places fill as well. Filling
    by rounds spreads items evenly over places, which keeps the share of
    agreeing places closer to the similarity than independent minima do.
    """
    sketch = np.full(places, np.iinfo(np.uint64).max, np.uint64)
    done = 0
    while done < places and (sketch == np.iinfo(np.uint64).max).any():
        rounds = np.arange(done, min(places, done + math.ceil(1.5 * places * math.log(places + 1) / len(items))), dtype=np.uint64)
        value = mix(items[None, :] + (rounds[:, None] + np.uint64(1)) * ODD)
        place = (value & np.uint64(0xFFFFFFFF)) % np.uint64(places)
        ranked = (rounds[:, None] << np.uint64(32)) | (value >> np.uint64(32))
        np.minimum.at(sketch, place.ravel().astype(np.int64), ranked.ravel())
        done += len(rounds)
    free = np.flatnonzero(sketch == np.iinfo(np.uint64).max)
    turns = (places + free).astype(np.uint64)
    values = mix(items[None, :] + (turns[:, None] + np.uint64(1)) * ODD) >> np.uint64(32)
    sketch[free] = (turns << np.uint64(32)) | values.min(axis=1, initial=np.iinfo(np.uint64).max >> 32)
    return sketch


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One signed 64-bit key per band of equally many coordinates; sets with an equal band get an equal key."""
    rows = sketch.reshape(bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in rows.T:
        keys = mix(keys * ODD + column)
    return keys.view(np.int64)
