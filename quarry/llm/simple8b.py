"""Simple-8b: word-aligned coding of unsigned integers.

A 64-bit word holds a 4-bit selector and a 60-bit payload with as many equally
wide values as fit. Values are coded in blocks of :data:`BLOCK`; every block
begins at a word of its own, and the offsets of the blocks let a decoder
expand all of them at once or start in the middle. A value of more than 60
bits becomes an escape word, whose payload is its place in a list of raw
values kept beside the words.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# Values per word and bits per value, by selector.
PACKINGS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
ESCAPE = 15
LONGEST = 60

COUNTS = np.array([n for n, _ in PACKINGS] + [0, 1])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(words, offsets, escapes)`` of unsigned values; ``offsets`` has the first word of each block."""
    values = np.asarray(values, np.uint64)
    blocks = -(-len(values) // BLOCK)
    # Each block is followed by zeros, so that its last word may be read past its end.
    padded = np.zeros((blocks, BLOCK + LONGEST), np.uint64)
    for block in range(blocks):
        part = values[block * BLOCK : (block + 1) * BLOCK]
        padded[block, : len(part)] = part
    selectors = _selectors(padded)
    steps = COUNTS[selectors]

    # Walk all blocks in step: a word starts where the one before it ended.
    sizes = np.full(blocks, BLOCK)
    if blocks:
        sizes[-1] = len(values) - (blocks - 1) * BLOCK
    row, place, starts = np.arange(blocks), np.zeros(blocks, np.int64), []
    while len(row):
        starts.append(row * padded.shape[1] + place)
        place = place + steps[row, place]
        more = place < sizes[row]
        row, place = row[more], place[more]
    starts = np.sort(np.concatenate(starts)) if starts else np.empty(0, np.int64)

    flat, chosen = padded.ravel(), selectors.ravel()[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector, (count, bits) in enumerate(PACKINGS):
        here = np.flatnonzero(chosen == selector)
        for lane in range(count):
            words[here] |= flat[starts[here] + lane] << np.uint64(lane * bits)
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    offsets = np.searchsorted(starts, np.arange(blocks) * padded.shape[1])
    return words, offsets.astype(np.int32), flat[starts[escaped]]


def _selectors(padded: np.ndarray) -> np.ndarray:
    """For each position the selector that packs the most values from there on."""
    widths = [width for _, width in PACKINGS] + [LONGEST + 1]
    bits = np.full(padded.shape, widths[0], np.uint8)
    for width, wider in zip(widths, widths[1:], strict=False):
        bits[padded >> np.uint64(width) != 0] = wider

    # widest[n]: the most bits that any of the next n values needs, for n = 1, 2, 4, ...
    widest = {1: bits}
    for n in (2, 4, 8, 16, 32):
        widest[n] = _over(widest[n // 2], n // 2)
    selectors = np.full(padded.shape, ESCAPE, np.uint8)
    for selector in reversed(range(len(PACKINGS))):
        count, width = PACKINGS[selector]
        power = 1 << (count.bit_length() - 1)
        selectors[_over(widest[power], count - power) <= width] = selector
    return selectors


def _over(bits: np.ndarray, ahead: int) -> np.ndarray:
    """The larger of each value and the one ``ahead`` places further in its row."""
    out = bits.copy()
    if ahead:
        np.maximum(out[:, :-ahead], bits[:, ahead:], out=out[:, :-ahead])
    return out


def decode(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values that :func:`encode` coded, all words expanded at once."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[chosen]) - COUNTS[chosen]
    block = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
    at = before - before[offsets][block] + block * (BLOCK + LONGEST) if len(words) else before
    out = np.zeros(len(offsets) * (BLOCK + LONGEST), np.uint64)
    for selector, (lanes, bits) in enumerate(PACKINGS):
        here = np.flatnonzero(chosen == selector)
        mask = np.uint64((1 << bits) - 1)
        for lane in range(lanes):
            out[at[here] + lane] = (words[here] >> np.uint64(lane * bits)) & mask
    escaped = np.flatnonzero(chosen == ESCAPE)
    out[at[escaped]] = escapes[(words[escaped] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out.reshape(-1, BLOCK + LONGEST)[:, :BLOCK].ravel()[:count]
