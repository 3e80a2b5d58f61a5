"""Simple-8b: word-aligned coding of whole numbers, vectorised.

A 64-bit word holds a selector in its upper 4 bits and 60 bits of payload.
Selectors 1 to 14 pack a fixed count of equally wide numbers, from 60 of one
bit to a single one of 60 bits.  A larger number is an escape: selector 0, whose
payload is the number's place in a list of 64-bit exceptions.  So every word
can be decoded without looking at another one.

Numbers are coded in blocks of :data:`BLOCK`.  Blocks are independent, which
lets the encoder fill one word of every block at a time, and their first words
are listed, so a reader can start at any block.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
#: How many numbers of how many bits each selector packs.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
SINGLE = len(COUNTS) - 1
PAYLOAD = np.uint64((1 << 60) - 1)


def _bits(numbers: np.ndarray) -> np.ndarray:
    """Bits that each number needs, at least 1; 61 for escapes."""
    need = SMALL[np.minimum(numbers, len(SMALL) - 1)]
    large = np.flatnonzero(numbers >= len(SMALL))
    need[large] = _compared(numbers[large])
    return need


def _compared(numbers: np.ndarray) -> np.ndarray:
    need = np.ones(len(numbers), np.uint8)
    for width in sorted(set(WIDTHS.tolist())):
        need[numbers >> np.uint64(width) > 0] = width + 1
    return need


#: Bits of the numbers below 65,536, among which most token ids are.
SMALL = _compared(np.arange(1 << 16, dtype=np.uint64))


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes an array of uint64: the words, the first word of each block with
    the number of words behind the last one, and the exceptions."""
    n = len(numbers)
    need = _bits(numbers)
    # the densest selector that fits at each place: a window holds `count` numbers
    choice = np.full(n, SINGLE, np.uint8)
    choice[need > 60] = 0
    widest = {1: need}
    for count in sorted(set(COUNTS.tolist())):
        if count == 1:
            continue
        half = max(c for c in widest if c < count)
        while half * 2 < count:  # windows of double length until two cover the count
            widest[half * 2] = _wider(widest[half], half)
            half *= 2
        widest[count] = _wider(widest[half], count - half)
        s = int(np.flatnonzero(COUNTS == count)[0])
        np.copyto(choice, s, where=widest[count] <= WIDTHS[s])
    place = np.arange(0, n, BLOCK)
    stop = np.minimum(place + BLOCK, n)
    lanes, block, words, first, used = place.copy(), np.arange(len(place)), [], [], []
    while len(block):
        s = choice[lanes].copy()
        over = lanes + COUNTS[s] > stop[block]
        while over.any():  # a window may not leave its block: take a sparser one
            s[over] += 1
            over = lanes + COUNTS[s] > stop[block]
        first.append(lanes)
        words.append(s)
        used.append(block)
        lanes = lanes + COUNTS[s]
        left = lanes < stop[block]
        lanes, block = lanes[left], block[left]
    if not first:
        return np.empty(0, np.uint64), np.zeros(1, np.int64), np.empty(0, np.uint64)
    at, selector, owner = np.concatenate(first), np.concatenate(words), np.concatenate(used)
    order = np.argsort(at)
    at, selector = at[order], selector[order]
    coded = selector.astype(np.uint64) << np.uint64(60)
    for s in range(1, len(COUNTS)):
        mine = np.flatnonzero(selector == s)
        start, payload = at[mine], np.zeros(len(mine), np.uint64)
        for i in range(COUNTS[s]):
            payload |= numbers[start + i] << np.uint64(i * WIDTHS[s])
        coded[mine] |= payload
    escaped = np.flatnonzero(selector == 0)
    coded[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    starts = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(place)))))
    return coded, starts.astype(np.int64), numbers[at[escaped]]


def _wider(widest: np.ndarray, by: int) -> np.ndarray:
    """Maximum of each place and the one ``by`` later; 255 behind the end."""
    out = np.full(len(widest), 255, np.uint8)
    if by < len(widest):
        np.maximum(widest[:-by], widest[by:], out=out[:-by])
    return out


def decode(words: np.ndarray, exceptions: np.ndarray) -> np.ndarray:
    """The numbers of any run of words, as uint64."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    at = np.cumsum(counts) - counts
    out = np.empty(int(counts.sum()), np.uint64)
    for s in range(1, len(COUNTS)):
        mine = np.flatnonzero(selector == s)
        if len(mine):
            mask = np.uint64((1 << int(WIDTHS[s])) - 1)
            for i in range(COUNTS[s]):
                out[at[mine] + i] = words[mine] >> np.uint64(i * WIDTHS[s]) & mask
    escaped = selector == 0
    out[at[escaped]] = exceptions[(words[escaped] & PAYLOAD).astype(np.int64)]
    return out
