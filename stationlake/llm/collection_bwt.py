"""Equal stretches in a collection of short strings, by its Burrows-Wheeler transform.

The transform is built for all strings at once, column by column from the
right: every round puts one more symbol before the suffix of each string and
inserts the longer suffix where it belongs among all others. Its place follows
from the symbol and the place of the suffix it extends. For each suffix it is
also kept up to date whether it begins with the same ``width`` bytes as the one
above, which only the neighbours of a new suffix can change.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512  # rows whose symbols are counted together
ABOVE = np.tri(BLOCK, BLOCK, -1, dtype=np.uint8)  # ones before each offset in a block


def equal_windows(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ``width``-byte windows that occur at least twice in ``strings``, which are UTF-8 text.

    Returns for each its string, its offset there, and the number of its
    group; windows of one group are equal.
    """
    n = len(strings)
    lengths = np.fromiter(map(len, strings), np.int64, n)
    text = np.frombuffer(b"".join(strings) + bytes(width), np.uint8)
    present = np.flatnonzero(np.bincount(text, minlength=256))  # bytes are numbered without gaps
    number = np.zeros(256, np.uint8)
    number[present] = np.arange(len(present))
    text = number[text]
    ends = np.cumsum(lengths)
    wide = np.lib.stride_tricks.sliding_window_view(text, width)

    # Rows of the sorted suffixes. The preceding symbol is shifted by one; 0 means there is none.
    owner = np.arange(n, dtype=np.int32)
    depth = np.zeros(n, np.int16)
    symbol = _before(text, ends, lengths, owner, 0)
    alike = np.zeros(n, bool)
    blocks = np.arange(int(lengths.sum()) + n) // BLOCK * (len(present) + 1)
    newest = np.arange(n)  # row of each string's longest suffix
    going = np.flatnonzero(lengths > 0)
    for length in range(1, int(lengths.max(initial=0)) + 1):
        # A suffix goes behind the empty ones and all that sort before its symbol and its rest.
        at = n + _places(symbol, newest[going], blocks, len(present) + 1)
        size = len(owner) + len(going)
        old = np.ones(size, bool)
        old[at] = False

        def insert(column: np.ndarray, values: np.ndarray | int) -> np.ndarray:
            out = np.empty(size, column.dtype)
            out[old], out[at] = column, values
            return out

        owner, depth = insert(owner, going), insert(depth, length)
        symbol = insert(symbol, _before(text, ends, lengths, going, length))
        alike = insert(alike, False)
        newest[going] = at
        if length >= width:
            for row in (at, at[at + 1 < size] + 1):
                row = row[(depth[row] >= width) & (depth[row - 1] >= width)]
                here, above = ends[owner[row]] - depth[row], ends[owner[row - 1]] - depth[row - 1]
                alike[row] = (wide[here] == wide[above]).all(axis=1)
            broken = at[at + 1 < size] + 1
            alike[broken[depth[broken - 1] < width]] = False
        going = going[lengths[going] > length]
    group = np.cumsum(~alike)
    shared = alike.copy()
    shared[:-1] |= alike[1:]
    return owner[shared], (lengths[owner] - depth)[shared], group[shared]


def _places(symbol: np.ndarray, rows: np.ndarray, blocks: np.ndarray, symbols: int) -> np.ndarray:
    """How many rows have a smaller symbol than each of ``rows``, or the same one further up.

    Rows without a symbol don't count. Symbols are counted by block; only the
    blocks that ``rows`` lie in are looked at row by row.
    """
    own, block, offset = symbol[rows], rows // BLOCK, rows % BLOCK
    size = len(symbol) // BLOCK + 1
    counts = np.bincount(blocks[:len(symbol)] + symbol, minlength=size * symbols).reshape(size, symbols)
    upto = np.cumsum(counts, axis=0, dtype=np.int32)
    smaller = np.cumsum(upto[-1]) - upto[-1] - upto[-1, 0]
    padded = np.zeros(size * BLOCK, np.uint8)
    padded[:len(symbol)] = symbol
    alike = (padded.reshape(size, BLOCK)[block] == own[:, None]).view(np.uint8)
    return smaller[own] + (upto - counts)[block, own] + (alike & ABOVE[offset]).sum(axis=1, dtype=np.int32)


def _before(text: np.ndarray, ends: np.ndarray, lengths: np.ndarray, strings: np.ndarray, depth: int) -> np.ndarray:
    """The symbol before the suffix of length ``depth`` of each string, plus one; 0 at the string's start."""
    left = lengths[strings] > depth
    return np.where(left, text[np.where(left, ends[strings] - depth - 1, 0)] + np.uint8(1), np.uint8(0))
