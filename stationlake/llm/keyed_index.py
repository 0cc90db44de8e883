"""A minimal perfect hash over document keys, with fingerprints and locations.

A key is a document id and the number of the copy among rows with that id.
Level by level, the keys left are hashed into a bit array with some room; a
key that has a bit to itself is settled there, the others go on to the next
level. A key's place is the number of set bits before its own, so places run
from 0 to the number of keys without gaps, and a look-up reads one bit per
level. Unknown keys also have places; a stored fingerprint tells them apart.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

ROOM = 2  # bits per key left at a level
WORD = 64


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def key_hash(ids: np.ndarray, copies: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of keys that differs from seed to seed."""
    start = _mix(np.array([seed + 1], np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return _mix(_mix(ids.astype(np.int64).view(np.uint64) + start) ^ copies.astype(np.int64).view(np.uint64))


@dataclass
class KeyedIndex:
    sizes: np.ndarray  # bits of each level
    bits: np.ndarray  # all levels, one after the other, as 64-bit words
    before: np.ndarray  # set bits before each word
    fingerprints: np.ndarray
    places: dict[str, np.ndarray]  # what the index stores per key

    FINGERPRINT_SEED = 1 << 20

    @classmethod
    def build(cls, ids: np.ndarray, copies: np.ndarray, values: dict[str, np.ndarray]) -> KeyedIndex:
        """Index distinct keys; ``values`` has an array entry for each of them."""
        left, sizes, levels = np.arange(len(ids)), [], []
        while len(left):
            size = -(-len(left) * ROOM // WORD) * WORD
            at = (key_hash(ids[left], copies[left], len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[at]]
        flags = np.concatenate([*levels, np.zeros(WORD, bool)])
        bits = np.packbits(flags, bitorder="little").view("<u8")
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]])
        index = cls(np.array(sizes, np.int64), bits, before, np.empty(0, np.uint32), {})
        order = np.empty(len(ids), np.int64)
        order[index._places(ids, copies)] = np.arange(len(ids))
        index.fingerprints = cls._fingerprint(ids, copies)[order]
        index.places = {name: column[order] for name, column in values.items()}
        return index

    @classmethod
    def _fingerprint(cls, ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
        return (key_hash(ids, copies, cls.FINGERPRINT_SEED) >> np.uint64(32)).astype(np.uint32)

    def _places(self, ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """Each key's place; -1 if it has no bit at any level."""
        places, left, start = np.full(len(ids), -1), np.arange(len(ids)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = start + (key_hash(ids[left], copies[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = at // WORD, (at % WORD).astype(np.uint64)
            found = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            places[left[found]] = (self.before[word] + np.bitwise_count(below))[found]
            left, start = left[~found], start + size
        return places

    def find(self, ids: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Which keys the index knows, and what it stores for those."""
        places = self._places(ids, copies)
        known = places >= 0
        known[known] = self.fingerprints[places[known]] == self._fingerprint(ids[known], copies[known])
        return known, {name: column[places[known]] for name, column in self.places.items()}

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, sizes=self.sizes, bits=self.bits, before=self.before, fingerprints=self.fingerprints,
                 **{f"place_{name}": column for name, column in self.places.items()})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> KeyedIndex:
        read = np.load(io.BytesIO(data))
        return cls(read["sizes"], read["bits"], read["before"], read["fingerprints"],
                   {name.removeprefix("place_"): read[name] for name in read.files if name.startswith("place_")})
