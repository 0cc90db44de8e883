"""Encoding texts with a byte-level tokenizer, remembering the ids of frequent words."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

if TYPE_CHECKING:
    from tokenizers import Tokenizer

REMEMBERED = 200_000  # parts of texts that a worker has met lately; it keeps as many older ones
REMEMBERED_WORDS = 500_000  # words that a worker keeps in columns, in about 40 bytes each
TEXT_BYTES = 4_000_000  # of texts whose words are looked up together

# Characters up to U+024F, by what byte-level tokenizers take together before they look up pieces.
_COMMON = [*map(chr, range(0x250))]
_LETTERS = "".join(c for c in _COMMON if c.isalpha())
_NUMBERS = "".join(c for c in _COMMON if c.isnumeric())
_SIGNS = "".join(re.escape(c) for c in _COMMON if not (c.isalpha() or c.isnumeric() or c.isspace()))
PART = re.compile(
    rf"'(?:[sdmt]|ll|ve|re)[{_LETTERS}]*| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[{_SIGNS}]+|[^\S ](?=\S)|\s+\S*"
)
ONE_PIECE = re.compile(rf" ?(?:[{_LETTERS}]+|[{_NUMBERS}]+|[{_SIGNS}]+)")
# Tokenizers may class these in another way, or join them to the characters around them.
UNCOMMON = re.compile("[\r\x1c-\x1f²³¹ɐ-\U0010ffff]")
WORD_START = re.compile(r"(?<=\S)(?= \S)")

# The same by bytes of UTF-8. Visible are those that begin a character which is never white space.
_BYTES = np.arange(256)
_BREAK = (_BYTES >= 9) & (_BYTES <= 13)
_SPACE = _BREAK | (_BYTES == 32)
_ALPHANUMERIC = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
_SIGN = (_BYTES > 32) & (_BYTES < 127) & ~_ALPHANUMERIC
_VISIBLE = _SIGN | _ALPHANUMERIC | (_BYTES >= 0xC3) & (_BYTES < 0xE0) | (_BYTES >= 0xE4) & (_BYTES < 0xF5)

# They write bytes as visible characters: printable Latin-1 as it is, the rest from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: b for b in _PRINTABLE} | {
    b: 256 + n for n, b in enumerate(sorted(set(range(256)) - _PRINTABLE))
}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, read where the job starts; workers get its text."""
    return Path(path).read_text(encoding="utf-8")


@cache
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process, which keeps what it knows from task to task."""
    return WordEncoder(definition)


def forget_encoders() -> None:
    """Drop this worker's encoders, for jobs that need the room and encode nothing."""
    word_encoder.cache_clear()


def cut_words(text: str) -> list[str]:
    """Cut a text before each single space between visible characters, where a new piece always begins."""
    return WORD_START.split(text)


def cut_parts(text: str) -> list[str]:
    """Cut a text into parts that can be encoded one by one: words, numbers and signs, each with a space before it.

    White space that runs on stays with what follows, and words with uncommon characters stay whole.
    """
    if not UNCOMMON.search(text):
        return PART.findall(text)
    return [part for word in cut_words(text) for part in ([word] if UNCOMMON.search(word) else PART.findall(word))]


def cut_texts(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Cut texts without nulls into words that can be encoded one by one.

    Also returns the number of words before each text, and that of all words.
    A word begins with the last white space before it, or behind that if it is
    no plain space, and ends before signs.
    """
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    visible = _VISIBLE[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[:-2] = _SPACE[data[:-1]] & visible[1:]
    begins[ends[ends > 0] - 1] = False  # what follows there is another text
    begins[1:-1] |= _BREAK[data[:-1]] & visible[1:] | _ALPHANUMERIC[data[:-1]] & _SIGN[data[1:]]
    begins[ends] = True
    starts = np.flatnonzero(begins)
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return words, np.searchsorted(starts, ends)


def encode_parts(tokenizer: Tokenizer, parts: list[str]) -> list[list[int]]:
    """The ids of parts of a text.

    Most parts are one piece to the tokenizer. Those go straight to its model,
    past the work on offsets, which takes much longer than the look-up itself.
    """
    model, out, others = tokenizer.model, [], []
    for part in parts:
        if ONE_PIECE.fullmatch(part) and not UNCOMMON.search(part):
            out.append([token.id for token in model.tokenize(part.encode().decode("latin-1").translate(BYTE_CHARACTERS))])
        else:
            others.append((len(out), part))
            out.append([])
    for (at, _), encoded in zip(others, tokenizer.encode_batch_fast([part for _, part in others], add_special_tokens=False)):
        out[at] = encoded.ids
    return out


class WordEncoder:
    """Encodes whole texts exactly as the tokenizer does, part by part.

    The ids of parts met lately are remembered. When there are many, those that
    were not met again since the last time are dropped.

    Added tokens such as ``<|endoftext|>`` have ids of their own and may take in
    white space around them, so a text that holds one is left to the tokenizer.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores are busy with other tasks
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.words, self.word_ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian integers of type ``dtype``."""
        if not text:
            return b""
        if any(token in text for token in self.added):
            return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts = cut_parts(text)
        try:
            return b"".join([self.known[part] for part in parts])
        except KeyError:
            self._learn(set(parts))
        return b"".join([self.known[part] for part in parts])

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, as ``encode`` gives them. Many texts take much less time together."""
        texts = texts.cast(pa.large_string()).fill_null("")
        group = np.cumsum(pc.binary_length(texts).to_numpy()) // TEXT_BYTES
        first = np.unique(group, return_index=True)[1].tolist()
        for start, end in zip(first, first[1:] + [len(texts)]):
            yield from self._encode_together(texts[start:end])

    def _encode_together(self, texts: pa.LargeStringArray) -> Iterator[bytes]:
        with_added = np.zeros(len(texts), bool)
        for token in self.added:
            with_added |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        words, before = cut_texts(pc.if_else(pa.array(with_added), pa.scalar("", pa.large_string()), texts))
        words = words.dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        _, offsets, data = ids.buffers()
        ends, data = np.frombuffer(offsets, np.int64)[before].tolist(), memoryview(data or b"")
        for at, (start, end) in enumerate(zip(ends, ends[1:])):
            yield self.encode(texts[at].as_py()) if with_added[at] else bytes(data[start:end])

    def _ids_of(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of different words. Words that were not met for longest are forgotten first."""
        at = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().copy()
        new, stay = at < 0, np.ones(len(self.words), bool)
        stay[at[~new]] = False
        at[new] = len(self.words) + np.arange(new.sum())
        learned = encode_parts(self.tokenizer, words.filter(pa.array(new)).to_pylist())
        learned = pa.array([self._bytes(ids) for ids in learned], pa.large_binary())
        ids, stay = pa.concat_arrays([self.word_ids, learned]).take(pa.array(at)), pa.array(stay)
        self.words = pa.concat_arrays([words, self.words.filter(stay)])[:REMEMBERED_WORDS]
        self.word_ids = pa.concat_arrays([ids, self.word_ids.filter(stay)])[:REMEMBERED_WORDS]
        return ids

    def _learn(self, parts: set[str]) -> None:
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        new = []
        for part in parts:
            if part not in self.known:
                if part in self.older:
                    self.known[part] = self.older[part]
                else:
                    new.append(part)
        self.known.update(zip(new, [self._bytes(ids) for ids in encode_parts(self.tokenizer, new)]))

    def _bytes(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()
