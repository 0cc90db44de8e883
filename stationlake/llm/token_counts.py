"""Keeping token counts of documents up to date while they are edited.

A document is cut into segments at places where its tokens can't run on. A
tree over the segments holds sums of characters and tokens. An edit is located
through the character sums; only the segments that it touches are encoded
again, together with a neighbour where white space now runs over the border,
and the sums above them are corrected. The segments are returned with their
counts; given back with later edits, they spare encoding the whole text again.

Edits apply in order; offsets count characters of the text as it is by then
and are held to its length. A null text is empty; null edits change nothing.
Repeated rows are counted one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.tokenizing import read_tokenizer, tokenizer_file, word_encoder

SEGMENT = 400  # characters, at least
TEXTS_AT_ONCE = 500
SEGMENTS = pa.list_(pa.struct({"text": pa.string(), "n_chars": pa.int64(), "n_tokens": pa.int64()}))
BORDER = re.compile(r"(?<=[^\s\x1c-\x1f\x85]) ")


class CountedText:
    """A text with the number of its tokens. ``counted`` holds its segments if they are known."""

    def __init__(self, text: str, encoder, counted: list[dict] | None = None) -> None:
        self.encoder, self.encoded = encoder, 0
        counted = counted or self._counted(list(self._cut(text)) or [""])
        self.segments = [s["text"] for s in counted]
        self.size = 1 << (len(self.segments) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)  # characters and tokens below each node
        leaves = slice(self.size, self.size + len(self.segments))
        self.sums[leaves] = [(s["n_chars"], s["n_tokens"]) for s in counted]
        for node in range(self.size - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    @staticmethod
    def _cut(text: str) -> Iterator[str]:
        start = 0
        while border := BORDER.search(text, start + SEGMENT):
            yield text[start:border.start()]
            start = border.start()
        if start < len(text):
            yield text[start:]

    def _counted(self, segments: list[str]) -> list[dict]:
        return [{"text": s, "n_chars": len(s), "n_tokens": self._count(s)} for s in segments]

    def counted(self) -> list[dict]:
        """The segments with their characters and tokens. Those that edits made long are cut again."""
        out = []
        for text, (chars, tokens) in zip(self.segments, self.sums[self.size:].tolist()):
            pieces = list(self._cut(text))
            out += self._counted(pieces) if len(pieces) > 1 else [{"text": text, "n_chars": chars, "n_tokens": tokens}] * len(pieces)
        return out

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return len(self.encoder.encode(text)) // self.encoder.dtype.itemsize

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def __str__(self) -> str:
        return "".join(self.segments)

    def _locate(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at`` and where it begins."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            if at >= before + self.sums[node, 0] and self.sums[node + 1, 0]:
                before += int(self.sums[node, 0])
                node += 1
        return node - self.size, before

    def edit(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        length = int(self.sums[1, 0])
        start = min(max(start, 0), length)
        end = min(max(end, start), length)
        first, before = self._locate(start)
        last, last_before = self._locate(end)
        head = self.segments[first][:start - before]
        tail = self.segments[last][end - last_before:]
        text = head + new + tail
        # A segment must begin with a space after a visible character.
        while first > 0 and text[:1] != " ":
            first -= 1
            text = self.segments[first] + text
        while last + 1 < len(self.segments) and (not text or text[-1].isspace()):
            last += 1
            text += self.segments[last]
        for at in range(first, last + 1):
            self._put(at, text if at == first else "")

    def _put(self, at: int, text: str) -> None:
        self.segments[at] = text
        node = at + self.size
        change = np.array([len(text), self._count(text)]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def count_edited(
    documents: DataFrame, tokenizer_path: str | None = None, counted_before: bool = False, with_segments: bool = True
) -> DataFrame:
    """Token counts of documents before and after their ``edits``, an array of (``start``, ``end``, ``text``).

    ``n_encoded`` is the number of characters that the edits had encoded again.
    ``segments`` holds the edited text in counted pieces, if ``with_segments``.
    With ``counted_before``, documents are read from the ``segments`` that an
    earlier call returned, else from their ``text``. Other columns are ignored, and
    an empty table gives no rows.
    """
    definition = read_tokenizer(tokenizer_path or tokenizer_file())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some, rows = batch.slice(at, TEXTS_AT_ONCE), []
                for content, edits in zip(some.column("content"), some.column("edits")):
                    text, segments = ("", content.as_py()) if counted_before else (content.as_py() or "", None)
                    counted = CountedText(text, word_encoder(definition), segments)
                    before, first = counted.tokens, counted.encoded
                    for e in edits.as_py() or ():
                        if e and e["start"] is not None:
                            counted.edit(e["start"], e["start"] if e["end"] is None else e["end"], e["text"] or "")
                    rows.append((before, counted.tokens, counted.encoded - first, counted.counted() if with_segments else None))
                before, after, encoded, segments = zip(*rows)
                columns = {
                    "doc_id": some.column("doc_id"), "n_before": pa.array(before, pa.int64()),
                    "n_tokens": pa.array(after, pa.int64()), "n_encoded": pa.array(encoded, pa.int64()),
                }
                yield pa.record_batch(columns | ({"segments": pa.array(segments, SEGMENTS)} if with_segments else {}))

    content = F.col("segments" if counted_before else "text").alias("content")
    kinds = "doc_id long, n_before long, n_tokens long, n_encoded long"
    if with_segments:
        kinds += ", segments array<struct<text:string,n_chars:long,n_tokens:long>>"
    return documents.select(F.col("doc_id").cast("long"), content, "edits").mapInArrow(count, kinds)
