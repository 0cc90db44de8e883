"""Aligning the tokens of two tokenizers with inverted bitmaps of token pairs.

A byte-level tokenizer (A) and a piece tokenizer (B) encode the same bytes. Byte
offsets where tokens of both end cut them into groups; two tokens are linked if
their bytes overlap. For every pair of ids a compressed bitmap tells which
documents link it, and further bit planes how often beyond the first time.
Counting bits gives the documents and links of a pair in the whole corpus. The
bitmaps are then read as postings, which return each pair's count to the
documents that hold it.

Documents are dealt to blocks of at most 65,536. Each block has its own bitmaps,
so one of a pair that is in every document stays small, and the union over
blocks needs no more than sums.

Texts are cut where neither tokenizer can join characters, and what frequent
parts encode to is remembered.

A text that is null or empty, or that B doesn't give back byte by byte, has no
tokens: its numbers are zero and its checksum is empty. Repeated rows and ids are
documents of their own; extra columns are ignored. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storing import stored
from stationlake.llm.tokenizing import BYTE_CHARACTERS, PART, UNCOMMON, cut_parts, cut_words, encode_parts, read_tokenizer, tokenizer_file
from stationlake.sources.tables import read_table

BLOCK_DOCUMENTS = 1 << 16
BLOCK_POSTINGS = 2_000_000
LETTERS_AT_ONCE = 1_000_000
REMEMBERED = 250_000  # parts of texts that a worker knows when it starts a block

Batches = Iterator[pa.RecordBatch]

PAIR_FIELDS = pa.schema([
    ("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("members", pa.int64()), ("bitmap", pa.binary()),
])
DOCUMENT_FIELDS = pa.schema([
    ("doc_id", pa.int64()), ("row", pa.int32()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()),
])
ENCODED = pa.schema([("block", pa.int64()), *DOCUMENT_FIELDS, *PAIR_FIELDS])
ENCODED_TYPE = (
    "block long, doc_id long, row int, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "a int, b int, plane int, members long, bitmap binary"
)


@cache
def aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of this worker process, which keeps what it knows from task to task."""
    return Aligner(definition, model)


class Aligner:
    """Encodes texts with both tokenizers, part by part, and links their tokens."""

    def __init__(self, definition: str, model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores are busy with other tasks
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        byte_of = {chr(character): byte for byte, character in BYTE_CHARACTERS.items()}
        special = self.a.get_added_tokens_decoder()
        self.a_bytes = [
            b"" if i in special else bytes(byte_of[c] for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())
        ]
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(pieces)
        ]
        # A line feed belongs to no longer piece. Behind one, no space is put before a part.
        self.before = self.b.encode("\n")
        plain = [p.decode() for i, p in enumerate(self.b_bytes) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))]
        # Otherwise words are left whole.
        self.parts_stand_alone = all(len(PART.findall(p)) == 1 for p in plain if not UNCOMMON.search(p))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = array("q")  # tokens of A and B, groups and links of each part
        self.links = array("q")  # positions in ``pairs``, part after part
        self.pairs: dict[tuple[int, int], int] = {}

    def parts(self, text: str) -> list[str]:
        """Cut a text where no token of either side can reach across."""
        return cut_parts(text) if self.parts_stand_alone else cut_words(text)

    def learn(self, parts: list[str]) -> None:
        others = self.b.encode([f"\n{part}" for part in parts], num_threads=1)
        for part, one, other in zip(parts, encode_parts(self.a, parts), others):
            self.known[part] = len(self.groups)
            self._align(part.encode(), one, other[len(self.before):])

    def _align(self, text: bytes, a: list[int], b: list[int]) -> None:
        a_ends, b_ends = ([len(table[i]) for i in ids] for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        if b"".join([self.a_bytes[i] for i in a]) != text or b"".join([self.b_bytes[i] for i in b]) != text:
            self.groups.append("")
            self.sizes.extend((0, 0, 0, 0))
            return
        groups, n_links = [], 0
        i = j = first_i = first_j = 0
        a_end, b_end = a_ends[0], b_ends[0]
        while True:
            self.links.append(self.pairs.setdefault((a[i], b[j]), len(self.pairs)))
            n_links += 1
            step_a, step_b = a_end <= b_end, b_end <= a_end
            i, j = i + step_a, j + step_b
            if step_a and step_b:
                groups.append(f"{','.join(map(str, a[first_i:i]))}|{','.join(map(str, b[first_j:j]))}")
                first_i, first_j = i, j
                if i == len(a):
                    break
            a_end += a_ends[i] if step_a else 0
            b_end += b_ends[j] if step_b else 0
        self.groups.append(";".join(groups))
        self.sizes.extend((len(a), len(b), len(groups), n_links))


def _expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of ranges, range after range."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Block:
    """Documents whose positions share one set of bitmaps."""

    def __init__(self, number: int) -> None:
        self.number = number
        self.documents: list[tuple] = []
        self.postings: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.filled = 0

    @property
    def full(self) -> bool:
        return self.filled >= BLOCK_POSTINGS or len(self.documents) >= BLOCK_DOCUMENTS

    def add(self, tokens: Aligner, ids: list[int | None], texts: list[str | None]) -> None:
        cut = [tokens.parts(f" {text}") if text else [] for text in texts]
        tokens.learn(list({part for parts in cut for part in parts if part not in tokens.known}))
        sizes = np.frombuffer(tokens.sizes, np.int64).reshape(-1, 4) if tokens.sizes else np.zeros((0, 4), np.int64)
        links = np.frombuffer(tokens.links, np.int64) if tokens.links else np.zeros(0, np.int64)
        ends = np.cumsum(sizes[:, 3])
        found = []
        for doc_id, parts in zip(ids, cut):
            known = [tokens.known[part] for part in parts]
            at = np.array(known, np.int64)
            total, digest = (0, 0, 0, 0), ""
            if len(at) and sizes[at, 0].all():
                total = sizes[at].sum(axis=0).tolist()
                digest = hashlib.sha256(";".join([tokens.groups[k] for k in known]).encode()).hexdigest()
                linked = links[_expand(ends[at] - sizes[at, 3], sizes[at, 3])]
                found.append(linked << 16 | len(self.documents))
            self.documents.append((doc_id, len(self.documents), *total, digest))
        if found:
            postings, times = np.unique(np.concatenate(found), return_counts=True)
            self.postings.append(postings)
            self.times.append(times)
            self.filled += len(postings)

    def batches(self, tokens: Aligner) -> Iterator[pa.RecordBatch]:
        columns = zip(*self.documents)
        yield self._batch({field.name: pa.array(c, field.type) for field, c in zip(DOCUMENT_FIELDS, columns)})
        if not self.postings:
            return
        postings, more = np.concatenate(self.postings), np.concatenate(self.times) - 1
        order = np.argsort(postings, kind="stable")
        postings, more = postings[order], more[order]
        names = np.array(list(tokens.pairs), np.int32)
        yield self._plane(names, postings, 0)
        plane = 1
        while (more >> (plane - 1)).any():
            yield self._plane(names, postings[more >> (plane - 1) & 1 > 0], plane)
            plane += 1

    def _plane(self, names: np.ndarray, postings: np.ndarray, plane: int) -> pa.RecordBatch:
        pairs, starts, counts = np.unique(postings >> 16, return_index=True, return_counts=True)
        rows = (postings & 0xFFFF).astype("<u2")
        bitmaps = [
            pack_rows(rows[start:start + n], len(self.documents)) for start, n in zip(starts.tolist(), counts.tolist())
        ]
        return self._batch({
            "a": pa.array(names[pairs, 0]), "b": pa.array(names[pairs, 1]), "members": pa.array(counts, pa.int64()),
            "plane": pa.array(np.full(len(pairs), plane, np.int32)), "bitmap": pa.array(bitmaps, pa.binary()),
        })

    def _batch(self, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        columns["block"] = pa.array(np.full(n, self.number, np.int64))
        return pa.record_batch([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in ENCODED], schema=ENCODED)


def pack_rows(rows: np.ndarray, size: int) -> bytes:
    """A set of ascending 16-bit positions below ``size``: as they are, or as bits where those are no longer."""
    width = (size + 7) // 8
    if 2 * len(rows) < width:
        return rows.tobytes()
    bits = np.zeros(size, np.uint8)
    bits[rows] = 1
    return np.packbits(bits).tobytes()


def add_postings(scores: np.ndarray, bitmaps: list[bytes], weights: np.ndarray) -> None:
    """Add the weights of each bitmap to the scores (a column for each) of the documents in it."""
    width = (len(scores) + 7) // 8
    lengths = np.fromiter(map(len, bitmaps), np.int64, len(bitmaps))
    for at in np.flatnonzero(lengths == width).tolist():
        rows = np.flatnonzero(np.unpackbits(np.frombuffer(bitmaps[at], np.uint8), count=len(scores)))
        scores[rows] += weights[at]
    sparse = np.flatnonzero(lengths < width)
    rows = np.frombuffer(b"".join([bitmaps[at] for at in sparse.tolist()]), "<u2")
    for column in range(scores.shape[1]):
        np.add.at(scores[:, column], rows, np.repeat(weights[sparse, column], lengths[sparse] // 2))


def encode_pairs(documents: DataFrame, tokenizer_path: str, model_path: str) -> DataFrame:
    """Documents with their numbers, and the bitmaps of all pairs (rows that have ``a`` and ``b``), by block."""
    definition, model = read_tokenizer(tokenizer_path), Path(model_path).read_bytes()

    def encode(batches: Batches) -> Batches:
        from pyspark import TaskContext

        tokens = aligner(definition, model)
        number = TaskContext.get().partitionId() << 32
        block = Block(number)
        for batch in batches:
            ids, texts, letters = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc_id)
                texts.append(text.as_py())
                letters += len(texts[-1] or "")
                if letters >= LETTERS_AT_ONCE or len(block.documents) + len(ids) == BLOCK_DOCUMENTS:
                    block.add(tokens, ids, texts)
                    ids, texts, letters = [], [], 0
                    if block.full:
                        yield from block.batches(tokens)
                        block = Block(block.number + 1)
                        if len(tokens.known) > REMEMBERED:
                            tokens.forget()
            block.add(tokens, ids, texts)
        if block.documents:
            yield from block.batches(tokens)
        if len(tokens.known) > REMEMBERED:
            tokens.forget()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, ENCODED_TYPE)


def pair_counts(bitmaps: DataFrame) -> DataFrame:
    """For each pair of ids (``a``, ``b``) the documents that link it, its links, and whether ``b`` has none with more."""
    weight = F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    counts = bitmaps.groupBy("a", "b").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("members"))).alias("documents"),
        F.sum(F.col("members") * weight).alias("links"))
    counts = stored(counts, "token-pairs")
    return counts.join(counts.groupBy("b").agg(F.max("links").alias("most")), "b").select(
        "a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))


def _score(block: pa.Table, counts: pa.Table) -> pa.Table:
    """Numbers of one block's documents with the links that their postings return."""
    documents = block.filter(pc.is_valid(block["row"])).select(DOCUMENT_FIELDS.names)
    bitmaps = block.filter(pc.is_valid(block["bitmap"]))
    scores = np.zeros((documents.num_rows, 2), np.int64)
    if bitmaps.num_rows:
        pairs, known = ((t["a"].to_numpy().astype(np.int64) << 32) + t["b"].to_numpy() for t in (bitmaps, counts))
        order = np.argsort(known)
        at = order[np.searchsorted(known[order], pairs)]
        times = np.left_shift(1, np.maximum(bitmaps["plane"].to_numpy().astype(np.int64) - 1, 0))
        weights = np.stack([counts["best"].to_numpy()[at] * times, counts["links"].to_numpy()[at] * times], axis=1)
        add_postings(scores, bitmaps["bitmap"].to_pylist(), weights)
    own = scores[documents["row"].to_numpy()]
    return documents.drop_columns(["row"]).append_column("n_best", pa.array(own[:, 0])).append_column(
        "count_sum", pa.array(own[:, 1]))


def aligned_documents(documents: DataFrame, tokenizer_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """One row per document: tokens of both sides, groups, links, and how usual its links are in the corpus.

    ``n_best`` counts the links whose pair has the most links of all with that id of B,
    ``count_sum`` adds up the corpus-wide links of every link's pair.
    """
    encoded = stored(encode_pairs(
        documents, tokenizer_path or tokenizer_file(), model_path or tokenizer_file("piece_bpe_32k.model")), "token-pairs")
    bitmaps = encoded.where("a IS NOT NULL").select("block", *PAIR_FIELDS.names)
    # Only the names of pairs travel to their counts, and the counts back to the blocks.
    held = bitmaps.where("plane = 0").select(F.col("block").alias("of"), "a", "b")
    counts = held.join(pair_counts(bitmaps), ["a", "b"]).select(
        "of", F.col("a").alias("a"), F.col("b").alias("b"), "links", "best")
    return (
        encoded.groupBy("block").cogroup(counts.groupBy("of"))
        .applyInArrow(_score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                              "n_best long, count_sum long")
    )


def token_links(spark: SparkSession, root: str) -> DataFrame:
    """Both tokenizers' tokens of every row of ``documents``, aligned and counted."""
    return aligned_documents(read_table(spark, root, "documents"))
