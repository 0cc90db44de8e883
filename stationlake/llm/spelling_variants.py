"""Grouping the spelling variants of a corpus by products of letter-count blocks.

A word's letter counts are a vector. One replaced letter moves it by a squared
distance of two, one inserted or deleted letter by one. Words are dealt to
blocks by length and by how their letters fall into a few letter groups; a
single edit leads to the same block or to one of a few neighbours. For each pair
of such blocks one matrix product gives all squared distances, and the pairs at
the right distance are compared letter by letter.

Blocks are cut into chunks of bounded size and every two chunks that can hold
near words are one group, so no task grows with the corpus. Groups return how
many near words each word has and the most frequent of them, never pairs.

A null text has no words, and a missing document id counts as empty text.
Repeated rows count again; extra columns are ignored. An empty table gives no
words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storing import stored
from stationlake.sources.tables import read_table

LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
RUN = re.compile("[a-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

DROP_ONE_IN = 97
MIN_LETTERS = 5
MIN_COUNT = 3
CHUNK_LETTERS = 12_000  # letters of all words in a chunk
GROUP_LETTERS = 180_000  # beyond this, one letter group is not enough
COUNTED_AT_ONCE = 400_000  # words that a task counts before it passes them on
PAIRS_AT_ONCE = 300_000

# What the words of a meeting are compared with: with visitors, or also with each other.
HOME, SELF, VISITOR = 0, 1, 2

Batches = Iterator[pa.RecordBatch]


def count_words(documents: DataFrame, drop_one_in: int = DROP_ONE_IN) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for every run of letters in ``documents``.

    One run in ``drop_one_in`` loses a letter. Which one depends on a checksum of
    the document id and the run, so the runs of a document that are alike share it.
    """

    def count(batches: Batches) -> Batches:
        counted: Counter[str] = Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.record_batch({"word": pa.array(counted.keys(), pa.string()), "n": pa.array(counted.values(), pa.int64())})

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
                for run, n in Counter(RUN.findall((text.as_py() or "").translate(LOWER))).items():
                    mark = zlib.crc32(run.encode(), start)
                    if mark % drop_one_in == 0:
                        at = mark % len(run)
                        run = run[:at] + run[at + 1:]
                    counted[run] += n
                if len(counted) > COUNTED_AT_ONCE:
                    yield passed_on()
                    counted.clear()
        yield passed_on()

    found = documents.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _block(groups: int) -> Column:
    """How many of the word's letters fall into each letter group."""
    return F.array(*[
        F.length("word") - F.length(F.translate("word", LETTERS[g::groups], "")) for g in range(groups)
    ])


def _neighbours(groups: int) -> Column:
    """The word's own block and those that one edit can lead to; of two neighbours, one names the other."""
    def moved(*steps: tuple[int, int]) -> Column:
        change = dict(steps)
        return F.array(*[F.col("block")[g] + change.get(g, 0) for g in range(groups)])

    longer = [moved((g, 1)) for g in range(groups)]
    alike = [moved((g, 1), (h, -1)) for g in range(groups) for h in range(g)]
    return F.array(F.col("block"), *longer, *alike)


def _letters(words: np.ndarray) -> np.ndarray:
    """The code points of words of one length, a row for each."""
    return words.astype(str).view(np.uint32).reshape(len(words), -1)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    place = np.where(letters < 0xC0, letters - ord("a"), letters - 0xC0 + 26).astype(np.int64)
    place += np.arange(len(letters))[:, None] * len(LETTERS)
    counts = np.bincount(place.ravel(), minlength=len(letters) * len(LETTERS))
    return counts.reshape(len(letters), -1).astype(np.float32)


def _one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` turn into those of ``b`` by one replaced or inserted letter; ``b`` is never shorter."""
    width = a.shape[1]
    if width == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    ends = np.ones((len(a), 1), bool)  # makes argmax stop behind the last letter
    head = np.hstack([a != b[:, :-1], ends]).argmax(axis=1)
    tail = np.hstack([(a != b[:, 1:])[:, ::-1], ends]).argmax(axis=1)
    return head + tail >= width


def near_words(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words of ``left`` and ``right`` that are one edit apart.

    All words of a side have the same length, those of ``right`` the same as or
    one more than those of ``left``.
    """
    a, b = _letters(left), _letters(right)
    counts, others = _letter_counts(a), _letter_counts(b)
    used = counts.any(axis=0) | others.any(axis=0)
    # Two more columns add the squares of both sides, so the product is the squared distance.
    squares, other_squares = ((side * side).sum(axis=1, keepdims=True) for side in (counts, others))
    counts = np.hstack([counts[:, used], squares, np.ones_like(squares)])
    others = np.hstack([-2 * others[:, used], np.ones_like(other_squares), other_squares]).T.copy()
    apart = 2 if a.shape[1] == b.shape[1] else 1  # zero would be the same letters in another order
    rows, columns = [], []
    step = PAIRS_AT_ONCE // len(b) + 1
    for at in range(0, len(a), step):
        close = np.flatnonzero(counts[at:at + step] @ others == apart)
        for some in np.array_split(close, close.size * b.shape[1] // PAIRS_AT_ONCE + 1):
            i, j = np.divmod(some, len(b))
            near = _one_edit_apart(a[i + at], b[j])
            rows.append(i[near] + at)
            columns.append(j[near])
    return np.concatenate(rows), np.concatenate(columns)


def _compare(words: pd.DataFrame) -> pd.DataFrame:
    """How many near words each word has among those it meets here, and the most frequent of them."""
    # In this order the first of several near words is the one to choose.
    words = words.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    text, role = words["word"].to_numpy(), words["role"].to_numpy()
    length = words["word"].str.len().to_numpy()
    home = np.flatnonzero(role != VISITOR)
    alike = np.flatnonzero((length == length[home[0]]) & (role != HOME))
    links = []
    for others in (alike, np.flatnonzero(length > length[home[0]])):
        if len(others):
            i, j = near_words(text[home], text[others])
            i, j = home[i], others[j]
            visits = role[j] == VISITOR  # words of one chunk find each other from both sides
            links += [(i, j), (j[visits], i[visits])]
    i, j = map(np.concatenate, zip(*links)) if links else (home[:0], home[:0])
    near = np.bincount(i, minlength=len(text))
    best = np.full(len(text), len(text))
    np.minimum.at(best, i, j)
    some = np.flatnonzero(near)
    return pd.DataFrame({
        "word": text[some], "near": near[some], "form": text[best[some]], "form_n": words["n"].to_numpy()[best[some]],
    })


def near_word_counts(words: DataFrame) -> DataFrame:
    """``n_near`` and the most frequent near word (``best.form``, ``best.form_n``) of each word that has any.

    ``words`` has distinct words (``word``) of the letters a to z and U+00C0 to U+00FF, and their counts (``n``).
    """
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    # Each further letter group makes several times as many blocks, so their size stays alike.
    groups = 1 + sum(letters > GROUP_LETTERS * 6 ** step for step in range(6))
    blocks = words.groupBy(_block(groups).alias("block")).agg(
        F.ceil(F.sum(F.length("word")) / CHUNK_LETTERS).cast("int").alias("chunks"))
    blocks = stored(blocks, "word-blocks")
    cut = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    other = blocks.select(F.col("block").alias("other"), cut.alias("other_chunk"))
    pairs = blocks.select("block", cut.alias("chunk"), F.explode(_neighbours(groups)).alias("other")).join(other, "other")
    # A chunk meets one chunk of each neighbouring block at a time.
    meeting = F.xxhash64("block", "chunk", "other_chunk").alias("meeting")
    pairs = stored(pairs.where("block != other OR chunk <= other_chunk").select("*", meeting), "word-block-pairs")
    itself = (F.col("block") == F.col("other")) & (F.col("chunk") == F.col("other_chunk"))
    homes = pairs.groupBy("meeting", "block", "chunk").agg(F.when(F.max(itself), SELF).otherwise(HOME).alias("role"))
    visitors = pairs.where(~itself).select(
        "meeting", F.col("other").alias("block"), F.col("other_chunk").alias("chunk"), F.lit(VISITOR).alias("role"))

    dealt = words.withColumn("block", _block(groups)).join(blocks, "block").select(
        "word", "n", "block", F.pmod(F.xxhash64("word"), F.col("chunks")).cast("int").alias("chunk"))
    compared = (
        dealt.join(homes.unionByName(visitors), ["block", "chunk"]).select("meeting", "role", "word", "n")
        .groupBy("meeting").applyInPandas(_compare, "word string, near long, form string, form_n long")
    )
    first = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n"))
    return compared.groupBy("word").agg(F.sum("near").alias("n_near"), first.alias("best"))


def follow(forms: DataFrame) -> DataFrame:
    """The last word that ``form`` leads to from each ``word``, as ``root``; every step doubles the way.

    A form occurs at least twice as often as its word, so ways are short and never circles.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "word-forms")
        ways = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return ways


def spelling_variants(
    documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, drop_one_in: int = DROP_ONE_IN
) -> DataFrame:
    """The words of ``documents`` that occur often enough, each with the word that it is a variant of.

    ``form`` is the most frequent word one edit away, if it occurs at least twice
    as often; of several, the first by code points. ``root`` is where the forms end.
    """
    words = count_words(documents, drop_one_in).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    words = stored(words, "words")
    compared = words.join(near_word_counts(words), "word", "left")
    chosen = F.col("best.form_n") >= 2 * F.col("n")
    formed = stored(compared.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, F.col("best.form")).alias("form"), F.when(chosen, F.col("best.form_n")).alias("form_n"),
    ), "word-variants")
    return formed.join(follow(formed.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_spelling(spark: SparkSession, root: str) -> DataFrame:
    """Words of ``documents`` with their near words, more frequent forms and roots."""
    return spelling_variants(read_table(spark, root, "documents"))
