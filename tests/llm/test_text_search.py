"""Duplicate search, decontamination, token storage and toxicity against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import pickle
import random
import re
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from stationlake.llm import hamming_groups, repeated_spans, token_counts, token_store, tokenizing, toxicity
from stationlake.llm.collection_bwt import equal_windows
from stationlake.llm.decontamination import STRING_BYTES, SearchStrings, find_benchmark_passages, uncontaminated, words_hit
from stationlake.llm.keyed_index import KeyedIndex
from stationlake.llm.tokenizing import WordEncoder, read_tokenizer, tokenizer_file, word_encoder
from stationlake.llm.toxicity_model import Classifier, train

DOCUMENT = "doc_id long, text string, source string, score double"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    shared = sentence(rng, 60)
    texts = [None, "", "  \n ", "one", "Two words", "x" * 350, "ab" * 200, shared, shared, shared.upper(),
             *[sentence(rng, rng.randint(5, 80)) for _ in range(20)],
             *[f"{sentence(rng, 9)} {shared} {sentence(rng, 9)}" for _ in range(6)], sentence(rng, 4_000), "漢字 " * 90]
    # Some words changed: near copies.
    texts += [re.sub(r" \w+", " changed", texts[-2], count=k) for k in (1, 2, 3)]
    out = [(i, t, "s", 1.0) for i, t in enumerate(texts)]
    return [*out, out[7], out[12], (None, shared, "s", 1.0)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT)


def plain_print(text: str | None) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(documents, rows):
    prints = [plain_print(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 3) for p in prints]
    want = [(r[0], p, min((s[0] for s, h in zip(rows, group) if h == g and s[0] is not None), default=None))
            for r, p, g in zip(rows, prints, group)]
    got = [(r.doc_id, r.print % (1 << 64), r.component_id) for r in hamming_groups.near_duplicate_groups(documents).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = hamming_groups.one_of_each_group(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(group))
    assert hamming_groups.one_of_each_group(documents.limit(0)).count() == 0


def test_every_close_pair_meets_in_a_shard(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 1_500, dtype=np.uint64)
    base[:500] = base[:500] >> np.uint64(16) << np.uint64(16) | np.uint64(77)  # a third alike in one block
    near = base ^ (np.uint64(1) << rng.integers(0, 63, len(base), dtype=np.uint64))
    prints = np.unique(np.concatenate([base, near, near ^ np.uint64(3)]))
    table = spark.createDataFrame([(p,) for p in prints.view(np.int64).tolist()], "print long")
    # So small a sample can't shape trees that are deep enough at once.
    shards = hamming_groups.deal_to_shards(table, 3, shard_size=300, sample_size=200).toPandas()
    assert shards.groupby("shard").size().max() <= 300
    members = defaultdict(set)
    for shard, own in shards.itertuples(index=False):
        members[own].add(shard)
    close = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    signed = prints.view(np.int64).tolist()
    assert len(close) > 2 * len(prints)
    assert all(members[signed[a]] & members[signed[b]] for a, b in close.tolist())


def test_links_inside_a_shard_join_all_close_fingerprints(monkeypatch):
    monkeypatch.setattr(hamming_groups, "LEAF", 50)
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 47, 600, dtype=np.uint64)  # alike in the last block
    prints = np.unique(np.concatenate([base, base ^ np.uint64(5), base ^ np.uint64(5 << 9 | 5)]))
    a, b = hamming_groups.shard_links(prints, 3, hamming_groups.block_bits(3, 3))
    root = {int(p): int(p) for p in prints} | dict(zip(a.tolist(), b.tolist()))
    i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    assert all(root[x] == root[y] for x, y in zip(prints[i].tolist(), prints[j].tolist()))
    assert np.all(np.bitwise_count(a ^ b) <= 6)


def plain_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def test_benchmark_passages(spark, documents, rows):
    items = [(1, rows[7][1]), (2, "Two, words!"), (3, None), (4, "..."), (5, rows[15][1]), (1, rows[7][1]), (None, "one"), (6, "changed")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    tests = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        for at in range(max(1, len(words) - 12) if words else 0):
            tests[tuple(words[at:at + 13])].add("" if item is None else str(item))
    want = []
    for doc_id, text, *_ in rows:
        words, hit, found = plain_words(text), set(), set()
        for test, owners in tests.items():
            for at in range(len(words) - len(test) + 1):
                if tuple(words[at:at + len(test)]) == test:
                    hit.update(range(at, at + len(test)))
                    found |= owners
        want.append((doc_id, len(words), len(hit), sorted(found)))
    got = find_benchmark_passages(documents, benchmark).select("row.doc_id", "found.n_words", words_hit(), "found.items").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    clean = uncontaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert clean.count() == sum(not (hit and 20 * hit >= n) for _, n, hit, _ in want)
    assert uncontaminated(documents, benchmark.limit(0)).count() == len(rows)


def test_large_benchmarks_are_searched_in_groups(spark, documents, rows, monkeypatch):
    benchmark = spark.createDataFrame([(i, r[1]) for i, r in enumerate(rows[10:20])], "item_id long, text string")
    columns = ("row.doc_id", "found.n_words", "found.hits", "found.items")
    once = find_benchmark_passages(documents, benchmark).select(*columns).collect()
    monkeypatch.setattr("stationlake.llm.decontamination.GROUP_BYTES", 6_000)
    assert sorted(find_benchmark_passages(documents, benchmark).select(*columns).collect(), key=str) == sorted(once, key=str)


def test_search_finds_strings_of_all_lengths():
    strings = SearchStrings.build([("a", "x"), ("b", "yy zz"), ("c", "the quick brown fox jumps over")])
    (n, hits, items), = strings.search(["x yy zz THE quick brown fox jumps over x"])
    assert (n, sorted(hits), items) == (10, [(0, 1), (1, 3), (3, 9), (9, 10)], {"a", "b", "c"})


def test_search_tables_stay_small():
    rng = random.Random(3)
    items = [(str(i), sentence(rng, 1_000)) for i in range(50)]
    tables = len(pickle.dumps(SearchStrings.build(items + items)))
    # Jump tables of fixed size come on top, one for each range of lengths.
    assert tables < sum(len(t.encode()) for _, t in items + items) + STRING_BYTES * 100_000 + 5 * (1 << 20)


def plain_repeats(rows: list[tuple]) -> list[tuple]:
    seen, out = set(), {}
    twin = lambda r: (r[0] is None, r[0] or 0)
    for doc_id, text, *_ in sorted(set(rows), key=twin):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return [(r[0], out[r[0]]) for r in rows]


@pytest.mark.parametrize("crowd", [repeated_spans.CROWD, 2])
def test_repeated_passages(documents, rows, crowd):
    got = [(r.doc_id, bytes(r.kept)) for r in repeated_spans.remove_repeats(documents, crowd).collect()]
    assert sorted(got, key=str) == sorted(plain_repeats(rows), key=str)


def test_repeats_known_before_the_shuffle():
    rng = np.random.default_rng(1)
    for n in [0, 1, 2, 5, 60] * 20:
        content, places = rng.integers(0, 9, n).astype(np.uint64), rng.integers(-2, 3, (n, 3))
        rows = [(int(c), tuple(p)) for c, p in zip(content, places.tolist())]
        want = [i for i, (c, p) in enumerate(rows) if any(c == other and q < p for other, q in rows)]
        assert sorted(repeated_spans._known_repeats(content, places)) == want


def test_texts_without_an_id_keep_their_own_passages(spark):
    rng = random.Random(8)
    shared, own = sentence(rng, 60), sentence(rng, 60)
    # Two texts whose hashes agree in their low bits; only the first repeats something.
    low = lambda text: xxhash.xxh64_intdigest(text.encode(), 42) % (1 << 24)
    known = {low(f"{i} {shared}"): f"{i} {shared}" for i in range(20_000)}
    other = next(text for i in range(20_000) if low(text := f"{i} {own}") in known)
    rows = [(1, shared), (None, known[low(other)]), (None, other)]
    kept = {r.n_bytes: bytes(r.kept).decode() for r in repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept[len(other.encode())] == other
    assert shared not in kept[len(rows[1][1].encode())]


def test_equal_windows():
    rng = random.Random(3)
    for _ in range(100):
        width = rng.choice([1, 2, 3, 5])
        strings = [bytes(rng.choices(b"ab\x00\xf4", k=rng.randint(0, 14))) for _ in range(rng.randint(1, 9))]
        want, got = defaultdict(set), defaultdict(set)
        for i, s in enumerate(strings):
            for at in range(len(s) - width + 1):
                want[s[at:at + width]].add((i, at))
        for string, at, group in zip(*map(np.ndarray.tolist, equal_windows(strings, width))):
            got[group].add((string, at))
        assert sorted(map(sorted, got.values())) == sorted(sorted(v) for v in want.values() if len(v) > 1)


def test_stored_tokens_come_back(spark, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    # Made-up texts that hold the tokenizer's own end mark.
    rows = [*rows, (900, "x<|endoftext|>", "s", 1.0), (901, "one  <|endoftext|> two <|endoftext|>\n 漢字 <|endoftext", "s", 1.0)]
    documents = spark.createDataFrame(rows, DOCUMENT)
    want, start = [], 0
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    for doc_id, text, *_ in ordered:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.tokenized(documents).collect()), key=str) == sorted(want, key=str)
    assert token_store.tokenized(documents.limit(0)).count() == 0


def test_reading_tokens_back_takes_one_worker_a_task(spark):
    tokens = token_store.tokenized(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"))
    plan = tokens._jdf.queryExecution().executedPlan().toString()
    # What stands between two shuffles runs in one task, and each Python step there has a worker of its own.
    steps = [len(re.findall("InPandas|InArrow", stage)) for stage in plan.split("Exchange")]
    assert max(steps) == 1 and sum(steps) == 2


@pytest.mark.parametrize("remembered", [tokenizing.REMEMBERED_WORDS, 50])
def test_texts_encoded_together(monkeypatch, remembered):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", remembered)
    monkeypatch.setattr(tokenizing, "TEXT_BYTES", 3_000)
    rng, tokenizer = random.Random(6), Tokenizer.from_file(tokenizer_file())
    # Made-up scraps that tokenizers part in different ways.
    scraps = [*" \n\t\r\x1c\x85\xa0\u2028\u3000éñ²½١中😀aB7,!('_", "  ", "\n\n", "'s", "'tis", "don't", " the", "<|endoftext|>", "<|"]
    texts = [None, "", *["".join(rng.choices(scraps, k=rng.randint(0, 14))) for _ in range(5_000)], None]
    want = [np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u2").tobytes() for text in texts]
    encoder = WordEncoder(read_tokenizer(tokenizer_file()))
    for column in (pa.array(texts), pa.array(["left out", *texts])[1:]):
        assert list(encoder.encode_all(column)) == want
    assert list(encoder.encode_all(pa.array([], pa.string()))) == []


def test_each_word_is_encoded_once(monkeypatch):
    encoded = []
    plain = tokenizing.encode_parts
    monkeypatch.setattr(tokenizing, "encode_parts", lambda tokenizer, parts: encoded.extend(parts) or plain(tokenizer, parts))
    monkeypatch.setattr(tokenizing, "REMEMBERED", 1_000)
    encoder = WordEncoder(read_tokenizer(tokenizer_file()))
    words = ["".join(letters) for letters in product("abcdefghijklmnopqr", repeat=3)]
    texts = pa.array([" ".join(words[at:at + 500]) for at in range(0, len(words), 500)] * 3)
    assert len(list(encoder.encode_all(texts))) == len(texts)
    assert len(encoded) == len(set(encoded)) >= 5_000


def test_index_knows_its_keys_only():
    ids, copies = np.arange(5_000) * 7, np.arange(5_000) % 3
    index = KeyedIndex.from_bytes(KeyedIndex.build(ids, copies, {"at": ids * 2}).to_bytes())
    known, found = index.find(ids, copies)
    assert known.all() and (found["at"] == ids * 2).all()
    assert index.find(ids + 1, copies)[0].sum() <= 2
    assert len(index.fingerprints) == len(ids)


def test_edited_counts(spark, monkeypatch):
    encoder, rng = word_encoder(read_tokenizer(tokenizer_file())), random.Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    # Edits also complete and break the tokenizer's end mark.
    pieces = [" ", "  ", "\n", " ", "a", "the", "'s", "12", "é", "漢字", "!?", " word", "\t", "<|endoftext|>", "<|endof", "text|>"]
    monkeypatch.setattr(token_counts, "SEGMENT", 12)
    for _ in range(150):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 60)))
        counted = token_counts.CountedText(text, encoder)
        for _ in range(5):
            start = rng.randint(0, len(text))
            end, new = start + rng.choice([0, 3, 20]), "".join(rng.choices(pieces, k=rng.randint(0, 4)))
            counted.edit(start, end, new)
            text = text[:start] + new + text[end:]
            assert str(counted) == text
            assert counted.tokens == len(tokenizer.encode(text, add_special_tokens=False).ids)
    edits = spark.createDataFrame(
        [(1, None, None), (2, "a b", [(0, 1, "x y")]), (3, "a", [(None, None, None)])],
        "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    assert [(r.n_before, r.n_tokens) for r in token_counts.count_edited(edits).orderBy("doc_id").collect()] == [(0, 0), (2, 3), (1, 1)]
    # A column of that name is not read unless asked for.
    clashing = token_counts.count_edited(edits.selectExpr("*", "'x' AS segments"), with_segments=False)
    assert clashing.columns == ["doc_id", "n_before", "n_tokens", "n_encoded"] and clashing.agg({"n_tokens": "sum"}).first()[0] == 4
    assert token_counts.count_edited(edits.limit(0)).count() == 0


def test_later_edits_start_from_counted_segments(spark):
    rng, edit = random.Random(9), "array<struct<start:int,end:int,text:string>>"
    text, new = sentence(rng, 3_000), sentence(rng, 1_000)
    first = token_counts.count_edited(spark.createDataFrame([(1, text, [(50, 60, new)]), (2, None, [])], f"doc_id long, text string, edits {edit}"))
    later = spark.createDataFrame([(1, [(5_000, 5_003, "x y")]), (2, [(0, 0, "a b")])], f"doc_id long, edits {edit}")
    got = {r.doc_id: r for r in token_counts.count_edited(first.select("doc_id", "segments").join(later, "doc_id"), counted_before=True).collect()}
    text = text[:50] + new + text[60:]
    text = text[:5_000] + "x y" + text[5_003:]
    assert "".join(s.text for s in got[1].segments) == text
    assert got[1].n_tokens == len(Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids)
    assert got[1].n_encoded < 2_000 < len(text)
    assert (got[2].n_before, got[2].n_tokens) == (0, 2)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    # Made-up marker stems stand for toxic words; endings vary.
    texts = []
    for i in range(900):
        words = sentence(rng, rng.randint(5, 120)).split()
        if i % 3 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["zorgu", "wulki"]) + "".join(rng.choices("abcde", k=3)))
        texts.append((i, " ".join(words), int(i % 3 == 0)))
    documents = spark.createDataFrame([(i, t, 9.0) for i, t, _ in texts] + [(None, None, 0.0), (5_000, "", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in texts] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(documents, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents, model).select("row.doc_id", "score").collect()}
    held = [(y, scores[i] >= 0.5) for i, _, y in texts if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum(y == p for y, p in held) >= 0.95 * len(held)
    assert 0 < scores[5_000] == scores[None] < 0.5
    assert toxicity.without_toxic(documents, labels.limit(0)).count() == documents.count()


def test_wordless_texts_get_the_share_of_all_labels(spark):
    rng = random.Random(6)
    labels = {i: int(i % 9 == 0) for i in range(450)}
    documents = spark.createDataFrame([(i, f"{sentence(rng, 9)} {'zorgu' * y}") for i, y in labels.items()], "doc_id long, text string")
    known = spark.createDataFrame(list(labels.items()), "doc_id long, toxic int")
    # Few documents of each label, so the sample is balanced while the labels are not.
    model = toxicity.learn_toxicity(documents, known, per_label=20)
    training = [y for i, y in labels.items() if zlib.crc32(str(i).encode()) % 5]
    assert model.score([None, "", " ... "]).tolist() == pytest.approx([sum(training) / len(training)] * 3)


def test_classifier_without_both_labels():
    assert (train(["a", "b"], np.array([0, 0])).score(["a", None]) < 0.5).all()


def test_scoring_leaves_no_words_in_a_worker():
    word_encoder(read_tokenizer(tokenizer_file())).encode("left by an earlier job")
    model = Classifier.fresh()
    rows = pa.array([{"text": "some words to score"}, {"text": None}])
    scored = list(toxicity.score_batches(model, iter([pa.record_batch([rows], names=["row"])])))
    assert [batch.num_rows for batch in scored] == [2]
    assert not model.rows and model.inputs is None
    assert word_encoder.cache_info().currsize == 0
