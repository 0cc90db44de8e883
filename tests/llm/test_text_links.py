"""Token alignment, near-duplicate vectors and spelling variants against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stationlake.llm import spelling_variants, token_alignment, vector_links
from stationlake.llm.tokenizing import tokenizer_file

DOCUMENT = "doc_id long, text string, n string, block int"

TEXTS = [
    None, "", " ", "a", " a", "a ", "\n", "\n\n", "\r\n\r\nb;\r\n", "it's 's  'sx don'tx I'LL  we'llx ''s", "a▁b",
    "  two  spaces \n\n x\ty \n", "漢字 test déjà漢字 é́ \x1c a\x1fb", "x<|endoftext|> <s></s> ", "\xa0nb　x \xa0 y",
    "\x00\x01 12 345²½ ². 3rd", "🙂 ok🙂🙂", "ﬁ½ ٣٤ १२", "ab" * 3_000, "a\x85b \x85 c", "ǅ ʰ ǀx",
    *[f"Word number {n}, and the word's other words. " * 3 for n in range(15)],
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, text, "x", 1) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], rows[-1], (None, TEXTS[-2], None, None)], DOCUMENT)


def plain_alignment(rows: list[tuple]) -> list[tuple]:
    a_side, b_side = Tokenizer.from_file(tokenizer_file()), SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    a_side.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}

    def b_bytes(i: int) -> bytes:
        piece = b_side.id_to_piece(i)
        return bytes.fromhex(piece[3:5]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()

    out, usual = [], Counter()
    for doc_id, text, *_ in rows:
        sides = []
        for ids, spell in (
            (a_side.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(byte_of[c] for c in a_side.id_to_token(i))),
            (b_side.encode(text or ""), b_bytes),
        ):
            at, spans, joined = 0, [], b""
            for i in ids:
                joined += spell(i)
                spans.append((i, at, at := len(joined)))
            sides.append((spans, joined))
        (a, a_text), (b, b_text) = sides
        if not text or not a_text == b_text == f" {text}".encode():
            out.append((doc_id, 0, 0, 0, [], ""))
            continue
        links = [(i, j) for i, start, end in a for j, first, last in b if first < end and start < last]
        cuts = [0, *sorted({end for *_, end in a} & {end for *_, end in b})]
        groups = [
            "|".join(",".join(str(i) for i, first, _ in side if start <= first < end) for side in (a, b))
            for start, end in zip(cuts, cuts[1:])
        ]
        usual.update(links)
        out.append((doc_id, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = defaultdict(int)
    for (_, j), n in usual.items():
        best[j] = max(best[j], n)
    return [
        (*row, len(links), digest, sum(usual[link] == best[link[1]] for link in links), sum(usual[link] for link in links))
        for *row, links, digest in out
    ]


def test_token_alignment(documents):
    want = sorted(plain_alignment(documents.collect()), key=str)
    assert sorted(map(tuple, token_alignment.aligned_documents(documents).collect()), key=str) == want
    assert token_alignment.aligned_documents(documents.limit(0)).count() == 0


def test_bitmaps_give_their_rows_back():
    for rows in ([], [0], [7], range(0, 1_000, 3), range(1_000), range(0, 1_000, 90)):
        packed = token_alignment.pack_rows(np.array(rows, "<u2"), 1_000)
        scores = np.zeros((1_000, 1), np.int64)
        token_alignment.add_postings(scores, [packed, packed], np.array([[2], [3]]))
        assert np.flatnonzero(scores).tolist() == list(rows) and set(scores[scores > 0]) <= {5}
        assert len(packed) <= 125


def plain_spelling(rows: list[tuple], drop_one_in: int, min_letters: int, min_count: int) -> list[tuple]:
    counted = Counter()
    for doc_id, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counted[run if mark % drop_one_in else run[:mark % len(run)] + run[mark % len(run) + 1:]] += 1
    words = {w: n for w, n in counted.items() if len(w) >= min_letters and n >= min_count}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    found = {w: sorted((v for v in words if near(w, v)), key=lambda v: (-words[v], v)) for w in words}
    forms = {w: vs[0] if vs and words[vs[0]] >= 2 * words[w] else None for w, vs in found.items()}

    def last(word: str) -> str:
        return last(forms[word]) if forms[word] else word

    return [(w, forms[w], last(w), n, len(found[w]), words.get(forms[w])) for w, n in words.items()]


@pytest.mark.parametrize("chunk, blocks_from", [(12_000, 180_000), (300, 10)])
def test_spelling_variants(spark, documents, monkeypatch, chunk, blocks_from):
    monkeypatch.setattr(spelling_variants, "CHUNK_LETTERS", chunk)
    monkeypatch.setattr(spelling_variants, "GROUP_LETTERS", blocks_from)
    rng = random.Random(3)
    words = ["".join(rng.choices("abéÀ", k=rng.randint(1, 8))) for _ in range(300)] + ["Straße" * 40]
    rows = [(n, " ".join(rng.choices(words, k=60)), None, None) for n in range(40)]
    texts = spark.createDataFrame(rows, DOCUMENT).unionByName(documents)
    got = spelling_variants.spelling_variants(texts, drop_one_in=5)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_spelling(texts.collect(), 5, 5, 3), key=str)
    assert spelling_variants.spelling_variants(documents.limit(0)).count() == 0


def vector_rows() -> list[tuple]:
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 12))
    near = np.repeat(base[:20], 9, axis=0) + rng.normal(size=(180, 12)) * 0.09
    rows = [(n, [float(x) for x in v], n % 20 % 3) for n, v in enumerate(np.vstack([base, near]))]
    odd = [None, [], [0.0] * 12, [None, *[1.0] * 11], [float("nan")] * 12, [float("inf"), *[1.0] * 11], [1.0, 2.0]]
    rows += [(1_000 + n, v, 1) for n, v in enumerate(odd)]
    rows += [(2_000 + n, rows[1][1], 1) for n in range(30)] + [(3_000, [x * 1e300 for x in rows[1][1]], 1)]
    return [*rows, (4_000, rows[1][1], None), (4_001, rows[1][1], None), (None, rows[2][1], 2), (None, None, None), rows[0], rows[0]]


def plain_links(rows: list[tuple]) -> list[tuple]:
    units = []
    for _, vector, label in rows:
        usable = label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector)
        unit = np.pad(np.array(vector) / max(map(abs, vector)), (0, 12 - len(vector))) if usable else None
        units.append(None if unit is None else unit / np.linalg.norm(unit))
    linked = [
        [j for j, v in enumerate(units) if i != j and u is not None and v is not None and rows[i][2] == rows[j][2] and u @ v >= 0.93]
        for i, u in enumerate(units)
    ]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *[group[j] for j in near]]) for i, near in enumerate(linked)]
    least = defaultdict(list)
    for g, (vec_id, *_) in zip(group, rows):
        least[g] += [vec_id] if vec_id is not None else []
    return [(row[0], len(near), min(least[g], default=None)) for row, near, g in zip(rows, linked, group)]


@pytest.mark.parametrize("chunk", [4_096, 16])
def test_linked_vectors(spark, monkeypatch, chunk):
    monkeypatch.setattr(vector_links, "CHUNK", chunk)
    rows = vector_rows()
    vectors = spark.createDataFrame([(*row, 1) for row in rows], "vec_id long, embedding array<double>, label int, node int")
    want = plain_links(rows)
    # As many probes as lists: nothing may be missed.
    got = vector_links.linked_vectors(vectors, list_size=40)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    fewer = vector_links.linked_vectors(vectors, list_size=10, probes=4).collect()
    assert 0.9 * sum(n for _, n, _ in want) <= sum(r.n_links for r in fewer) <= sum(n for _, n, _ in want)
    assert vector_links.linked_vectors(vectors.limit(0)).count() == 0
    assert vector_links.linked_vectors(vectors.where("label IS NULL")).agg({"n_links": "sum"}).first()[0] == 0
