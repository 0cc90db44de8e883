"""The corpus pipeline stage by stage, over made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from stationlake.llm.storing import stored

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(n))


def write_tables(spark, folder: str, texts: list[tuple], labels: list[tuple], passage: str) -> None:
    documents = [(i, t, "en", None if i is None else f"s{i % 4}", len(t or "")) for i, t in texts]
    spark.createDataFrame(documents, DOCUMENT).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_drops_what_it_should(spark, scratch):
    rng = random.Random(8)
    texts = []
    for i in range(600):
        words = sentence(rng, rng.randint(30, 80)).split()
        # Made-up marker stems stand for toxic words.
        for _ in range(0 if i % 3 else 4):
            words.insert(rng.randrange(len(words)), rng.choice(["zorgu", "wulki"]) + rng.choice("abcde"))
        texts.append((i, " ".join(words)))
    labels = [(i, 1, int(i % 3 == 0)) for i in range(600)]
    passage = sentence(rng, 20)
    texts += [(1_000 + i, texts[1][1]) for i in range(30)] + [texts[2]]
    texts += [(2_000, f"{sentence(rng, 15)} {passage} {sentence(rng, 15)}"), (2_001, None), (2_002, ""), (None, sentence(rng, 40))]
    write_tables(spark, scratch, texts, labels, passage)

    docs, kept = corpus_pipeline.read_table(spark, scratch, "documents"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, scratch), "test-corpus")
        if name != "token ids":
            assert docs.columns == columns
            kept.append([(r.doc_id, r.text) for r in docs.collect()])
    harmless, distinct, clean, mixed = kept

    ids = {i for i, _ in harmless}
    assert sum(i in ids for i in range(600) if i % 3) >= 0.9 * 400
    assert sum(i in ids for i in range(0, 600, 3)) <= 0.1 * 200
    assert Counter(t or "" for _, t in distinct) == Counter({t or "" for _, t in harmless})
    assert set(distinct) - set(clean) == {r for r in distinct if passage in (r[1] or "")}
    assert set(mixed) <= set(clean)
    tokens = docs.collect()
    assert Counter(r.doc_id for r in tokens) == Counter(i for i, _ in mixed)
    assert sum(r.n_tokens for r in tokens) == max(r.start + r.n_tokens for r in tokens)


def test_no_documents(spark, scratch):
    write_tables(spark, scratch, [], [], "")
    assert corpus_pipeline.run(spark, scratch).count() == 0
