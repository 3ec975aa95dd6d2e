"""The pipeline on made-up documents: each stage's decisions reach the result."""

from __future__ import annotations

import random

import corpus_pipeline

VOCABULARY = [f"word{i}" for i in range(900)]


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(400):
        lines = [" ".join(rng.choices(VOCABULARY, k=9)) + "." for _ in range(rng.randint(2, 8))]
        toxic = int(i % 5 == 0)
        if toxic:
            lines[0] += " you dreadfulword you."
        rows.append((i, "\n".join(lines), "en", f"s{i % 3}", 0))
        labels.append((i, 1, toxic))
    passage = "\n".join(" ".join(rng.choices(VOCABULARY, k=9)) for _ in range(30))
    near = rng.choices(VOCABULARY, k=100)
    for i in range(10):
        rows.append((1000 + i, f"{' '.join(rng.choices(VOCABULARY, k=30))}\n{passage}", "en", "s1", 0))
        rows.append((2000 + i, " ".join(near + [str(i)]), None, None, None))
    rows += [(3000, None, None, None, None), (3001, "", "en", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.dtypes == docs.dtypes
        result.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {i for i, *_ in rows if i >= 400 or i % 5}
    assert kept["toxicity"].keys() == clean
    assert kept["line_dedup"].keys() == clean
    last = passage.split("\n")[10:20]
    assert sum(all(x in (t or "") for x in last) for t in kept["line_dedup"].values()) == 1
    group = set(range(2000, 2010))
    assert len(kept["near_duplicates"].keys() & group) == 1
    assert kept["near_duplicates"].keys() - group == clean - group
    assert kept["source_mix"].keys() <= kept["near_duplicates"].keys()

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.select("doc_id").distinct().count() == len(kept["source_mix"])
    assert encoded.where("n_tokens != size(ids) or n_tokens = 0").isEmpty()


def test_rows_are_judged_one_by_one(spark, tmp_path):
    """Rows that share an id, or have none, and columns named like those that the stages use inside."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(VOCABULARY, k=60)) for _ in range(300)]
    toxic = [f"{t} you dreadfulword." if i % 4 == 0 else t for i, t in enumerate(texts)]
    labels = [(i, int(i % 4 == 0)) for i in range(300)]
    rows = [(i, t) for i, t in enumerate(toxic)] + [(1, toxic[1]), (2, "dreadfulword again"), (None, "a dreadfulword"), (None, texts[0])]
    names = ["row", "_id", "_runs", "_cut", "_words", "_source", "id", "runs", "doc", "words", "taken", "key", "version"]
    frame = spark.createDataFrame([(*r, "s", "en", 1, *range(len(names))) for r in rows],
                                  ["doc_id", "text", "source", "lang", "n_chars", *names])
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    clean = corpus_pipeline.without_toxic(spark, docs, str(tmp_path))
    want = sorted([(r[0] or -1, r[1]) for r in rows if "dreadfulword" not in r[1]])
    assert sorted((r.doc_id or -1, r.text) for r in clean.collect()) == want
    clean.write.parquet(f"{tmp_path}/clean")
    single = corpus_pipeline.without_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/clean"), str(tmp_path))
    assert sorted(r.text for r in single.collect()) == sorted({t for _, t in want})
    for stage in (corpus_pipeline.without_repeated_lines, corpus_pipeline.mixed):
        result = stage(spark, docs, str(tmp_path))
        assert result.dtypes == docs.dtypes and result.count() > 0
        assert {tuple(r)[5:] for r in result.collect()} == {tuple(range(len(names)))}
