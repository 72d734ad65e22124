"""The whole pipeline on documents made up for the test."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline


def test_documents_come_out_in_training_order(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(3000)]
    good = [" ".join(rng.choices(words, k=120)) + "." for _ in range(60)]
    texts = good + [good[0].upper(), good[1].replace(words[0], "x") + " end", "# | #", None, ""]
    rows = [(i, t, "en", "abc"[i % 3], len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).orderBy("file", "row").collect()
    digest = {hashlib.sha256((t or "").encode()).hexdigest(): i for i, t in enumerate(texts)}
    assert all(digest[r.decoded_sha256] == r.doc_id for r in out)
    ids = [r.doc_id for r in out]
    assert set(ids) <= set(range(62)) and len(set(ids)) > 40
    # Sources a, b, c fade out, stay and fade in.
    early, late = ids[:len(ids) // 3], ids[-len(ids) // 3:]
    share = lambda part, source: sum(i % 3 == source for i in part) / len(part)
    assert share(early, 0) > share(late, 0) and share(early, 2) < share(late, 2)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
