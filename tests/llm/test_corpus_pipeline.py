"""The stages of the corpus pipeline on repeated rows, missing ids and ids that stand on different texts."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline


def _text(rng: random.Random, n: int = 80) -> str:
    return " ".join("".join(rng.choices("abcdeghilmnorst", k=rng.randint(3, 8))) for _ in range(n))


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(4)
    a, b, c, d = (_text(rng) for _ in range(4))
    docs = spark.createDataFrame([(1, a), (1, a), (2, a), (None, b), (None, b), (3, c), (4, c), (4, d), (None, d)], "doc_id bigint, text string")
    kept = corpus_pipeline.keep_first_copies(spark, docs, "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b), (3, c), (4, d)])


def test_rows_with_benchmark_items_go(spark, tmp_path):
    rng = random.Random(6)
    item, a, b = (_text(rng) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, f"{a} {item}"), (1, item), (1, a), (None, b), (None, b)], "doc_id bigint, text string")
    kept = corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (None, b), (None, b)])


def test_columns_of_the_input_stay_as_they_are(spark, tmp_path):
    """Every stage but the last returns its input's columns, also if they are named like those it works with; keys are made up."""
    rng = random.Random(8)
    good, bad = "\n".join(_text(rng, 14) + "." for _ in range(6)), "\n".join("$$$ *** win !!! ###" for _ in range(6))
    rows = [(i, (good if i % 2 else bad) + f"\n{_text(rng, 12)}.", i * 0.5, -i, i + 7, f"p{i}") for i in range(40)]
    docs = spark.createDataFrame([*rows, (90, None, 0.5, 1, 2, None), (91, "", 0.5, 1, 2, None)],
                                 "doc_id bigint, text string, score double, predicted int, row_id bigint, hash string")
    spark.createDataFrame([(i, i % 2) for i in range(0, 40)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, _text(rng))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    before = {r[0]: tuple(r)[2:] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for part in (docs, docs.limit(0)) if stage is not corpus_pipeline.keep_good else (docs,):
            out = stage(spark, part, str(tmp_path))
            assert out.columns == docs.columns, name
            assert all(before[r[0]] == tuple(r)[2:] for r in out.collect()), name
    kept = {r[0] for r in corpus_pipeline.keep_good(spark, docs, str(tmp_path)).collect()}
    assert {i for i in kept if i < 40} == set(range(1, 40, 2))
    key = "".join(rng.choices("0123456789abcdef", k=40))
    masked = corpus_pipeline.mask_all_secrets(spark, spark.createDataFrame([(1, f"token={key}", 9)], "doc_id int, text string, n_chars int"), "")
    assert [tuple(r) for r in masked.collect()] == [(1, "token=[secret]", 14)]
