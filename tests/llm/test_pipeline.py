"""Each stage of the corpus pipeline on repeated rows, null ids, and empty and long texts."""

from __future__ import annotations

import collections
import random

import pytest

import corpus_pipeline

RNG = random.Random(8)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 8))) for _ in range(3000)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=120):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = f"{tmp_path_factory.mktemp('tables')}"
    rows = [(i, prose(i), "en", "web", 0) for i in range(30)]
    rows += [rows[3]] * 3  # a repeated row
    rows += [(4, prose("other"), "en", "web", 0), (None, prose("none"), "en", None, 0), (None, prose("none 2"), None, "web", 0)]
    rows += [(100, prose(5) + " end", "en", "web", 0), (101, None, "en", "web", 0), (102, "", "en", "web", 0)]
    rows += [(103, prose("long", 100_000), "en", "books", 0), (104, prose("x", 30) + " " + prose("item", 40) + " " + prose("y", 30), "en", "web", 0)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose("item", 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(110)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows


def run(spark, tables, stage):
    folder, rows = tables
    docs = stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return collections.Counter(map(tuple, docs.collect())), collections.Counter(rows)


def test_quality_judges_every_row(spark, tables):
    got, rows = run(spark, tables, corpus_pipeline.keep_quality)
    assert got == collections.Counter({r: n for r, n in rows.items() if r[1]})


def test_one_of_each_group_stays(spark, tables):
    got, rows = run(spark, tables, corpus_pipeline.keep_one_of_each_group)
    assert set(got.values()) == {1}
    pair = {r for r in rows if r[1] and r[1].startswith(prose(5))}
    assert len(pair) == 2 and len(pair & set(got)) == 1
    assert set(rows) - pair == set(got) - pair


def test_leaks_go(spark, tables):
    got, rows = run(spark, tables, corpus_pipeline.drop_benchmark_leaks)
    assert set(got.values()) == {1} and set(rows) - set(got) == {r for r in rows if r[0] == 104}


def test_the_mix_takes_no_row_too_often(spark, tables):
    got, rows = run(spark, tables, corpus_pipeline.mix_to_weights)
    assert got and set(got) <= {r for r in rows if r[1]} and max(got.values()) <= 2
    assert any(r[0] is None for r in got)


def test_all_stages(spark, tables):
    folder, _ = tables
    result = corpus_pipeline.run(spark, folder).collect()
    starts = sorted((r.start, r.n_tokens) for r in result)
    assert len(result) > 20 and starts[0][0] == 0
    assert all(a + n == b for (a, n), (b, _) in zip(starts[:-1], starts[1:], strict=True))
