"""Phrase collocations against a brute-force count."""

from __future__ import annotations

import collections
import random
import re

from pyspark.sql import functions as F

from streamtally.llm.collocations import collocations

SCHEMA = "text string, lang string, words int, n long, phrase string"  # also columns that the operator names itself


def brute_force(rows, most=2000, least=30):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang] += len(words)
            for n in range(1, len(words) + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1)) if n <= 5 else None
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if not (2 <= len(p) <= 4 and a >= least):
                continue
            if any(f[q] >= least and len(p) < len(q) <= 4 and 100 * f[q] >= 80 * a
                   and any(q[i:i + len(p)] == p for i in range(len(q))) for q in f):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    words = ["a", "the", "New", "york", "city", "b\x01", "b", "ü", "日本", "x" * 300, "of", "C", "c d"]
    rows = []
    for i in range(120):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", " ", ". ", "\n", ","]) for _ in range(60))
        rows.append((text + "new York City hall " * rng.randint(0, 2), rng.choice(["en", "de", None, "en", "x\ty z"])))
    rows += [(None, "en"), ("", "en"), (" \t.,", "fr"), ("alone", "fr"), ("the same row of words here", "en")]
    return rows + [("the same row of words here", "en")] * 40 + [("again " * 5000, "en")]


def run(spark, rows, **how):
    docs = spark.createDataFrame([(t, g, 1, 2, "p") for t, g in rows], SCHEMA)
    return sorted(tuple(r) for r in collocations(docs, **how).collect())


def test_collocations_equal_brute_force(spark):
    rows = made_up_rows()
    assert run(spark, rows) == brute_force(rows)
    assert run(spark, rows, most=7, least=50) == brute_force(rows, 7, 50)


def test_segments_and_batches_change_nothing(spark, monkeypatch):
    """Windows that cross segments, and phrases whose windows fill several batches."""
    from pyspark import cloudpickle

    from streamtally.llm import collocations as module

    rows = made_up_rows()
    monkeypatch.setattr(module, "SEGMENT", 97)
    cloudpickle.register_pickle_by_value(module)  # so that workers see the small segments
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        assert run(spark, rows) == brute_force(rows)
    finally:
        cloudpickle.unregister_pickle_by_value(module)
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert collocations(docs).collect() == []
    assert collocations(docs.withColumn("text", F.lit(None))).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_rare_phrases_are_neither_sorted_nor_lost(spark):
    from streamtally.llm.collocations import _windows, phrase_sieve

    rows = [(f"rare{i} often seen here rare{i + 1} rare{i + 2}", "en") for i in range(0, 90, 3)]
    texts = spark.createDataFrame(rows, "text string, lang string")
    windows = texts.mapInArrow(_windows(phrase_sieve(texts, 30)), "window string, n long").groupBy("window").agg(F.sum("n"))
    counted = dict(map(tuple, windows.collect()))
    assert {w: n for w, n in counted.items() if "rare" not in w} == {"en\toften seen here ": 30, "en\tseen here ": 30, "en\there ": 30}
    assert {w: n for w, n in counted.items() if "rare" in w} == {f"en\trare{i} ": 1 for i in range(90)}
