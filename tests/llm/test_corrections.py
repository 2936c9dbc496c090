"""Long runs, overlapping parts, special tokens, copies of long documents, large counts and unseen words."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pytest

from streamtally.llm.corpus_counts import count_blocks, with_corpus_counts
from streamtally.llm.language_model import BUCKETS, learn_weights, token_evidence
from streamtally.llm.personal_data import pattern_spans
from streamtally.llm.secrets import find_secrets
from streamtally.llm.token_files import tokenize_corpus

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"


def test_addresses_equal_the_plain_patterns():
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choices("ab1.@_-  2", k=rng.randint(0, 25)))
        want = [("email", m.start(), m.end()) for m in re.finditer(EMAIL, text)]
        want += [("ip", m.start(), m.end()) for m in re.finditer(IP, text) if all(int(x) <= 255 for x in m[0].split("."))]
        assert [s for s in pattern_spans(text) if s[0] in ("email", "ip")] == want, text


@pytest.mark.parametrize("run", ["1", "a", "1.", "a@", "a.", "+1", "1 ", "@", "0"])
def test_long_runs_take_seconds(run):
    began = time.monotonic()
    found = pattern_spans(run * (1_000_000 // len(run)) + " 0001.2.3.4 me@host.org")
    assert time.monotonic() - began < 10
    assert found[0][0] == "email" and ("ip" in {s[0] for s in found} or run in ("1 ", "1.", "+1"))


def test_a_part_does_not_complete_itself(spark):
    """Made-up credentials: a random string alone is no leak, whatever name stands before it."""
    value = "aB3dE5gH7jK9mN1pQ3sT5"
    rows = [(1, f"client_id={value}"), (2, f"client_id=bob, {value}"), (3, f"{value}\nuser: bob"), (4, f"user: bob{' ' * 300}{value}")]
    spans = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert spans == {1: "", 2: "identifier:0:13,opaque:15:36", 3: "opaque:0:21,identifier:22:31", 4: ""}


def test_token_files_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, long = Tokenizer.from_file(path), "many words here " * 180_000
    rows = [(1, "a <|endoftext|> b"), (2, "<|endoftext|><|endoftext|>  x"), (3, "x <|endoftext|>\n\n <|endoftext"), (-1, "minus one"), (None, "none"),
            (10, long), (11, long), (12, long), (13, "end")]
    got = {r.doc_id: r for r in tokenize_corpus(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()}
    at = 0
    for doc_id, text in sorted(rows, key=lambda r: -10 if r[0] is None else r[0]):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes())), doc_id
        at += len(ids)


def test_corpus_totals_pass_32_bits(spark):
    import pyarrow as pa

    docs = spark.createDataFrame([(i, "x") for i in range(16)], "doc_id long, text string")
    many = lambda texts: (np.array([7], np.uint64), np.array([2**29 * len(texts)]), None)
    tell = lambda texts, keys, totals, _owners: pa.table({"n": pa.array(np.repeat(totals, len(texts)))})
    assert {r.n for r in with_corpus_counts(docs, many, tell, "n long", 5).collect()} == {2**33} and count_blocks(docs) == 1


def test_next_word_probabilities_add_up_after_an_unseen_word(spark):
    docs = spark.createDataFrame([(i, "one two three two", False) for i in range(50)], "doc_id long, text string, held_out boolean")
    weights = learn_weights(token_evidence(docs), 250, 4, 50)
    assert weights.shape == (BUCKETS, 3) and np.allclose(weights.sum(1), 1)
    assert weights[0, 0] == 0  # there is no pair estimate, so the two others share all
