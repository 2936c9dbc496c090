"""Each corpus operator against a brute-force version or a round trip, on small made-up rows."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from streamtally.llm.benchmark_leaks import _Terms, benchmark_leaks, longest_common, term_sums
from streamtally.llm.components import connected_components
from streamtally.llm.language_model import SLICE_TOKENS, few_tokens, score_documents, token_evidence
from streamtally.llm.licenses import find_licenses, patience_align, read_templates
from streamtally.llm.mixing import mix_sources
from streamtally.llm.near_duplicates import near_duplicate_components
from streamtally.llm.personal_data import find_personal_data, read_labels, train, word_features
from streamtally.llm.quality import log_ratios, quality_rules
from streamtally.llm.repeated_passages import repeated_passages
from streamtally.llm.secrets import find_secrets
from streamtally.llm.token_files import (LIMIT, canonical_codes, code_lengths, decode_bits, decode_tables, encode_bits,
                                         tokenize_corpus)
from streamtally.llm.wordhash import find_words, hash_words

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 8))) for _ in range(3000)]
ODD = {900: None, 901: "", 902: " \n\t ", 903: "one", 904: "ü" * 50, 905: "word " * 20000}


@pytest.fixture
def docs(spark):
    """Build documents from {id: text}, with columns whose names the operators use themselves."""
    def build(texts, **more):
        rows = [(i, t, "src", "x", 0) for i, t in (texts.items() if isinstance(texts, dict) else texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, kind string, block int")
    return build


def text(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def tokens(t):
    return re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 51: 50}


def test_near_duplicates_equal_brute_force(docs):
    texts = dict(ODD)
    for g in range(12):
        words = text(80, g).split()
        for k in range(6):
            copy = list(words)
            for _ in range(k):
                copy[RNG.randrange(len(copy))] = "edit" + str(RNG.random())
            texts[g * 10 + k] = " ".join(copy)
    texts[500] = texts[0].upper()
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if (w := tokens(t)) else set() for i, t in texts.items()}
    root = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[b] > root[a]:
                    root[b], changed = root[a], True
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(docs(texts)).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in texts}


def test_rows_that_share_an_id_link_by_their_own_text(docs):
    a, b, c = (text(80, 900 + k) for k in range(3))
    rows = [(7, a), (7, b), (7, b), (1, a + " more"), (2, b + " more"), (None, c), (None, a), (3, c + " more")]
    found = collections.Counter((r.doc_id, r.component_id) for r in near_duplicate_components(docs(rows)).collect())
    assert found == {(7, 1): 1, (7, 2): 2, (1, 1): 1, (2, 2): 1, (None, 3): 1, (None, 1): 1, (3, 3): 1}


def test_huffman_codes_are_limited_and_decode():
    rng = np.random.default_rng(3)
    for counts in (np.array([5]), np.array([0, 3, 1]), (rng.pareto(0.2, 3000) * 3).clip(0, 1e12).astype(np.int64)):
        lengths = code_lengths(counts)
        assert lengths.max() <= LIMIT and sum(2.0 ** -int(x) for x in lengths if x) <= 1
        used = np.flatnonzero(counts)
        for n in (0, 1, 512, 513, 5000):
            ids = rng.choice(used, n)
            bits, offsets = encode_bits(ids, canonical_codes(lengths), lengths)
            assert (decode_bits(bits, offsets, n, decode_tables(lengths)) == ids).all()


def test_cut_texts_have_the_ids_of_whole_ones():
    from streamtally.llm.token_files import _Pieces

    pieces = _Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(7)
    # Made up for the test: words, marks and every kind of white space and control character in any order.
    parts = [*"    \n\t\0\x1c\x85\xa0.,_", "\r\n", "<|endoftext|>", "word", "Don't", "12", "é", "straße", "日本", "!?", "٣", "ª"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        whole = pieces.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(pieces.encode(text), pieces.dtype).tolist() == whole, repr(text)


def test_token_files_hold_every_text(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD | {1: "It's  a\n\n test,  of 12 things.  End ", 2: " lead,.", 3: "a\tb\r\nc d' 'e", 4: "日本語 text… ok"}
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tokenize_corpus(docs(texts), path).collect()}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert found[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), i
        start += len(ids)
    assert tokenize_corpus(docs({}), path).count() == 0


def test_weak_credential_parts_need_each_other(docs):
    # Made-up credentials.
    opaque = "Zk3" + "aB9" * 8
    found = {r.doc_id: r for r in find_secrets(docs(ODD | {
        1: f"username = anna and {opaque} end", 2: f"only {opaque} here", 3: "username = anna alone",
        4: "é token='abcdef1' and AKIA" + "Q" * 16, 5: f"username = anna {'x ' * 200} {opaque}"})).collect()}
    assert [x.split(":")[0] for x in found[1].spans.split(",")] == ["identifier", "opaque"]
    assert found[2].spans == found[3].spans == found[5].spans == found[900].spans == ""
    assert found[4].spans == "assign:2:16,access:22:42" and (found[4].n_assign, found[4].n_access, found[4].n_hex) == (1, 1, 0)
    assert len(found) == 5 + len(ODD)


def test_long_credential_parts_link_to_what_stands_beside_them(docs):
    # Made-up credentials.
    long = "token=" + "xy" * 150
    found = {r.doc_id: r.spans for r in find_secrets(docs({
        1: f"{long}\nuser: bob", 2: f"{long}\nhttps://a.example/ user: bob", 3: f"{long} {'x ' * 100} user: bob",
        4: f"{long} {'x ' * 99}user: bob"})).collect()}
    assert found[1] == "assign:0:306,identifier:307:316"
    assert found[2] == "assign:0:306,endpoint:307:325,identifier:326:335"
    assert found[3] == "assign:0:306" and found[4] == "assign:0:306,identifier:505:514"


def test_notices_name_the_right_license(docs):
    cases = {
        "Licensed under CC BY 4.0": ["CC-BY-4.0"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"], "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "Released under the BSD License": ["BSD"], "Distributed under the terms of the MIT License": ["MIT"],
        "This work is licensed under the GNU Lesser General Public License, version 3": ["LGPL-3.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Licensed under the Mozilla Public License 2.0": ["MPL-2.0"], "released under CC0": ["CC0"], "Released under the Unlicense.": ["Unlicense"],
        "Licensed under the Apache License, Version 2.0 or the MIT License": ["Apache-2.0", "MIT"],
        "Released under the Apache License, while we like the MIT License": ["Apache"], "We read about the MIT License": []}
    found = {}
    for r in find_licenses(docs(dict(enumerate(cases)))).orderBy("end").collect():
        found.setdefault(r.doc_id, []).append(r.license.removesuffix(" notice"))
    assert {c: found.get(i, []) for i, c in enumerate(cases)} == cases


def test_licenses_side_by_side_are_all_found(docs):
    mit, other = "Released under the MIT License. ", text(50, 5)
    own = {"short": "Free for all who ask us nicely.", "MIT": read_templates()["MIT"]}
    rows = {1: "the terms. " + mit * 2 + other, 2: f"the {own['short']} {own['short']} {other}", 3: f"of the {own['MIT']} {own['MIT']} {other}", 4: mit * 5}
    count = lambda found: collections.Counter(r.doc_id for r in found.collect())
    assert count(find_licenses(docs(rows))) == {1: 2, 3: 2, 4: 5}
    assert count(find_licenses(docs(rows), own)) == {2: 2, 3: 2}


def test_a_bare_rights_notice_is_found(docs):
    rows = find_licenses(docs({1: "Copyright by us. All rights reserved.", 2: "all of the rights", 3: "All rights reserved. " + text(50, 4)})).collect()
    assert sorted((r.doc_id, r.license, r.start, r.end) for r in rows) == [
        (1, "All rights reserved notice", 17, 36), (3, "All rights reserved notice", 0, 19)]


def test_licenses_survive_edits(docs):
    mit = read_templates()["MIT"]
    edited = mit.replace("software", "program", 1).replace(" ", "\n ", 7)
    rows = find_licenses(docs(ODD | {1: text(300, 1) + " " + edited + " " + text(300, 2), 2: text(500, 3)})).collect()
    assert [(r.doc_id, r.license) for r in rows] == [(1, "MIT")] and rows[0].coverage > 0.9
    assert patience_align(list("abcxd"), list("abyzd")) == [(0, 0), (1, 1), (4, 4)]


def test_tagger_finds_held_out_names_and_numbers():
    """Trained on five sixths of the labelled sentences, it finds most personal data of the rest, and little else."""
    labelled, right, found, real = read_labels(), 0, 0, 0
    begins = lambda tags: {i for i, t in enumerate(tags) if t and (i == 0 or not tags[i - 1])}
    for fold in range(6):
        tagger = train([x for i, x in enumerate(labelled) if i % 6 != fold])
        for sentence, tags in labelled[fold::6]:
            words, features = word_features(pa.array([sentence]))
            got, want = begins(tagger.tags(tagger.scores(features), words.rows).tolist()), begins(tags)
            right, found, real = right + len(got & want), found + len(got), real + len(want)
    assert right >= 0.9 * found and right >= 0.75 * real


def test_tagger_reads_its_labels_and_new_sentences(docs):
    tagger = train(read_labels())
    for sentence, tags in read_labels():
        words, features = word_features(pa.array([sentence]))
        assert [t > 0 for t in tagger.tags(tagger.scores(features), words.rows)] == [t > 0 for t in tags]
    # Made-up personal data.
    found = {r.doc_id: r.spans for r in find_personal_data(docs(ODD | {
        1: "é SSN: 123-45-6789 ok", 2: "mail a.b@c.de or 10.0.0.1 now", 3: "nothing here"})).collect()}
    assert found[1] == "tagged:7:18" and found[2] == "email:5:13,ip:17:25" and found[3] == found[900] == ""


def test_repeated_passages_resist_insertions(docs):
    shared = text(60, 7)
    texts = ODD | {i: text(100 + i, 100 + i) for i in range(20)} | {
        30: text(90, 31) + " " + shared + " " + text(50, 32), 31: "new " + shared + " " + text(70, 33)}
    found = {r.doc_id: r for r in repeated_passages(docs(texts)).collect()}
    assert set(found) == {30, 31} and found[30].keeps and not found[31].keeps and found[31].first_doc_id == 30
    start, end = map(int, found[31].spans.split(":"))
    assert texts[31][start:end] in "new " + shared


def test_no_passage_of_fifty_words_is_missed(docs):
    texts = {i: text(80, i) + "\n" + text(50, 1000 + i // 2).replace(" ", " \n" if i % 2 else " ") + " " + text(i % 9, i) for i in range(200)}
    assert {r.doc_id for r in repeated_passages(docs(texts)).collect()} == set(texts)


def test_language_model_counts_and_predicts(docs, spark):
    texts = ODD | {i: "the cat sat on the mat and the dog sat on the rug " * 3 for i in range(20)} | {50: "the cat sat on the rug", 51: "rug the on sat cat the"}
    rows = docs(texts).selectExpr("*", "doc_id IN (50, 51, 903) AS held_out")
    found = {r.doc_id: r for r in score_documents(rows).collect()}
    counts = collections.Counter(w for i, t in texts.items() if i not in (50, 51, 903) for w in [*tokens(t), None])
    n, v = sum(counts.values()), len(counts)
    for i, t in texts.items():
        own = [*tokens(t), None]
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
    assert found[50].score > found[51].score and found[50].score > found[50].base_score


def test_mix_meets_its_targets(spark):
    rows = [(i, None if i == 3 else "w " * (i % 50), None if i % 4 == 3 else f"s{i % 4}", 1.0) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    found = mix_sources(table).collect()
    again = {r.doc_id: r.taken for r in mix_sources(table.repartition(7)).collect()}
    assert len(found) == 1500 and again == {r.doc_id: r.taken for r in found}
    assert all(r.taken <= 2 * r.size for r in found)
    for source in ("s0", "s1", "s2", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 50
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(1.5 * sum(r.size for r in found))


def test_tokens_are_scored_in_bounded_slices():
    sizes = [SLICE_TOKENS // 3] * 10 + [2 * SLICE_TOKENS, 1, 1]
    rows = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(np.zeros(sum(sizes), np.int64)))
    slices = list(few_tokens([pa.RecordBatch.from_arrays([rows], ["counts"])]))
    assert [len(x) for s in slices for x in s["counts"]] == sizes
    assert all(len(s["counts"].flatten()) <= SLICE_TOKENS + len(s["counts"][0]) for s in slices)


def test_evidence_takes_few_bytes_a_token(spark):
    table = spark.createDataFrame([(i, "some words that all texts have " * 500, False) for i in range(20)], "doc_id long, text string, held_out boolean")
    found = token_evidence(table).toArrow()
    n = len(found["counts"].combine_chunks().flatten())
    assert n == 20 * 3001 and found.nbytes < 9 * n
    assert found["counts"][0].as_py()[:2] == [10000, 10000] and found["pairs"][0].as_py()[:2] == [20, 10000]


def test_directions_learn_from_every_document(docs):
    words = ["alpha", "beta", "gamma", "delta"]
    hashes = hash_words(find_words(pa.array([" ".join(words)])))
    terms, table = _Terms(np.sort(hashes)), np.arange(8, dtype=np.float32).reshape(4, 2)
    place = dict(zip(words, np.searchsorted(terms.keys, hashes).tolist(), strict=True))
    texts = {i: " ".join([words[i % 4], words[i % 3]] * (1 + i % 13) + ["other"] * (i % 5)) for i in range(2500)}
    frequency, products = np.zeros(4), np.zeros((4, 2))
    for text in texts.values():
        found = [place.get(w) for w in text.split()]
        for k in range(0, len(found), 16):
            segment = [t for t in found[k: k + 16] if t is not None]
            for t in segment:
                products[t] += table[segment].sum(0)
        frequency[list(set(found) - {None})] += 1
    got = term_sums(docs(texts).repartition(3), terms, table)
    assert got[0].tolist() == frequency.tolist() and got[1].tolist() == products.tolist()


def test_leaks_are_found_in_part(docs, spark):
    items = {i: text(40, 1000 + i) for i in range(30)}
    half = items[3].split()
    half[10] = half[20] = half[30] = "other"
    texts = ODD | {i: text(300, i) for i in range(40)} | {100: text(50, 1) + " " + items[2] + " " + text(50, 2), 101: " ".join(half)}
    benchmark = spark.createDataFrame([*items.items(), (90, None), (91, ""), (92, "one")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(docs(texts), benchmark).collect()} == {(100, 2), (101, 3)}
    assert longest_common([1, 2, 3, 4], [2, 9, 4, 1]) == 2
    assert benchmark_leaks(docs({}), benchmark).count() == 0


def test_long_benchmark_items_are_found_whole_and_in_part(docs, spark):
    items = {i: text(n, 2000 + i) for i, n in enumerate((60, 100, 150, 200, 300, 400, 900))}
    texts = {i: text(300, i) for i in range(40)} | {100 + i: f"{text(70, 50 + i)} {x} {text(30, 60 + i)}" for i, x in items.items()}
    texts |= {200 + i: " ".join(x.split()[len(x.split()) // 4:]) for i, x in items.items()}
    answered = [(i, x, x.split()[len(x.split()) // 2]) for i, x in items.items()]
    benchmark = spark.createDataFrame(answered, "item_id long, text string, answer string")
    found = {(r.doc_id, r.item_id): r.coverage for r in benchmark_leaks(docs(texts), benchmark).collect()}
    assert set(found) == {(k + i, i) for i in items for k in (100, 200)}
    assert all(found[100 + i, i] == 1 for i in items)


def test_every_trusted_document_counts(spark):
    """When all documents are trusted, trusted ones read exactly like the corpus, however many there are."""
    docs = spark.range(20_500).selectExpr("id AS doc_id", "'plain words' AS text")
    trusted = docs.select("doc_id").union(docs.select("doc_id").limit(10))  # labelled twice
    assert set(log_ratios(docs, trusted, bins=64)) == {0.0}


def test_quality_rules_count_and_judge(docs, spark):
    good = {i: text(200, i) for i in range(60)}
    bad = {i: " ".join(random.Random(i).choices(["###", "buy|", "now|", *(f"x{k}|" for k in range(500))], k=200)) for i in range(60, 80)}
    found = {r.doc_id: r for r in quality_rules(docs(ODD | good | bad), spark.range(40).toDF("doc_id")).collect()}
    assert all(found[i].kept for i in good) and not any(found[i].kept for i in [*bad, *ODD])
    w = found[905]
    assert (w.n_words, w.word_chars, w.n_repeat_words, w.base_failed) == (20000, 80000, 20000, True)
    assert found[900].n_words == 0 and found[900].base_failed
