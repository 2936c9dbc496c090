"""Score texts with a word-pair language model smoothed by deleted interpolation.

The probability of a word is a mixture of three estimates: how often it followed the word
before it, how often it occurs at all, and a uniform share.  How far each can be trusted
depends on how often the context was seen, so the mixture weights are learned for each
bucket of context frequency, by expectation-maximisation on held-out counts: each training
token in turn is deleted from the counts that predict it.

Counts cover all training documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import save
from streamtally.llm.corpus_counts import count_blocks, with_corpus_counts
from streamtally.llm.wordhash import find_words, hash_words, mix

END, START = np.uint64(1), np.uint64(2)  # the end token, and the context of a text's first word
BUCKETS = 16  # of context frequency, by powers of two
_GRID = 8  # cells per factor of e in the histogram that the weights are learned on
SLICE_TOKENS = 1 << 18
# Four bytes a count halve what tasks hold of thousands of texts; counts are exact to 16.7 million, then to seven digits.
_EVIDENCE = "doc_id long, held_out boolean, counts array<float>, pairs array<float>"


def _tokens(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens and of their contexts, and row offsets; each text ends with END."""
    words = find_words(texts["text"])
    rows = words.rows + np.arange(len(words.rows))
    tokens = np.full(rows[-1], END, np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[rows[1:] - 1] = False
    tokens[is_word] = hash_words(words)
    context = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    context[rows[:-1]] = START
    return tokens, mix(context * np.uint64(3)) + tokens * np.uint64(5), rows


def token_evidence(docs: DataFrame) -> DataFrame:
    """Per document and token, how often the token and its pair with the one before occur in training documents.

    ``docs``: doc_id, text, held_out.  Held-out documents ask but don't count.
    """

    def features(texts: pa.Table):
        tokens, pairs, rows = _tokens(texts)
        held_out = texts["held_out"].to_numpy(zero_copy_only=False).astype(bool)
        training = np.repeat(~held_out, np.diff(rows))
        keys, place = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
        return keys, np.bincount(place, np.concatenate([training, training]), len(keys)).astype(np.int64), None

    def use(texts: pa.Table, keys: np.ndarray, totals: np.ndarray, _owners) -> pa.Table:
        tokens, pairs, rows = _tokens(texts)
        totals = totals.astype(np.float32)
        lists = lambda x: pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(totals[np.searchsorted(keys, x)]))
        return pa.table({"doc_id": texts["doc_id"], "held_out": texts["held_out"],
                         "counts": lists(tokens), "pairs": lists(pairs)})

    return with_corpus_counts(docs, features, use, _EVIDENCE, count_blocks(docs))


def few_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices of at most ``SLICE_TOKENS`` tokens after their first text, as each token takes many numbers to score."""
    for batch in batches:
        part = np.cumsum(pc.list_value_length(batch["counts"]).to_numpy(zero_copy_only=False)) // SLICE_TOKENS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True) if b > a)


def _rows(table: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, pair counts and row offsets of evidence rows."""
    flat = lambda name: flat_values(table[name])
    return flat("counts"), flat("pairs"), np.concatenate([[0], np.cumsum([len(x) for x in table["counts"]])])


def flat_values(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float)


def _contexts(counts: np.ndarray, rows: np.ndarray, starts: int) -> np.ndarray:
    """How often each token's context was seen: a word is followed by exactly one token."""
    out = np.concatenate([[starts], counts[:-1]])
    out[rows[:-1]] = starts
    return out


def _bucket(contexts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(contexts, 0) + 1), BUCKETS - 1).astype(np.int64)


def learn_weights(evidence: DataFrame, n_tokens: int, n_types: int, n_docs: int, steps: int = 60) -> np.ndarray:
    """Per bucket of context frequency the weights of pair, word and uniform estimate.

    The tokens of all training documents are gathered into a histogram over (bucket, pair
    estimate, word estimate) on a logarithmic grid of fixed size; expectation-maximisation
    runs on that.
    """
    low = -48 * _GRID

    def cells(batches):
        for batch in few_tokens(batches):
            counts, pairs, rows = _rows(batch)
            contexts = _contexts(counts, rows, n_docs)
            with np.errstate(divide="ignore"):
                grid = lambda x: np.maximum(np.round(np.log(x) * _GRID), low).astype(np.int64) - low
                pair = grid((pairs - 1) / np.maximum(contexts - 1, 1))
                word = grid((counts - 1) / max(n_tokens - 1, 1))
            cell, n = np.unique((_bucket(contexts) * (1 - low) + pair) * (1 - low) + word, return_counts=True)
            yield pa.RecordBatch.from_pydict({"cell": cell, "n": n})

    found = (evidence.filter("NOT held_out").select("counts", "pairs").mapInArrow(cells, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    weights = np.full((BUCKETS, 3), 1 / 3)
    weights[0] = [0, 0.5, 0.5]
    if not len(found):
        return weights
    cell, n = found["cell"].to_numpy(), found["n"].to_numpy().astype(float)
    value = lambda x: np.where(x == 0, 0.0, np.exp((x + low) / _GRID))
    bucket = cell // (1 - low) ** 2
    parts = np.stack([value(cell // (1 - low) % (1 - low)), value(cell % (1 - low)), np.full(len(cell), 1 / (n_types + 1))], 1)
    for _ in range(steps):
        share = weights[bucket] * parts
        share *= (n / share.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(3)], 1) + 0.1
        weights = sums / sums.sum(1, keepdims=True)
    # After an unseen word there is no pair estimate; its weight goes to the others, as they stand in all contexts.
    others = sums[:, 1:].sum(0)
    weights[0] = [0, *(others / others.sum())]
    return weights


def score_documents(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score per document.

    ``docs`` has doc_id, text and held_out; documents that are not held out are learned
    from.  Tokens are the words, A-Z in lower case, and one end.  ``base_score`` sums
    log10((count + 1) / (tokens + types + 1)); ``score`` is the log10 probability under the
    interpolated model.  A null or empty text has the end alone.  Repeated rows count as
    often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce("held_out", F.lit(False)).alias("held_out"))
    evidence = save(token_evidence(docs), "language-model")

    def sums(batches):
        for batch in few_tokens(batches):
            counts = flat_values(batch["counts"])
            yield pa.RecordBatch.from_pydict({"n": [len(counts)], "types": [float((1 / counts).sum())], "docs": [batch.num_rows]})

    # Each type's occurrences add up to 1 as 1/count, so the sum is the number of types.
    total = (evidence.filter("NOT held_out").select("counts").mapInArrow(sums, "n long, types double, docs long")
             .agg(F.sum("n"), F.sum("types"), F.sum("docs")).first())
    n_tokens, n_types, n_docs = int(total[0] or 0), round(total[1] or 0), int(total[2] or 0)
    weights = learn_weights(evidence, n_tokens, n_types, n_docs)

    def score(batches):
        for batch in few_tokens(batches):
            counts, pairs, rows = _rows(batch)
            contexts = _contexts(counts, rows, n_docs)
            w = weights[_bucket(contexts)]
            p = w[:, 0] * pairs / np.maximum(contexts, 1) + w[:, 1] * counts / max(n_tokens, 1) + w[:, 2] / (n_types + 1)
            per_row = lambda x: np.add.reduceat(x, rows[:-1]) if batch.num_rows else np.zeros(0)
            n = np.diff(rows)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": n,
                "n_known": per_row((counts > 0).astype(np.int64)), "train_tokens": np.full(len(n), n_tokens),
                "base_score": per_row(np.log10(counts + 1.0)) - n * np.log10(n_tokens + n_types + 1),
                "score": per_row(np.log10(p))})

    return evidence.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                      "base_score double, score double")
