"""Toxic spans and document scores from a two-state linear-chain conditional random field.

The chain tags each word as neutral or toxic. A word's evidence is the weight of the word itself
and of its first 4, 5 and 6 bytes, so inflected forms of a learned insult count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import Words, fold, mix, slices, span_hashes
from tidemark.sources.tables import read_table

PREFIXES = (1 << 30, 6, 5, 4)
FOLDS, HELD_OUT = 5, 0
SAMPLE_PER_CLASS = 1000
CLEAN_WEIGHT = 8.0
MAX_EVIDENCE = 30.0
TRAINING_SLICE_BYTES = 1 << 18  # of text handled at once in training, which runs in the driver


@dataclass
class ToxicityModel:
    """Feature hashes (sorted) and weights, bias, transition weights, and the document score's weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    document: np.ndarray


def _feature_hashes(words: Words) -> np.ndarray:
    """One column per kind of evidence: the whole word, then its prefixes."""
    columns = []
    for kind, size in enumerate(PREFIXES):
        ends = np.minimum(words.ends, words.starts + size)
        columns.append(mix(span_hashes(words.data, words.starts, ends) + np.uint64(kind)))
    return np.stack(columns, axis=1) if len(words.starts) else np.zeros((0, len(PREFIXES)), np.uint64)


def _lookup(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Position of each hash in ``known``, or ``len(known)``."""
    if not len(known):
        return np.zeros(hashes.shape, np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, len(known))


def _chain_odds(evidence: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds of the toxic state at every word.

    All documents advance one word per step, longest first, so a step is a few vector operations.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, longest = first[:-1][order], int(sizes.max(initial=0))
    active = np.searchsorted(-sizes[order], -np.arange(longest), side="left")
    (stay, enter), (leave, remain) = np.exp(moves)
    weight = np.exp(np.clip(evidence, -MAX_EVIDENCE, MAX_EVIDENCE))
    ahead, behind = np.empty_like(weight), np.ones_like(weight)
    last = np.ones(len(begin))
    for t in range(longest):
        at = begin[: active[t]] + t
        odds = last[: active[t]]
        last = weight[at] * ((enter + odds * remain) / (stay + odds * leave) if t else 1.0)
        ahead[at] = last
    for t in range(longest - 2, -1, -1):
        at = begin[: active[t + 1]] + t
        odds = weight[at + 1] * behind[at + 1]
        behind[at] = (leave + remain * odds) / (stay + enter * odds)
    return ahead, behind


def _document_facts(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per document: constant, expected toxic words (log), their share of the text, the surest word."""
    running = np.concatenate([[0.0], np.cumsum(p)])
    total, sizes = running[first[1:]] - running[first[:-1]], np.diff(first)
    surest = np.zeros(len(sizes))
    full = np.flatnonzero(sizes)
    if len(full):
        surest[full] = np.maximum.reduceat(p, first[:-1][full])
    return np.stack([np.ones(len(sizes)), np.log(total + 0.05), np.sqrt(total / np.maximum(sizes, 1)), surest], axis=1)


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    """Logistic weights; a false alarm costs ``CLEAN_WEIGHT`` times a miss, as most documents are clean."""
    w, cost = np.zeros(x.shape[1]), np.where(y == 1, 1.0, CLEAN_WEIGHT)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (cost * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (cost * (y - p)) - ridge * w)
    return w


def _telling_features(hashes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted features that tell toxic from clean documents, and how many different words each follows in clean and toxic ones.

    One kind of evidence at a time, so that only its own column is sorted.
    """
    _, context = np.unique(np.concatenate([np.zeros(1, np.uint64), hashes[:-1, 0]])[: len(hashes)], return_inverse=True)
    size = int(context.max(initial=0)) + 1
    features, counts = [], []
    for column in hashes.T:
        known, at = np.unique(column, return_inverse=True)
        at = at * size + context
        seen = np.stack([np.bincount(np.unique(at[toxic == k]) // size, minlength=len(known)) for k in (False, True)])
        telling = ((seen[1] - seen[0]) / np.sqrt(seen[0] + seen[1] + 1e-9) >= 3) & (seen[1] >= 4 * seen[0])
        features.append(known[telling])
        counts.append(seen[:, telling])
    features, counts = np.concatenate(features), np.concatenate(counts, axis=1)
    order = np.argsort(features)
    return features[order], counts[:, order]


def _expected_moves(here: np.ndarray, after: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Expected number of moves between the states, from the odds of each word and of the one after it."""
    (stay, enter), (leave, remain) = np.exp(moves)
    total = stay + enter * after + leave * here + remain * (here * after)
    return np.array([[(stay / total).sum(), (enter * after / total).sum()], [(leave * here / total).sum(), (remain * (here * after) / total).sum()]])


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, steps: int = 25) -> ToxicityModel:
    """Fit the chain on up to ``per_class`` toxic and as many clean documents.

    ``labels`` (doc_id, toxic) marks rows of ``docs`` (doc_id, text). The sample is the only bound:
    its documents are taken in hash order of their ids, and only their texts move. Words of
    toxic documents are labelled toxic if one of their features follows clearly more different words
    in toxic than in clean documents (three standard deviations and four times as many), so a
    passage copied into many documents counts once. Only such features carry weight. Without rows
    of both classes nothing is toxic.
    """
    marks = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    picked = [marks.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id")).limit(per_class) for k in (0, 1)]
    rows = docs.where("text IS NOT NULL").select("doc_id", "text")
    parts = [rows.join(F.broadcast(own), "doc_id").select("text", "toxic").toArrow() for own in picked]
    toxic = np.concatenate([part.column("toxic").to_numpy() for part in parts])
    hashes, counts = [np.zeros((0, len(PREFIXES)), np.uint64)], [np.zeros(0, np.int64)]
    for part in slices((batch for part in parts for batch in part.to_batches()), size=TRAINING_SLICE_BYTES):
        words = Words(part.column("text"), blank=False)
        hashes.append(_feature_hashes(words))
        counts.append(words.counts)
    del parts
    hashes, counts = np.concatenate(hashes), np.concatenate(counts)
    first, document = np.concatenate([[0], np.cumsum(counts)]), np.repeat(np.arange(len(toxic), dtype=np.int32), counts)

    features, seen = _telling_features(hashes, toxic[document] == 1)
    slot = np.stack([_lookup(column, features).astype(np.int32) for column in hashes.T], axis=1)
    del hashes
    # Few words have evidence; all others get the bias alone.
    marked = np.flatnonzero((slot < len(features)).any(axis=1))
    slot = slot[marked]
    label = np.zeros(len(document))
    label[marked] = toxic[document[marked]] == 1

    def evidence_of(weights: np.ndarray, bias: float) -> np.ndarray:
        evidence = np.full(len(document), bias)
        evidence[marked] += weights[slot].sum(axis=1)
        return evidence

    weights = np.append(np.log((seen[1] + 0.5) / (seen[0] + 0.5)), 0.0)
    bias, moves, squares = -4.0, np.zeros((2, 2)), np.full(len(weights) + 5, 1e-6)
    if label.any() and (toxic == 0).any():
        following = np.flatnonzero(np.diff(document) == 0)
        now, then = label[following], label[following + 1]
        actual = np.array([[((1 - now) * (1 - then)).sum(), ((1 - now) * then).sum()], [(now * (1 - then)).sum(), (now * then).sum()]])
        del now, then
        for _ in range(steps):
            evidence = evidence_of(weights, bias)
            ahead, behind = _chain_odds(evidence, first, moves)
            odds = ahead * behind
            wrong = label - odds / (1 + odds)
            after = np.exp(np.clip(evidence[following + 1], -MAX_EVIDENCE, MAX_EVIDENCE)) * behind[following + 1]
            expected = _expected_moves(ahead[following], after, moves)
            slope = np.bincount(slot.ravel(), np.repeat(wrong[marked], len(PREFIXES)), minlength=len(weights)) - 0.01 * weights
            slope = np.concatenate([slope, [wrong.sum()], (actual - expected).ravel()])
            squares += slope**2
            step = 0.5 * slope / np.sqrt(squares)
            weights, bias, moves = weights + step[:-5], bias + step[-5], moves + step[-4:].reshape(2, 2)
            weights[-1] = 0.0
    model = ToxicityModel(features, weights, float(bias), moves, np.array([-5.0, 0, 0, 0]))
    if label.any() and (toxic == 0).any():
        ahead, behind = _chain_odds(evidence_of(weights, bias), first, moves)
        odds = ahead * behind
        model.document = _fit_logistic(_document_facts(odds / (1 + odds), first), toxic)
    return model


def _word_probabilities(words: Words, model: ToxicityModel) -> np.ndarray:
    evidence = model.weights[_lookup(_feature_hashes(words), model.features)].sum(axis=1) + model.bias
    ahead, behind = _chain_odds(evidence, words.first, model.moves)
    odds = ahead * behind
    return odds / (1 + odds)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (score >= 0.5) and ``toxic_spans`` to every row with a ``text``.

    Spans are code-point offsets (end exclusive) of the words that are toxic with probability
    one half or more. A null text counts as empty; it has no span and a low score.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vars(model))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ToxicityModel(**sent.value)
        for part in slices(batches):
            words = Words(part.column("text"), blank=False)
            p = _word_probabilities(words, model)
            total = 1 / (1 + np.exp(-np.clip(_document_facts(p, words.first) @ model.document, -30, 30)))
            points = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            hit = np.flatnonzero(p >= 0.5)
            row = np.searchsorted(words.first, hit, side="right") - 1
            base = points[words.offsets[row]]
            spans = pa.StructArray.from_arrays(
                [pa.array(points[words.starts[hit]] - base, pa.int64()), pa.array(points[words.ends[hit]] - base, pa.int64())], ["start", "end"]
            )
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)), pa.int32()), spans)
            columns = [*part.columns, pa.array(total), pa.array((total >= 0.5).astype(np.int32)), lists]
            yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "score", "predicted", "toxic_spans"])

    kept = docs.drop("score", "predicted", "toxic_spans")
    added = "score double, predicted int, toxic_spans array<struct<start: bigint, end: bigint>>"
    schema = ", ".join([*(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema), added])
    return kept.mapInArrow(tag, schema)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels of documents outside the held-out fifth."""
    return labels.where(fold("doc_id", FOLDS) != HELD_OUT)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs, training_labels(read_table(spark, tables_dir, "labels")))
    rows = docs.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "text")
    return score(rows, model).drop("text")
