"""Document quality by pairwise ranking (Bradley and Terry's model).

The model learns from preferences, not from classes: a good document should score above a
poor one. With a linear score, the chance that one document beats another is the logistic
function of their feature difference times the weights, so fitting is logistic regression on
differences without an intercept. The border between good and poor is then a quantile of the
training scores: as many fall below it as there are poor documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.texts import Texts, texts

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.7
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?", b"|",
          b"#$%&*@^~_=+<>{}[]\\/", b"\"'()-", b"\n"]


def features(part: Texts) -> np.ndarray:
    """One row of features for each text: what it consists of, never who wrote it or in which language."""
    counts = []
    for kind in _KINDS:
        chosen = np.zeros(256, bool)
        chosen[list(kind)] = True
        total = np.concatenate([[0], np.cumsum(chosen[part.data])])
        counts.append(np.diff(total[part.offsets]))
    starts, ends, first = part.words()
    words = part.hashes(starts, ends, lower=True)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[first])

    n_words = np.diff(first)
    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])], np.int64)
    some, size = np.maximum(n_words, 1), np.maximum(np.diff(part.offsets), 1)
    shares = [*(c / some for c in counts[3:]), *(c / size for c in counts[:3]), per_text(same) / some,
              1 - distinct / some, per_text(ends - starts == 1) / some]
    columns = [f(s) for s in shares for f in (np.sqrt, lambda x: np.tanh(10 * x))]
    columns += [np.log1p(n_words), np.minimum(per_text(ends - starts) / some, 30) / 10, n_words == 0, n_words < 5]
    return np.column_stack(columns).astype(float)


@dataclass
class Ranking:
    """A fitted model; `score` is THRESHOLD exactly at the chosen quantile."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    border: float
    spread: float

    def score(self, part: Texts) -> np.ndarray:
        raw = ((features(part) - self.mean) / self.scale) @ self.weights
        odds = (raw - self.border) / self.spread + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def fit_pairs(table: np.ndarray, good: np.ndarray, turns: int = 400, seed: int = 7) -> Ranking:
    """Fit weights to pairs of a good and a poor row; each turn draws new pairs."""
    mean, scale = table.mean(0), table.std(0) + 1e-6
    x = (table - mean) / scale
    weights, draw = np.zeros(x.shape[1]), np.random.default_rng(seed)
    better, worse = x[good], x[~good]
    if not len(better) or not len(worse):
        return Ranking(mean, scale, weights, -1.0 if len(better) else 1.0, 1.0)
    speed, square = np.zeros_like(weights), np.zeros_like(weights)
    for turn in range(1, turns + 1):
        gap = better[draw.integers(len(better), size=4096)] - worse[draw.integers(len(worse), size=4096)]
        slope = -(gap / (1 + np.exp(np.clip(gap @ weights, -40, 40)))[:, None]).mean(0) + 1e-4 * weights
        speed, square = 0.9 * speed + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.05 * (speed / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    raw = np.sort(x @ weights)
    poor = int((~good).sum())
    return Ranking(mean, scale, weights, float(raw[poor - 1] + raw[poor]) / 2, max(float(raw.std()) / 4, 1e-6))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Ranking:
    """Fit the ranking to labelled documents (doc_id, quality 0 or 1; other labels are ignored).

    At most `max_rows` labels take part, those with the smallest hashes of doc_id. A constant
    model results if there are no labels, or only one kind.
    """
    sample = (labels.where("quality IN (0, 1)").select("doc_id", "quality").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).toPandas())
    quality = dict(zip(sample["doc_id"].tolist(), sample["quality"].tolist()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts(b.filter(pa.array([i in quality for i in b.column("doc_id").to_pylist()])) for b in batches):
            yield pa.RecordBatch.from_arrays([part.rows.column("doc_id"), pa.array(list(features(part)))],
                                             ["doc_id", "features"])

    rows = sorted(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<double>").collect())
    if not rows:
        width = features(next(texts([pa.RecordBatch.from_pydict({"text": [""]})]))).shape[1]
        return Ranking(np.zeros(width), np.ones(width), np.zeros(width), -1.0, 1.0)
    return fit_pairs(np.array([r.features for r in rows]), np.array([quality[r.doc_id] == 1 for r in rows]))


def score_quality(docs: DataFrame, model: Ranking) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text; null counts as empty."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts(batches):
            yield pa.RecordBatch.from_arrays([part.rows.column("doc_id"), pa.array(model.score(part))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: Ranking) -> DataFrame:
    """The documents, with all their columns, that score at least THRESHOLD."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts(batches):
            yield part.rows.filter(pa.array(model.score(part) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)
