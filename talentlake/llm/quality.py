"""Quality scores from a generalised additive model with pairwise interactions.

Each feature of a text has a look-up table of contributions to the log-odds, and
so have a few pairs of features. The tables are learned by cyclic boosting: in
turn, each feature gets a small step along a shallow tree fitted to what the
model still gets wrong. Scoring adds up the table entries of a text's bins.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from talentlake.llm.batches import small

SAMPLE_ROWS = 20_000
FEATURES = ("log_bytes", "upper_share", "digit_share", "punctuation_share", "symbol_share", "top_symbol_share",
            "word_length", "distinct_word_share", "repeated_word_share", "line_words", "distinct_line_share")
_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 192)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_PUNCTUATION = np.isin(_CODES, list(b".,;:'\"?()-"))
_SYMBOL = (_CODES > 32) & (_CODES < 127) & ~_LETTER & ~_DIGIT & ~_PUNCTUATION


def features(text: str) -> list[float]:
    """The values of ``FEATURES`` for a whole text; all zero for an empty one."""
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    size, n_words = int(counts.sum()), len(words)
    if not n_words:
        return [float(np.log1p(size))] + [0.0] * (len(FEATURES) - 1)
    symbols = counts[_SYMBOL]
    return [float(np.log1p(size)), counts[_UPPER].sum() / max(1, counts[_LETTER].sum()), counts[_DIGIT].sum() / size,
            counts[_PUNCTUATION].sum() / size, symbols.sum() / size, symbols.max() / size,
            sum(map(len, words)) / n_words, len(set(words)) / n_words,
            sum(map(operator.eq, words, words[1:])) / n_words, n_words / len(lines), len(set(lines)) / len(lines)]


@dataclass
class AdditiveModel:
    """Bin edges per feature and tables of log-odds per feature and feature pair."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T)], axis=1) \
            if self.edges else np.zeros(values.shape, np.int64)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of feature values."""
        bins, odds = self.bins(values), np.full(len(values), self.intercept)
        for chosen, table in self.tables.items():
            odds += table[tuple(bins[:, c] for c in chosen)]
        return 1 / (1 + np.exp(-odds))


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton step of a tree with at most three leaves over the bins of one feature."""
    leaves = [(0, len(gradient))]
    for _ in range(2):
        best = (1e-9, None)
        for begin, end in leaves:
            g, w = np.cumsum(gradient[begin:end]), np.cumsum(weight[begin:end]) + 1.0
            gain = g[:-1] ** 2 / w[:-1] + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1.0) - g[-1] ** 2 / w[-1]
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), (begin, begin + int(gain.argmax()) + 1, end))
        if best[1] is None:
            break
        begin, cut, end = best[1]
        leaves = [x for x in leaves if x != (begin, end)] + [(begin, cut), (cut, end)]
    step = np.empty(len(gradient))
    for begin, end in leaves:
        step[begin:end] = -gradient[begin:end].sum() / (weight[begin:end].sum() + 1.0)
    return step


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and Newton step of the best tree that splits both features of a pair once."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    corners = lambda s: (s[:-1, :-1], s[:-1, -1:] - s[:-1, :-1], s[-1:, :-1] - s[:-1, :-1],
                         s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + s[:-1, :-1])
    gains = sum(a ** 2 / (b + 1.0) for a, b in zip(corners(g), corners(w)))
    if not gains.size:
        return 0.0, np.zeros(gradient.shape)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    step = np.empty(gradient.shape)
    for rows in (slice(0, i + 1), slice(i + 1, None)):
        for columns in (slice(0, j + 1), slice(j + 1, None)):
            step[rows, columns] = -gradient[rows, columns].sum() / (weight[rows, columns].sum() + 1.0)
    return float(gains.max()), step


def train(values: np.ndarray, labels: np.ndarray, max_bins: int = 32, rounds: int = 150, rate: float = 0.1,
          pairs: int = 5) -> AdditiveModel:
    """Fit the tables to feature values and 0/1 labels. Without any label the
    score is one half; if all labels agree, near to that label."""
    model = AdditiveModel(float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))))
    if not len(labels):
        return model
    model.edges = [np.unique(np.quantile(v, np.linspace(0, 1, max_bins + 1)[1:-1])) for v in values.T]
    bins, odds = model.bins(values), np.full(len(values), model.intercept)
    shape = [len(e) + 1 for e in model.edges]

    def sums(chosen: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        size = tuple(shape[c] for c in chosen)
        cell = np.ravel_multi_index(tuple(bins[:, c] for c in chosen), size)
        chance = 1 / (1 + np.exp(-odds))
        return tuple(np.bincount(cell, x, int(np.prod(size))).reshape(size) for x in (chance - labels, chance * (1 - chance)))

    def boost(groups: list[tuple[int, ...]], tree) -> None:
        for _ in range(rounds):
            for chosen in groups:
                step = rate * tree(*sums(chosen))
                model.tables[chosen] = model.tables.get(chosen, 0) + step
                odds[:] += step[tuple(bins[:, c] for c in chosen)]

    boost([(c,) for c in range(values.shape[1])], _step)
    gains = {pair: _quadrants(*sums(pair))[0] for pair in itertools.combinations(range(values.shape[1]), 2)}
    boost(sorted(gains, key=gains.get, reverse=True)[:pairs], lambda g, w: _quadrants(g, w)[1])
    return model


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Learn from at most ``sample_rows`` rows of ``labels`` (doc_id, quality 0 or 1),
    chosen by a hash of doc_id. Null labels and labels without a document are left out."""
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # bounded by sample_rows
    rows = with_features(chosen).select("doc_id", "quality", "features").toPandas().sort_values(["doc_id", "quality"])
    values = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return train(values, rows["quality"].to_numpy(dtype=float))


def with_features(docs: DataFrame) -> DataFrame:
    """``docs`` with its text replaced by the ``features`` of the text."""
    return _from_text(docs, StructField("features", ArrayType(DoubleType())),
                      lambda texts: pa.array([features(t or "") for t in texts], pa.list_(pa.float64())), keep_text=False)


def score(docs: DataFrame, model: AdditiveModel, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, the chance that a text's quality is 1, in place of a
    column of that name. Null and empty texts get the score of an empty text."""
    def scores(texts: list[str | None]) -> pa.Array:
        return pa.array(model.score(np.array([features(t or "") for t in texts], dtype=float).reshape(-1, len(FEATURES))))

    return _from_text(docs, StructField("score", DoubleType()), scores, keep_text)


def _from_text(docs: DataFrame, column: StructField, compute: Callable[[list[str | None]], pa.Array], keep_text: bool) -> DataFrame:
    docs = docs.drop(column.name)
    text = docs.columns.index("text")
    kept = [i for i in range(len(docs.columns)) if keep_text or i != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], compute(batch.column(text).to_pylist())],
                                             [*[batch.schema.names[i] for i in kept], column.name])

    return docs.mapInArrow(run, StructType([*[docs.schema.fields[i] for i in kept], column]))


def keep_good_documents(docs: DataFrame, model: AdditiveModel, threshold: float) -> DataFrame:
    """The rows of ``docs`` whose score reaches ``threshold``."""
    others = F.struct(*[c for c in docs.columns if c != "text"])  # a column named score may be among them
    scored = score(docs.select(others.alias("others"), "text"), model).where(F.col("score") >= threshold)
    return scored.select("others.*", "text").select(docs.columns)
