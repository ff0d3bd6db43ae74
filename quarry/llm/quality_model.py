"""Text quality by a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins, and so have the most useful
pairs of features. Shallow trees learn the tables: boosting visits the
features in turn, each time fitting a small tree on one feature alone and
adding its leaves to that feature's table. A score is the sum of one entry per
table, which also shows what each feature contributed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from quarry.llm.batches import extended, map_arrow, text_slices, texts_of
from quarry.llm.labels import labelled_sample

BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 200
RATE = 0.1
# Added to each leaf's weight, so that leaves with few rows stay small.
DAMPING = 5.0

FEATURES = [
    "log_words",
    "mean_word_length",
    "distinct_word_share",
    "upper_share",
    "digit_share",
    "symbol_share",
    "punctuation_share",
    "blank_share",
    "words_per_line",
    "distinct_line_share",
    "top_byte_share",
]

_CLASSES = {
    "upper_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
    "symbol_share": b"#$%&*+/<=>@\\^_`{|}~",
    "punctuation_share": b"!\"'(),-.:;?[]",
    "blank_share": b" \t\n\r\x0b\x0c",
}


def text_features(texts: list[str]) -> np.ndarray:
    """One row of :data:`FEATURES` per text; all 0 for a text without characters."""
    out = np.zeros((len(texts), len(FEATURES)))
    members = np.zeros((256, len(_CLASSES)))
    for i, letters in enumerate(_CLASSES.values()):
        members[list(letters), i] = 1
    for row, text in zip(out, texts, strict=True):
        if not text:
            continue
        data = text.encode()
        counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        words, lines = text.split(), text.split("\n")
        n = max(1, len(words))
        shares = counts @ members / len(data)
        row[:] = [
            np.log1p(len(words)),
            (len(data) - counts[[9, 10, 11, 12, 13, 32]].sum()) / n,
            len(set(words)) / n,
            *shares,
            n / len(lines),
            len(set(lines)) / len(lines),
            counts.max() / len(data),
        ]
    return out


@dataclass
class AdditiveModel:
    """Lookup tables over binned features; ``edges`` separate the bins."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(features), self.base)
        for column, edges, table in zip(features.T, self.edges, self.tables, strict=False):
            total += table[np.searchsorted(edges, column, side="right")]
        coarse = _binned(features, self.pair_edges)
        for (a, b), table in self.pairs.items():
            total += table[coarse[:, a], coarse[:, b]]
        return _logistic(total)


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn a model. Without rows of both classes it gives every text the share of label 1, or 0.5."""
    share = labels.mean() if len(labels) else 0.5
    model = AdditiveModel(base=float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    if len(np.unique(labels)) < 2:
        return model
    model.edges, model.pair_edges = (
        [np.unique(np.quantile(column, np.arange(1, n) / n)) for column in features.T] for n in (BINS, PAIR_BINS)
    )
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
    bins, total = _binned(features, model.edges), np.full(len(labels), model.base)
    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            step = RATE * _tree(*_sums(bins[:, i], len(table), labels, total))
            table += step
            total += step[bins[:, i]]

    coarse = _binned(features, model.pair_edges)
    sizes = [len(edges) + 1 for edges in model.pair_edges]

    def cells(a: int, b: int) -> np.ndarray:
        return coarse[:, a] * sizes[b] + coarse[:, b]

    def pair_step(a: int, b: int) -> np.ndarray:
        return _pair_tree(*(s.reshape(sizes[a], sizes[b]) for s in _sums(cells(a, b), sizes[a] * sizes[b], labels, total)))

    def use(pair: tuple[int, int]) -> float:
        residual = labels - _logistic(total)
        return float(residual @ pair_step(*pair).ravel()[cells(*pair)])

    chosen = sorted(combinations(range(len(sizes)), 2), key=use, reverse=True)[:PAIRS]
    model.pairs = {(a, b): np.zeros((sizes[a], sizes[b])) for a, b in chosen}
    for _ in range(ROUNDS // 4):
        for (a, b), table in model.pairs.items():
            step = RATE * pair_step(a, b)
            table += step
            total += step.ravel()[cells(a, b)]
    return model


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(edges, features.T, strict=False)] or [np.empty(0, int)], axis=1)


def _sums(bins: np.ndarray, n: int, labels: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and weight of the rows in each bin."""
    chance = _logistic(total)
    return np.bincount(bins, labels - chance, n), np.bincount(bins, chance * (1 - chance), n)


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of a tree that splits the bins at most ``depth`` times in a row."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gain = g**2 / (w + DAMPING) + (g[-1] - g) ** 2 / (w[-1] - w + DAMPING)
    cut = int(np.argmax(gain[:-1])) + 1 if depth and len(gain) > 1 else 0
    if not cut or gain[cut - 1] <= g[-1] ** 2 / (w[-1] + DAMPING):
        return np.full(len(gradient), g[-1] / (w[-1] + DAMPING))
    return np.concatenate([_tree(gradient[part], weight[part], depth - 1) for part in (slice(cut), slice(cut, None))])


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values of the best tree that cuts the first feature once and each side once by the second."""
    best, out = -1.0, np.zeros(gradient.shape)
    for cut in range(1, len(gradient)):
        sides = [_tree(gradient[part].sum(0), weight[part].sum(0), 1) for part in (slice(cut), slice(cut, None))]
        gain = sum(float(side @ gradient[part].sum(0)) for side, part in zip(sides, (slice(cut), slice(cut, None)), strict=True))
        if gain > best:
            best, out = gain, np.repeat(np.stack(sides), [cut, len(gradient) - cut], axis=0)
    return out


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows_per_class: int = 10_000) -> AdditiveModel:
    """Fit a model on the labelled documents that :func:`quarry.llm.labels.labelled_sample` chooses.

    Features are taken on the executors; the driver gets at most twice
    ``rows_per_class`` rows of numbers.
    """
    sample = labelled_sample(docs, labels, label, rows_per_class)

    def features(batches):
        for part in text_slices(batches, "text"):
            found = text_features(texts_of(part, "text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), *map(pa.array, found.T)], names=["doc_id", "label", *FEATURES])

    schema = extended(sample.select("doc_id", "label"), {name: DoubleType() for name in FEATURES})
    rows = map_arrow(sample, features, schema).toPandas().sort_values(["doc_id", *FEATURES])
    return fit(rows[FEATURES].to_numpy(float), rows["label"].to_numpy(float))


def score(df: DataFrame, model: AdditiveModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: the model's probability of label 1 for each text.

    Null counts as the empty text. A column called ``name`` is replaced.
    """
    kept = df.drop(name)

    def run(batches):
        for part in text_slices(batches, text):
            scores = model.score(text_features(texts_of(part, text)))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*part.schema.names, name])

    return map_arrow(kept, run, extended(kept, {name: DoubleType()}))
