"""Toxicity scores from a recurrent network over overlapping windows of words.

The network learns a vector for every word and for the character n-grams in it,
together with its own weights; both are found by hash, so any word has an input
and spellings that no labelled document had share n-grams with known ones. A
document is as toxic as its worst window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from quarry.llm.batches import extended, map_arrow, text_slices, texts_of
from quarry.llm.chunk_table import spans
from quarry.llm.labels import labelled_sample
from quarry.llm.recurrent import Adam, WindowNetwork

WINDOW = 32
STRIDE = WINDOW // 2
GRAMS = (3, 4, 5)
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»„“”‘’…"
# Words and n-grams share 2**BUCKET_BITS vectors of SIZE numbers.
BUCKET_BITS, SIZE = 15, 8
STEPS, BATCH = 600, 128
# Steps with windows of toxic documents at random, before the highest ones are known; then steps between looking for them.
FIRST_STEPS, STEPS_BETWEEN = 150, 75
# The vectors learn by plain steps, so that words seen often learn more than chance companions.
VECTOR_RATE = 1.0
# Share of words hidden from the network while it learns.
HIDDEN = 0.1
# Windows filled or scored together, and words hashed together, which bounds memory.
TOGETHER, WORDS_TOGETHER = 8192, 16384
# Odd multipliers that spread hashes; n-grams of each length, and whole words, get their own start.
_MIX = np.uint64(0x9E3779B97F4A7C15)
_KINDS = np.arange(max(GRAMS) + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)


class WordForms:
    """The hashed parts of words: each whole word and its n-grams, in lower case without punctuation around it."""

    def __init__(self, words: pa.StringArray):
        marked = pc.binary_join_element_wise("^", pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION), "$", "")
        lengths = pc.utf8_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
        codes = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        starts = np.cumsum(lengths) - lengths
        self.n = len(words)
        # For each kind of part: the words that have any, how many, and the buckets of all.
        self.kinds: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        filled = np.flatnonzero(lengths > 2)
        if not len(filled):
            return
        powers = np.cumprod(np.full(lengths.max(), _MIX))
        places = np.arange(len(codes)) - np.repeat(starts, lengths)
        whole = np.add.reduceat(codes * powers[places], starts)[filled]
        self.kinds.append((filled, np.ones(len(filled), np.int64), self._buckets(whole, 0)))
        for n in GRAMS:
            counts = np.maximum(0, lengths - n + 1)
            counts[lengths <= 2] = 0
            some = np.flatnonzero(counts)
            at = spans(starts[some], counts[some])
            value = np.zeros(len(at), np.uint64)
            for i in range(n):
                value = value * _MIX + codes[at + i]
            self.kinds.append((some, counts[some], self._buckets(value, n)))
        self.weight = 1 / np.sqrt(np.maximum(1, sum(np.bincount(some, counts, self.n) for some, counts, _ in self.kinds)))[:, None]

    @staticmethod
    def _buckets(value: np.ndarray, kind: int) -> np.ndarray:
        value = (value ^ (value >> np.uint64(29))) * _MIX + _KINDS[kind]
        return (((value ^ (value >> np.uint64(32))) * _MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)

    def vectors(self, table: np.ndarray) -> np.ndarray:
        """One input vector for each word; zeros for words of punctuation alone."""
        out = np.zeros((self.n, table.shape[1]), table.dtype)
        for some, counts, buckets in self.kinds:
            if len(some):
                out[some] += np.add.reduceat(table[buckets], np.cumsum(counts) - counts, 0)
        return out * self.weight.astype(table.dtype) if self.kinds else out

    def learn(self, table: np.ndarray, grads: np.ndarray, rate: float) -> None:
        """Move the vectors in ``table`` against the gradients of the words' inputs."""
        if not self.kinds:
            return
        grads = grads * self.weight * rate
        for some, counts, buckets in self.kinds:
            each = np.repeat(grads[some], counts, 0)
            for i in range(table.shape[1]):
                table[:, i] -= np.bincount(buckets, each[:, i], len(table))


def forms_of(words: pa.StringArray) -> list[WordForms]:
    """The parts of many words, hashed :data:`WORDS_TOGETHER` at a time."""
    return [WordForms(words.slice(i, WORDS_TOGETHER)) for i in range(0, len(words), WORDS_TOGETHER)]


def windows(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """``(words, document, inputs)``: distinct words, and windows of them by number, counted from 1.

    Windows of :data:`WINDOW` words start at every :data:`STRIDE` words until one
    reaches the end. Missing words at the end are 0, and so is a word that comes
    again in its window, so that repeats add no evidence.
    """
    words = pc.utf8_split_whitespace(pc.fill_null(texts, ""))
    counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    distinct = words.flatten().dictionary_encode()
    rows = distinct.indices.to_numpy() + np.int32(1)
    total = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    doc = np.repeat(np.arange(len(counts)), total)
    first = spans(np.zeros(len(counts), np.int64), total) * STRIDE
    there = np.minimum(WINDOW, counts[doc] - first)
    first += (np.cumsum(counts) - counts)[doc]
    inputs = np.zeros((len(doc), WINDOW), np.int32)
    for i in range(0, len(doc), TOGETHER):
        part, filled = inputs[i : i + TOGETHER], there[i : i + TOGETHER]
        part.ravel()[spans(np.arange(len(part)) * WINDOW, filled)] = rows[spans(first[i : i + TOGETHER], filled)]
        part[:] = _first_uses(part)
    return distinct.dictionary, doc, inputs


def _first_uses(inputs: np.ndarray) -> np.ndarray:
    """Windows in which a word that comes again enters as zero."""
    order = np.argsort(inputs, axis=1, kind="stable")
    ordered = np.take_along_axis(inputs, order, 1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = 0
    out = np.empty_like(inputs)
    np.put_along_axis(out, order, ordered, 1)
    return out


class ToxicityModel:
    """A trained network with the vectors it reads."""

    def __init__(self, table: np.ndarray | None, network: WindowNetwork | None, share: float):
        self.table, self.network, self.share = table, network, share

    def chances(self, forms: list[WordForms], inputs: np.ndarray) -> np.ndarray:
        """The probability of each window."""
        vectors = np.concatenate([np.zeros((1, SIZE), self.table.dtype), *(some.vectors(self.table) for some in forms)])
        parts = [self.network.forward(vectors[inputs[i : i + TOGETHER]]) for i in range(0, len(inputs), TOGETHER)]
        return np.concatenate(parts) if parts else np.empty(0)

    def score(self, texts: pa.StringArray) -> np.ndarray:
        """The probability of each text's worst window."""
        if self.network is None:
            return np.full(len(texts), self.share)
        words, doc, inputs = windows(texts)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, doc, self.chances(forms_of(words), inputs))
        return scores


def fit(texts: pa.StringArray, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Learn a model. Without texts of both classes every text gets the share of toxic ones, or 0.

    Labels belong to texts, not windows. The network first learns from random
    windows, where words of toxic texts stand out little by little. From then on a
    toxic text teaches by the window that scores highest so far, a clean one by that
    and by random ones.
    """
    if len(np.unique(labels)) < 2 or len(texts) < 4:
        return ToxicityModel(None, None, float(labels.mean()) if len(labels) else 0.0)
    rng = np.random.default_rng(seed)
    words, doc, inputs = windows(texts)
    forms, known = forms_of(words), labels[doc].astype(float)
    clean, toxic = np.flatnonzero(known == 0), np.flatnonzero(known == 1)
    table, network = rng.normal(0, 0.05, (1 << BUCKET_BITS, SIZE)), WindowNetwork(SIZE, seed=seed)

    def model() -> ToxicityModel:
        # Scores need no more than single precision; the smallest gradients do.
        return ToxicityModel(table.astype(np.float32), network.copy(np.float32), float(labels.mean()))

    adam, choices = Adam(network), [[clean], [toxic]]
    for step in range(STEPS):
        if step >= FIRST_STEPS and (step - FIRST_STEPS) % STEPS_BETWEEN == 0:
            # The highest window of each document comes last in this order.
            by_score = np.lexsort((model().chances(forms, inputs), doc))
            worst = by_score[np.append(np.flatnonzero(np.diff(doc[by_score])), len(doc) - 1)]
            choices = [[worst[known[worst] == 0], clean], [worst[known[worst] == 1]]]
        picked = np.concatenate([rng.choice(kind, BATCH // 2 // len(kinds)) for kinds in choices for kind in kinds])
        shown = np.where(rng.random((len(picked), WINDOW)) < HIDDEN, 0, inputs[picked])
        used, place = np.unique(np.append(0, shown), return_inverse=True)
        place = place[1:].reshape(shown.shape)
        picked_forms = WordForms(words.take(pa.array(used[1:] - 1)))
        vectors = np.concatenate([np.zeros((1, SIZE)), picked_forms.vectors(table)])
        grads, _ = network.backward(vectors[place], known[picked])
        adam.step(grads)
        by_word = np.stack([np.bincount(place.ravel(), grads["inputs"][:, :, i].ravel(), len(used)) for i in range(SIZE)], 1)
        picked_forms.learn(table, by_word[1:], VECTOR_RATE)
    return model()


def excerpt(text: str, n_words: int, seed: int, longest: int = 100) -> str:
    """A text of at most ``n_words`` words, or else that many of it in random stretches of one window each.

    Words are cut to ``longest`` characters. Only training reads excerpts.
    """
    words = [word[:longest] for word in text.split()]
    if len(words) > n_words:
        chosen = np.random.default_rng(abs(seed)).choice(len(words) // WINDOW, n_words // WINDOW, replace=False)
        words = [word for i in np.sort(chosen) for word in words[i * WINDOW : (i + 1) * WINDOW]]
    return " ".join(words)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows_per_class: int = 3000, words_per_row: int = 8192) -> ToxicityModel:
    """Fit a model on the labelled documents that :func:`quarry.llm.labels.labelled_sample` chooses.

    One task learns from at most twice ``rows_per_class`` excerpts of ``words_per_row`` words, which
    others take from the texts. The driver gets the finished model only.
    """
    sample = labelled_sample(docs, labels, label, rows_per_class)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = [excerpt(text, words_per_row, seed or 0) for seed, text in zip(part.column("doc_id").to_pylist(), texts_of(part, "text"), strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string()), part.column("label")], names=["doc_id", "text", "label"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if parts:
            table = pa.Table.from_batches(parts).sort_by("doc_id")
            parts.clear()
            model = fit(table.column("text").combine_chunks(), table.column("label").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    excerpts = map_arrow(sample, shorten, sample.schema).repartition(1)
    models = map_arrow(excerpts, learn, "model binary").collect()
    return pickle.loads(models[0]["model"]) if models else ToxicityModel(None, None, 0.0)


def score(df: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: the model's probability that each text is toxic.

    A null text or one without words is one empty window. A column called
    ``name`` is replaced.
    """
    kept = df.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(part.column(text)))], names=[*part.schema.names, name])

    return map_arrow(kept, run, extended(kept, {name: DoubleType()}))
