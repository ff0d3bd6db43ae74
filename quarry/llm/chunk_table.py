"""Encoding texts through a table of their distinct chunks.

Both tokenizers used here never build a token across the border between a
word and the space before the next one. A text can therefore be cut there,
each distinct chunk encoded once by the tokenizer library, and the ids joined
back by position. Natural text repeats its words so often that this saves
most of the encoding work, and the ids equal those of the whole text.

In the table a chunk made of one space and a word is named by the word. Any
other chunk (the start of a text, or words behind several blanks) is named by
its exact characters after a leading space, which no word contains.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CHUNKS = 500_000
# Distinct chunks joined into one call of the tokenizer library.
JOINED = 64

# Unicode white space, as a character class of Python and of Arrow.
BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
ARROW_BLANKS = re.sub(r"\\[ux]([0-9a-f]+)", r"\\x{\1}", BLANKS)


class ByteBpe:
    """A byte-level BPE tokenizer of the ``tokenizers`` library.

    The names of special tokens in a text become those tokens, or ordinary text
    with ``plain_names``.
    """

    # A space followed by another blank or the end: the cut beside it may move.
    uneven = f" (?:[{ARROW_BLANKS}]|$)"
    first_is_word = False
    _runs = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")

    def __init__(self, path: str, plain_names: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain_names
        pieces = [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]
        self.starts_chunk = np.array([p.startswith("Ġ") for p in pieces])

    def runs(self, text: str) -> list[str]:
        return self._runs.findall(text)

    def join(self, words: list[str]) -> str:
        return " " + " ".join(words)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class Pieces:
    """A ``sentencepiece`` model whose pieces hold whitespace markers only at their start.

    The library puts one marker before the text, so the first word is a
    chunk like any other. A marker character in a text acts as a space.
    """

    uneven = "  |^ | $|▁|^$"
    first_is_word = True
    _runs = re.compile(r" *[^ ]+ *\Z| *[^ ]+| +")

    def __init__(self, path: str):
        self.processor = load_pieces(path)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces of this model cross whitespace markers")
        self.starts_chunk = np.array([p.startswith("▁") for p in pieces])

    def runs(self, text: str) -> list[str]:
        # The library adds one marker to each run, which stands for its first space.
        return [run[1:] for run in self._runs.findall(" " + text.replace("▁", " "))] if text else []

    def join(self, words: list[str]) -> str:
        return " ".join(words)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def load_pieces(path: str):
    """The ``sentencepiece`` model at ``path``, loaded once per process."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + count - 1`` of each pair, end to end."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class ChunkTable(dict):
    """Distinct chunks with their ids, filled as texts come.

    The table is emptied when it holds ``limit`` chunks, which bounds its
    memory; the ids do not depend on what it holds.
    """

    def __init__(self, coder: ByteBpe | Pieces, limit: int = MAX_CHUNKS):
        super().__init__()
        self.coder, self.limit = coder, limit
        self._reset()

    def _reset(self) -> None:
        self.clear()
        self._new: list[str] = []
        self._ids = np.empty(1 << 16, np.int32)
        self._start, self._count = np.empty(1 << 16, np.int64), np.empty(1 << 16, np.int64)
        self._used = self._rows = 0

    def __missing__(self, chunk: str) -> int:
        row = self[chunk] = len(self)
        self._new.append(chunk)
        return row

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many belong to each text. Null counts as empty."""
        if len(self) >= self.limit:
            self._reset()
        texts = pc.fill_null(texts, "")
        uneven = pc.match_substring_regex(texts, self.coder.uneven).to_numpy(zero_copy_only=False)
        per_text = np.zeros(len(texts), np.int64)
        even_rows, per_text[~uneven] = self._rows_of_words(texts.filter(pa.array(~uneven)))
        runs = [self.coder.runs(t) for t in texts.filter(pa.array(uneven)).to_pylist()]
        per_text[uneven] = list(map(len, runs))
        borders = np.concatenate(([0], np.cumsum(per_text)))
        rows = np.empty(borders[-1], np.int64)
        rows[spans(borders[:-1][~uneven], per_text[~uneven])] = even_rows
        rows[spans(borders[:-1][uneven], per_text[uneven])] = [self[" " + run] for run in chain.from_iterable(runs)]
        self._encode_new()
        counts = self._count[rows]
        ids = self._ids[spans(self._start[rows], counts)]
        return ids, np.diff(np.concatenate(([0], np.cumsum(counts)))[borders])

    def _rows_of_words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Table rows of all words of texts with single spaces, and the number of words of each text."""
        words = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        words = words.flatten()
        first = np.zeros(len(words), bool)
        if not self.coder.first_is_word:
            first[np.cumsum(counts) - counts] = True
        rows = np.empty(len(words), np.int64)
        distinct = words.filter(pa.array(~first)).dictionary_encode()
        named = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = np.fromiter(map(self.__getitem__, named), np.int64, len(named))
        rows[~first] = known[distinct.indices.to_numpy()]
        rows[first] = [self[" " + word] for word in words.filter(pa.array(first)).to_pylist()]
        return rows, counts

    def _encode_new(self) -> None:
        """Have the library encode the chunks met for the first time.

        Words are encoded many at a time as one text; the id that starts with
        a space marks where the next word begins.
        """
        words = [c for c in self._new if c[:1] != " "]
        others = [c for c in self._new if c[:1] == " "]
        ids, counts = [], []
        groups = [words[i : i + JOINED] for i in range(0, len(words), JOINED)]
        for group, found in zip(groups, self.coder.encode([self.coder.join(g) for g in groups]), strict=True):
            found = np.array(found, np.int32)
            starts = np.flatnonzero(self.coder.starts_chunk[found])
            if len(starts) != len(group) or starts[0]:
                raise ValueError("the tokenizer does not start a token at every space")
            ids.append(found)
            counts.append(np.diff(starts, append=len(found)))
        for found in self.coder.encode([c[1:] for c in others]):
            ids.append(np.array(found, np.int32))
            counts.append(np.array([len(found)]))
        if self._new:
            rows = np.fromiter((self[c] for c in chain(words, others)), np.int64, len(self._new))
            self._append(rows, np.concatenate(ids), np.concatenate(counts))
        self._new = []

    def _append(self, rows: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        self._ids = _room(self._ids, self._used, len(ids))
        self._ids[self._used : self._used + len(ids)] = ids
        self._start = _room(self._start, self._rows, len(rows))
        self._count = _room(self._count, self._rows, len(rows))
        self._start[rows] = self._used + np.cumsum(counts) - counts
        self._count[rows] = counts
        self._used += len(ids)
        self._rows += len(rows)


def _room(values: np.ndarray, used: int, more: int) -> np.ndarray:
    if used + more <= len(values):
        return values
    grown = np.empty(2 * (used + more), values.dtype)
    grown[:used] = values[:used]
    return grown


@lru_cache(maxsize=2)
def byte_bpe_table(path: str, plain_names: bool = False) -> ChunkTable:
    """The chunk table of a byte-level BPE file, kept by a Python worker across its tasks."""
    return ChunkTable(ByteBpe(path, plain_names))


@lru_cache(maxsize=2)
def pieces_table(path: str) -> ChunkTable:
    """The chunk table of a ``sentencepiece`` model, kept by a Python worker across its tasks."""
    return ChunkTable(Pieces(path))


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to the ids of each text."""
    out = np.full(len(ids) + len(counts), end_id, np.uint32)
    out[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
    return out, counts + 1
