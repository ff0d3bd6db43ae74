"""Encoding and decoding texts with a ``sentencepiece`` model.

Pieces of the model never cross the marker in front of a word, so each
distinct marked word is segmented once and its ids are joined back by
position (:mod:`quarry.llm.chunk_table`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType

from quarry.llm.batches import extended, list_array, map_arrow, text_slices
from quarry.llm.chunk_table import load_pieces, pieces_table

# Rows that are decoded before they are handed back, which bounds memory.
DECODED_ROWS = 500


def encode_pieces(df: DataFrame, model: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """Add ``ids``: the pieces of each text, without begin or end ids.

    A null or empty text has an empty list. A column named ``ids`` is replaced.
    """
    kept = df.drop(ids)

    def encode(batches):
        table = pieces_table(model)
        for part in text_slices(batches, text):
            found = list_array(*table.encode(part.column(text)))
            yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, ids])

    return map_arrow(kept, encode, extended(kept, {ids: ArrayType(IntegerType())}))


def decode_pieces(df: DataFrame, model: str, ids: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: what the model decodes each list of ids to.

    A null or empty list gives the empty text. A column named ``text`` is replaced.
    """
    kept = df.drop(text)

    def decode(batches):
        processor = load_pieces(model)
        for batch in (whole.slice(i, DECODED_ROWS) for whole in batches for i in range(0, whole.num_rows, DECODED_ROWS)):
            column = batch.column(ids)
            borders = column.offsets.to_numpy()
            sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(borders), 0)
            values = column.values.to_numpy(zero_copy_only=False)
            texts = [processor.decode(values[a : a + n].tolist()) if n else "" for a, n in zip(borders[:-1].tolist(), sizes.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text])

    return map_arrow(kept, decode, extended(kept, {text: StringType()}))
