"""Python code over Arrow batches: shipping it to the workers and bounding what it holds."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

import quarry

SLICE_BYTES = 4 << 20


def map_arrow(df: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with this package importable in the Python workers."""
    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(function, schema)


def extended(df: DataFrame, added: dict[str, DataType]) -> StructType:
    """The schema of ``df`` with more columns behind its own."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in added.items())])


def ship_package(context: SparkContext) -> None:
    """Send the package's sources to the executors, once per application."""
    name = f"{quarry.__name__}-{context.applicationId}.zip"
    if any(name in file for file in context._python_includes):
        return
    root = Path(quarry.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="package-")) / name
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(root.rglob("*.py")):
            out.write(source, source.relative_to(root.parent))
    context.addPyFile(str(archive))


def text_slices(batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``slice_bytes`` of ``column``.

    A row is never split, so one text longer than that makes a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        slices = np.cumsum(sizes, dtype=np.int64) // slice_bytes
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a slice, with null as the empty text."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """A list column whose rows take ``counts`` values each, in order."""
    offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose rows take the bytes of ``counts`` values each, in order."""
    offsets = np.concatenate(([0], np.cumsum(counts))) * values.itemsize
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
