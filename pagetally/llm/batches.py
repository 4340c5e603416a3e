"""Run a per-text function inside Spark tasks, over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def add_columns(
    df: DataFrame,
    text_col: str,
    added: T.StructType,
    start: Callable[[], Callable[[list], Sequence]],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns ``added``, computed from ``text_col`` batch by batch.

    ``start`` runs once in each task and returns the function that turns a
    list of values (NULLs are None) into one list or Arrow array per added
    column. Input columns named in ``drop`` or in ``added`` don't come back.
    """
    gone = {*drop, *added.fieldNames()}
    kept = [c for c in df.columns if c not in gone]
    source = df.select(*kept, df[text_col].alias("_text"))
    schema = T.StructType([source.schema[c] for c in kept] + list(added.fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            columns = compute(batch.column(len(kept)).to_pylist())
            arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *arrays], [*kept, *added.fieldNames()]
            )

    return source.mapInArrow(run, schema)


def list_array(parts: Sequence[np.ndarray], kind: pa.DataType) -> pa.Array:
    """One Arrow list per numpy array."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, kind))


def int_lists(rows: Iterator[Iterator[int]]) -> pa.Array:
    """One Arrow list of 32-bit integers for each iterable of Python integers."""
    return list_array([np.fromiter(row, np.int32) for row in rows], pa.int32())


def flat_map(table: dict, keys: list) -> Iterator[int]:
    """The items of ``table[key]`` for all keys, one after another."""
    return chain.from_iterable(map(table.__getitem__, keys))


def portions(texts: list, size: int = 4_000_000) -> Iterator[list]:
    """Consecutive texts of about ``size`` characters or bytes together, one at least."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield texts[start : i + 1]
            start, total = i + 1, 0
    if start < len(texts):
        yield texts[start:]
