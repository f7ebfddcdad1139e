"""Helpers for running NumPy code inside Spark tasks on size-bounded batches of text."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import rollbook
from rollbook.llm.arrays import binary_array_to_numpy
from rollbook.llm.columns import sanitise_text, with_struct_fields
from rollbook.sources.filesystem import write_scratch_file
from rollbook.workspace import get_shared_dir

# Intermediate arrays use tens of bytes per byte of text, so this bounds per-task memory.
SLICE_BYTES = 2 << 20

TextBatchFn = Callable[[pa.Array], dict[str, pa.Array | np.ndarray]]

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those that start later."""
    sc = spark.sparkContext
    package_dir = Path(rollbook.__file__).parent
    # If the package is not a directory, it was imported from an archive already submitted to Spark.
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    shared_dir = get_shared_dir(spark)
    sc.addPyFile(
        write_scratch_file(spark, shared_dir, "library.zip", buffer.getvalue())
    )
    _shipped_app_ids.add(sc.applicationId)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``slice_bytes`` bytes plus one text. Texts are never split."""
    byte_offsets = binary_array_to_numpy(texts)[1][:-1]
    start_rows = np.unique(byte_offsets // slice_bytes, return_index=True)[1].tolist()
    return (slice(start, end) for start, end in pairwise([*start_rows, len(texts)]))


def groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[list, pa.Table]]:
    """Yield ``(key, rows)`` per group. Batches must be sorted by the numeric ``keys`` columns."""

    def iter_key_runs() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield key_values[start].tolist(), batch[start:end]

    for key, runs in groupby(iter_key_runs(), itemgetter(0)):
        yield key, pa.Table.from_batches(rows for _, rows in runs)


def map_text_batches(
    docs: DataFrame,
    text_col: str,
    make_batch_fn: Callable[[], TextBatchFn],
    schema: str,
) -> DataFrame:
    """Add the columns in the DDL ``schema``, computed from each row's text without a shuffle.

    Each task calls ``make_batch_fn`` once and applies the returned function to each batch of texts,
    with nulls replaced by empty texts. Only the text column is sent to Python. Existing columns
    with the same names are replaced.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            docs.sparkSession, sanitise_text(text_col), make_batch_fn, schema
        ),
    )


def apply_text_udf(
    spark: SparkSession,
    text_col: Column,
    make_batch_fn: Callable[[], TextBatchFn],
    schema: str,
) -> Column:
    """Return the columns computed by :func:`map_text_batches` as a single struct column."""
    ship_library(spark)

    @F.arrow_udf(schema)
    def process_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield pa.record_batch(batch_fn(texts[row_slice])).to_struct_array()

    # Mark the UDF as nondeterministic so that filtering on its output does not evaluate it twice.
    return process_text_batches.asNondeterministic()(text_col)
