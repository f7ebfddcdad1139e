"""Read and write one CSV file per key on a mounted file system, directly from Spark tasks.

Spark's file sources commit and list partition directories sequentially in a single process.
Without its native library, Hadoop also spawns a process for each local file and directory it
creates. With one directory per delivery, both take far longer than processing the records.
"""

import os
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FILE_NAME = "part-00000.csv"
_BATCH_BYTES = 4 << 20
_UNSAFE_PATH_CHARS = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def write_lines(lines_df: DataFrame, key_column: str, root: str) -> DataFrame:
    """Return a DataFrame that writes one file per key when evaluated.

    ``lines_df`` must have a string key and a binary line, with each key's rows contiguous. Files
    are written atomically under a fixed name, so task retries and reruns are idempotent. Partitions
    containing other files are skipped and reported with their key and ``other_files`` count.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )
        )
        for value, group in groupby(rows, itemgetter(0)):
            folder = _partition_path(root, key_column, value)
            if other_files := set(_create_or_list_folder(folder)) - {_FILE_NAME}:
                key_array = pa.array([value], pa.string())
                yield pa.record_batch(
                    {key_column: key_array, "other_files": [len(other_files)]}
                )
            else:
                _write_atomically(folder, map(itemgetter(1), group))

    return lines_df.mapInArrow(
        write_partition,
        StructType().add(key_column, "string").add("other_files", "long"),
    )


def read_files(entries_df: DataFrame, key_column: str, root: str) -> DataFrame:
    """Return one row per file in each entry's partition, adding ``file_path`` and ``content``."""

    def add_file_columns(
        batch: pa.RecordBatch, files: list[tuple[int, str, bytes]]
    ) -> pa.RecordBatch:
        indices, paths, contents = map(pa.array, zip(*files))
        return (
            batch.take(indices)
            .append_column("file_path", paths)
            .append_column("content", contents)
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, buffered_bytes = [], 0
            for row_index, value in enumerate(
                batch[key_column].cast(pa.string()).to_pylist()
            ):
                folder = _partition_path(root, key_column, value)
                for name in _list_data_files(folder):
                    with open(f"{folder}/{name}", "rb") as file:
                        files.append((row_index, file.name, file.read()))
                        buffered_bytes += file.tell()
                if buffered_bytes >= _BATCH_BYTES:
                    yield add_file_columns(batch, files)
                    files, buffered_bytes = [], 0
            if files:
                yield add_file_columns(batch, files)

    schema = (
        StructType(list(entries_df.schema))
        .add("file_path", "string")
        .add("content", "binary")
    )
    return entries_df.mapInArrow(read_partition, schema)


def _partition_path(root: str, key_column: str, value: str | None) -> str:
    """Return the Hive-style partition path that Spark would use for ``value``."""
    escaped = _UNSAFE_PATH_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", value or "")
    return f"{root}/{key_column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"


def _list_data_files(folder: str) -> list[str]:
    try:
        return [name for name in os.listdir(folder) if not name.startswith((".", "_"))]
    except FileNotFoundError:
        return []


def _create_or_list_folder(folder: str) -> list[str]:
    """Create the directory, or list its data files if it already exists.

    Checking for existence first would contend for the parent directory twice.
    """
    try:
        os.makedirs(folder)
    except FileExistsError:
        return _list_data_files(folder)
    return []


def _write_atomically(folder: str, lines: Iterable[bytes]) -> None:
    # Readers ignore hidden files, so a failed task never exposes partial output.
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with open(temp_path, "xb") as file:
        file.writelines(lines)
    os.replace(temp_path, f"{folder}/{_FILE_NAME}")
