"""Working storage for jobs: the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as tables, so losing an executor loses none of them.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rollbook.session import is_local
from rollbook.sources.filesystem import ScratchTable, unused_path

T = TypeVar("T")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions have a temp fallback."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return _get_local_temp_dir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="rollbook-")


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the shared directory."""
    return unused_path(get_shared_dir(spark), label)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a new table in the shared directory and return that table.

    Use it to avoid recomputing a reused result, or to truncate lineage in a loop. The table
    is kept until the application exits.
    """
    return ScratchTable(df, get_shared_dir(df.sparkSession), label).rows


class StagingArea(AbstractContextManager):
    """Context manager that deletes its staged tables on exit. Do not read them afterwards."""

    def __init__(self) -> None:
        self._tables: dict[int, ScratchTable] = {}

    def stage(
        self, df: DataFrame, label: str, partition_by: str | None = None
    ) -> DataFrame:
        """Materialize ``df`` like :func:`stage`, keeping the table until the context exits."""
        table = ScratchTable(df, get_shared_dir(df.sparkSession), label, partition_by)
        self._tables[id(table.rows)] = table
        return table.rows

    def free(self, *dfs: DataFrame) -> None:
        """Delete staged tables early. DataFrames not staged by this context are ignored."""
        for df in dfs:
            if table := self._tables.pop(id(df), None):
                table.remove()

    def replace(self, old_df: DataFrame, new_df: DataFrame, label: str) -> DataFrame:
        """Stage ``new_df``, then free ``old_df``, typically once per loop iteration."""
        staged_df = self.stage(new_df, label)
        self.free(old_df)
        return staged_df

    def __exit__(self, *exc_info) -> None:
        self.free(*[table.rows for table in self._tables.values()])


@contextmanager
def staged(
    df: DataFrame, label: str, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Materialize ``df`` like :func:`stage`, deleting the table when the context exits."""
    with StagingArea() as staging_area:
        yield staging_area.stage(df, label, partition_by)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
