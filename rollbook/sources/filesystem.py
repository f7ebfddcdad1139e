"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def remove_nested_paths(paths: Iterable[str]) -> list[str]:
    """Deduplicate fully qualified paths and drop any that are nested under another."""
    roots = []
    for path in sorted(set(paths), key=lambda path: path.split("/")):
        if not roots or not path.startswith(f"{roots[-1]}/"):
            roots.append(path)
    return roots


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` equals or is under ``folder``, comparing fully qualified paths."""

    def qualify(raw_path: str) -> str:
        fs, hadoop_path = _resolve_hadoop_path(spark, raw_path)
        return f"{fs.makeQualified(hadoop_path).toString()}/"

    return qualify(path).startswith(qualify(folder))


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the storage is only accessible through Hadoop."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def is_single_split(spark: SparkSession, pattern: str) -> bool:
    """Return whether ``pattern`` matches a single file that fits in one input split."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        len(statuses) == 1
        and statuses[0].isFile()
        and statuses[0].getLen() <= max_split_bytes
    )


def input_paths(df: DataFrame) -> DataFrame:
    """List the ``path`` of each input file of ``df``, including empty files, within the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    urls = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    url_dataset = spark._jsparkSession.createDataset(
        urls, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # Match Hadoop's path format, which has no percent-encoding and omits an empty host.
    decoded = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(decoded, r"\A(\w+:)//(?=/)", "$1")
    return DataFrame(url_dataset.toDF(), spark).select(path.alias("path"))


def count_splits(df: DataFrame) -> int:
    """Return the number of partitions Spark would use to read ``df``."""
    return df._jdf.queryExecution().toRdd().getNumPartitions()


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching their paths from the JVM."""
    return len(df._jdf.inputFiles())


def unused_path(folder: str, label: str) -> str:
    """Generate a unique path under ``folder``."""
    return f"{folder}/rollbook/{label}-{uuid.uuid4().hex}"


def write_scratch_file(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> str:
    """Write bytes to a temporary file, deleted on application exit, and return its qualified path.

    The file name is ``name`` with a unique suffix inserted before the extension.
    """
    stem, _, extension = name.rpartition(".")
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{unused_path(folder, stem)}.{extension}"
    )
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


class ScratchTable:
    """A temporary Parquet table that creates its own directory and never deletes anything else."""

    def __init__(
        self, df: DataFrame, folder: str, label: str, partition_by: str | None = None
    ):
        path = unused_path(folder, label)
        df.write.parquet(path, mode="errorifexists", partitionBy=partition_by)
        self._storage, self._location = _resolve_hadoop_path(df.sparkSession, path)
        self._storage.deleteOnExit(self._location)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the table's directory now instead of on application exit."""
        self._storage.delete(self._location, True)
