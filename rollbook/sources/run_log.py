"""Run logs: one JSON record per run or per processed file, appended to ``<output>/run_logs``."""

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
ERROR = "ERROR"
STATUS_SKIPPED = "skipped_duplicate"


def log_folder(output_dir: str) -> str:
    """Return the run log directory for jobs that write to ``output_dir``."""
    return f"{output_dir}/run_logs"


def summarise_error(error: Exception) -> str:
    """Return a one-line error summary, omitting the stack trace that Spark appends."""
    return str(error).strip().partition("\n")[0] or type(error).__name__


class Run:
    """A single job run. Every log record includes the run ID, start time and elapsed time."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str):
        self.spark = spark
        self.folder = log_folder(output_dir)
        self._clock = time.perf_counter()
        self._identity = {
            "job": job,
            "run_id": uuid.uuid4().hex,
            "run_timestamp_utc": datetime.now(timezone.utc).isoformat(),
        }

    def _stamp(self) -> dict:
        elapsed_seconds = round(time.perf_counter() - self._clock, 4)
        return {**self._identity, "processing_time_seconds": elapsed_seconds}

    def log(self, details: dict) -> dict:
        """Append one log record and return it."""
        record = {**self._stamp(), **details}
        record_json = F.lit(json.dumps([record]))
        fields = F.inline(F.from_json(record_json, F.schema_of_json(record_json)))
        self.spark.range(1, numPartitions=1).select(fields).write.mode("append").json(
            self.folder
        )
        return record

    def log_each(self, details_df: DataFrame) -> None:
        """Append one log record per row of ``details_df``."""
        metadata_columns = [
            F.lit(value).alias(name) for name, value in self._stamp().items()
        ]
        details_df.select(*metadata_columns, "*").write.mode("append").json(self.folder)


@contextmanager
def logged_run(
    spark: SparkSession, job: str, input_path: str, output_dir: str
) -> Iterator[dict]:
    """Yield a record for the caller to populate, and log it on success or failure."""
    run = Run(spark, job, output_dir)
    record = {"input_path": input_path, "output_path": output_dir, "issues_found": []}
    try:
        yield record
    except Exception as error:
        run.log({**record, "status": ERROR, "error": summarise_error(error)})
        raise
    record.update(run.log({"status": SUCCESS, **record}))


def read_run_logs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the run logs in ``output_dir`` as ``log_id`` and ``log_json`` for the audit jobs."""
    lines_df = spark.read.text(log_folder(output_dir))
    return lines_df.select(
        F.xxhash64("value").alias("log_id"), F.col("value").alias("log_json")
    )
