"""Training example sampling and the holdout split used to evaluate classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import quoted_col

MAX_EXAMPLES = 30_000


def is_held_out(key: str = "doc_id") -> Column:
    """Flag the 20% holdout: ids whose string form has a CRC-32 divisible by 5. False for null."""
    return F.coalesce(F.crc32(quoted_col(key).cast("string")) % 5 == 0, F.lit(False))


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` non-holdout rows of ``doc_id``, ``text`` and ``label``.

    Sampling is deterministic, based on a hash of the id. Labels other than 0 and 1 are ignored.
    Rows are deduplicated by id, keeping the maximum label and the minimum text.
    """
    sampled_labels = (
        labels.select("doc_id", quoted_col(label_col).alias("label"))
        .filter(F.col("label").isin(0, 1) & ~is_held_out())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return (
        labelled.filter(F.col("text") != "")
        .groupBy("doc_id", "label")
        .agg(F.make_valid_utf8(F.min("text")).alias("text"))
    )
