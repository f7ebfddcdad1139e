"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory that
contains the labels table. Every stage except the last preserves its input columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import quality, toxicity
from rollbook.llm.jaccard import JaccardJoin
from rollbook.llm.lines import remove_boilerplate
from rollbook.llm.queries import packing_plan, read
from rollbook.workspace import StagingArea, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold. Null and empty texts are kept."""
    scorer = toxicity.ToxicityScorer.fit(docs, read(spark, sf_dir, "labels"))
    return _filter_by_score(docs, scorer.score, F.col("score") < toxicity.MIN_SCORE)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold. Null and blank texts are dropped."""
    classifier = quality.QualityClassifier.fit(docs, read(spark, sf_dir, "labels"))
    return _filter_by_score(docs, classifier.score, F.col("score") >= quality.MIN_SCORE)


def _filter_by_score(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    # Nest the input columns in a struct so the scorer's output columns cannot overwrite them.
    return (
        score_fn(docs.select("text", F.struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sites, and drop documents that are left blank as a result.

    Each shared line is kept in the first document that contains it, so a widely copied article is
    not lost entirely. ``n_chars`` is recomputed for modified texts. Null and empty texts pass
    through unchanged.
    """
    nested_df = docs.select(
        "doc_id", "text", "source", F.struct("*").dropFields("text").alias("row")
    )
    is_modified = F.col("removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    return (
        remove_boilerplate(nested_df, keep_first=True)
        .filter(~is_modified | F.col("text").rlike(r"\S"))
        .select(
            [
                updated_cols.get(name, F.col("row")[name]).alias(name)
                for name in docs.columns
            ]
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact duplicates, repeated rows and near-duplicates."""
    return JaccardJoin().representatives(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. Null texts are treated as empty."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result.

    Each stage's output is written to the shared staging directory and deleted once the next
    stage's output has been written.
    """
    docs = read(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage_fn) = STAGES
    with StagingArea() as staging:
        for name, stage_fn in filter_stages:
            docs = staging.replace(docs, stage_fn(spark, docs, sf_dir), name)
        return stage(final_stage_fn(spark, docs, sf_dir), final_name)
