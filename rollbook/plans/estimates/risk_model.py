"""Predict non-completion risk from the first half of the programme.

The model is a logistic regression on the early weeks a fellow responded in, their mean survey
score, and their enrolment attributes.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.weeks import has_week, collect_week_mask
from rollbook.operators.joins import with_activity_summary
from rollbook.operators.records import deduplicate_roster
from rollbook.programme import COMPLETE, FIRST_WEEK, INCOMPLETE
from rollbook.schemas import ROSTER, SURVEY
from rollbook.sources.tables import read_tables
from rollbook.workspace import stage

EARLY_WEEKS = 6
SCORE_RANGE = (1, 10)

# Fellows whose id ends in one of these form the holdout set: scored, but excluded from training.
HOLDOUT_ID_SUFFIXES = ("8", "9")

_CATEGORICAL_COLUMNS = ["cohort_number", "track"]


def build_labelled_dataset(
    fellows: DataFrame, survey: DataFrame, cutoff_week: int = EARLY_WEEKS
) -> DataFrame:
    """Return each fellow's ``label``, ``held_out`` flag and activity through ``cutoff_week``."""
    score = F.col("survey_score")
    status = F.col("completion_status")
    return with_activity_summary(
        fellows.select(
            "fellow_id",
            F.when(status == INCOMPLETE, 1).when(status == COMPLETE, 0).alias("label"),
            F.substring("fellow_id", -1, 1)
            .isin(*HOLDOUT_ID_SUFFIXES)
            .alias("held_out"),
            *_CATEGORICAL_COLUMNS,
        ),
        survey.filter(F.col("week").between(FIRST_WEEK, cutoff_week)),
        "fellow_id",
        collect_week_mask("week").alias("weeks"),
        F.avg(F.when(score.between(*SCORE_RANGE), score)).alias("mean_score"),
    ).fillna({"weeks": 0})


def _with_features(dataset: DataFrame, cutoff_week: int) -> DataFrame:
    features = {
        f"week_{week}": has_week("weeks", week)
        for week in range(FIRST_WEEK, cutoff_week + 1)
    }
    features["unscored"] = F.isnull("mean_score")
    features["mood"] = F.coalesce(
        F.col("mean_score") - sum(SCORE_RANGE) / 2, F.lit(0.0)
    )
    hasher = FeatureHasher(
        numFeatures=128,
        inputCols=_CATEGORICAL_COLUMNS,
        categoricalCols=_CATEGORICAL_COLUMNS,
        outputCol="categories",
    )
    assembler = VectorAssembler(
        inputCols=[*features, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(dataset.withColumns(features)))


def predict_non_completion(
    fellows: DataFrame, survey: DataFrame, cutoff_week: int = EARLY_WEEKS
) -> DataFrame:
    """Predict every fellow's non-completion ``risk``, excluding the holdout set from training."""
    dataset = _with_features(
        stage(build_labelled_dataset(fellows, survey, cutoff_week), "examples"),
        cutoff_week,
    )
    training_set = dataset.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    num_rows, num_incomplete = training_set.select(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_incomplete < num_rows:
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(
            training_set
        )
        predictions = model.transform(dataset).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
        predictions = dataset.withColumn(
            "risk", F.lit((num_incomplete + 1) / (num_rows + 2))
        )
    return predictions.select("fellow_id", "label", "held_out", "risk")


def non_completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fellow's non-completion risk from the features available after week six."""
    roster, survey = read_tables(spark, data_dir, ROSTER, SURVEY)
    fellows = deduplicate_roster(roster, [*_CATEGORICAL_COLUMNS, "completion_status"])
    return predict_non_completion(fellows, survey)
