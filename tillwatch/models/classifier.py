"""A supervised classifier that predicts the anomaly probability of individual payments."""

import uuid
import warnings
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import WEEK, to_micros
from tillwatch.operators.running import with_running_aggregates, sum_before
from tillwatch.operators.skew import materialize_if_needed
from tillwatch.sources import files
from tillwatch.sources.literals import create_single_column_df
from tillwatch.sources.scratch import materialize, release

LABEL = "isInjectedAnomaly"
INPUTS = ("amount", "country", "channel")

# Categorical features of a payment. Risk is high for both tiny and large amounts, so the amount
# is bucketed on a log scale. The expressions are SQL so that they can be saved with the model.
_FEATURE_EXPRESSIONS = {
    "band": "floor(2 * ln(amount))",
    "scale": "floor(log10(amount / 5))",
    "place": "coalesce(upper(trim(country)), '')",
    "route": "coalesce(lower(trim(channel)), '')",
}
_FEATURE_CROSSES = (
    ["band"],
    ["scale"],
    ["place"],
    ["route"],
    ["scale", "place"],
    ["scale", "route"],
)

# Enough buckets to make hash collisions between features rare.
_HASH_BUCKETS_PER_FEATURE = 128
_REG_PARAM = 1e-3
_TOLERANCE = 1e-4


def split_by_time(
    silver: DataFrame, test_period: timedelta = WEEK
) -> tuple[DataFrame, DataFrame]:
    """Split payments into training and test sets, holding out the most recent `test_period`."""
    event_micros = F.unix_micros("eventTime")
    latest_micros = silver.agg(F.max(event_micros)).first()[0] or 0
    is_test = F.col("eventTime") > F.timestamp_micros(
        F.lit(latest_micros - to_micros(test_period))
    )
    return silver.filter(~is_test), silver.filter(is_test)


def train_classifier(
    payments: DataFrame, max_features: int = 2**20, max_iterations: int = 200
) -> PipelineModel:
    """Fit a logistic regression on the labelled payments and return it with its feature pipeline.

    Payments with identical features are pre-aggregated into one weighted row. This gives the same
    model as fitting individual rows, but scans the payments once instead of once per iteration.
    Every feature, however rare, is hashed into one of at most `max_features` buckets. Warns
    if training reaches `max_iterations` without converging.
    """
    feature_transformer = _build_feature_transformer()
    weighted_payments = (
        payments.filter(F.col(LABEL).isNotNull())
        .groupBy(
            F.expr(_FEATURE_EXPRESSIONS["band"]),
            F.expr(_FEATURE_EXPRESSIONS["scale"]),
            "country",
            "channel",
            LABEL,
        )
        .agg(F.min("amount").alias("amount"), F.count("*").alias("weight"))
    )
    # A pseudocount of 0.5 per class keeps the fit defined when one or both classes are absent.
    prior = create_single_column_df(
        payments.sparkSession, LABEL, [False, True]
    ).withColumn("weight", F.lit(0.5))
    features = feature_transformer.transform(
        weighted_payments.unionByName(prior, allowMissingColumns=True)
    )
    training_data = materialize(
        features.select("traits", F.col(LABEL).cast("double").alias("label"), "weight")
    )

    num_features = training_data.select(F.explode("traits")).distinct().count()
    num_buckets = min(_HASH_BUCKETS_PER_FEATURE * num_features, max_features)
    hashing_tf = HashingTF(
        numFeatures=num_buckets, inputCol="traits", outputCol="features"
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=_REG_PARAM, maxIter=max_iterations, tol=_TOLERANCE
    )
    model = regression.fit(hashing_tf.transform(training_data))
    release(training_data)
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"the classifier had not converged after {max_iterations} iterations",
            stacklevel=2,
        )
    return PipelineModel([feature_transformer, hashing_tf, model])


def save_classifier(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save the model and its feature pipeline as the next version in `folder`, keeping earlier versions."""
    staging_path = f"{folder}/_staged/{uuid.uuid4().hex}"
    model.save(staging_path)
    files.publish_folder(
        spark, staging_path, f"{folder}/{_latest_version(spark, folder) + 1}"
    )


def load_classifier(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model version that `save_classifier` wrote to `folder`."""
    return PipelineModel.load(f"{folder}/{_latest_version(spark, folder)}")


def score_payments(payments: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `score`, the anomaly probability, to a batch or streaming DataFrame. Handles nulls and unseen values."""
    scored = model.transform(payments)
    return scored.select(
        *payments.columns, vector_to_array("probability")[1].alias("score")
    )


def compute_roc_auc(
    scored: DataFrame, score_columns: tuple[str, ...] = ("score", "amount")
) -> DataFrame:
    """Compute the exact ROC AUC of each of `score_columns` on the labelled rows. Tied pairs count as 0.5."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    label_counts = (
        scored.filter(F.col(LABEL).isNotNull())
        .unpivot(LABEL, list(score_columns), "measure", "value")
        .groupBy("measure", "value")
        .agg(
            F.count_if(LABEL).alias("positives"),
            F.count_if(~F.col(LABEL)).alias("negatives"),
        )
    )
    u_statistic = F.sum(positives * (F.col("negativesBelow") + negatives / 2))
    return (
        with_running_aggregates(
            materialize_if_needed(label_counts),
            ["measure"],
            ["value"],
            negativesBelow=sum_before(negatives),
        )
        .groupBy("measure")
        .agg(
            F.sum(positives).alias("positiveCount"),
            F.sum(negatives).alias("negativeCount"),
            F.try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("areaUnderRoc"),
        )
    )


def _build_feature_transformer() -> SQLTransformer:
    features_sql = ", ".join(
        f"{sql} AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items()
    )
    crosses_sql = ", ".join(
        f"concat_ws(':', '{'+'.join(names)}', {', '.join(names)})"
        for names in _FEATURE_CROSSES
    )
    return SQLTransformer(
        statement=f"SELECT *, array({crosses_sql}) AS traits FROM (SELECT *, {features_sql} FROM __THIS__)"
    )


def _latest_version(spark: SparkSession, folder: str) -> int:
    return max(
        (int(name) for name in files.list_directory(spark, folder) if name.isdigit()),
        default=0,
    )
