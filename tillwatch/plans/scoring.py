"""Train the anomaly classifier on historical payments and use it to score incoming ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.models import classifier
from tillwatch.operators.clean import parse_valid_messages
from tillwatch.settings import DEFAULT_VALIDATION, Validation
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Table, overwrite_table, store


@dataclass(frozen=True)
class ModelScorer:
    """Scores each payment with an anomaly probability from a saved model."""

    lake: Lake
    validation: Validation = DEFAULT_VALIDATION

    @property
    def model_path(self) -> str:
        """The directory containing the saved model versions."""
        return self.lake.table("models", "anomaly_classifier").path

    @property
    def quality(self) -> Table:
        """The table holding the last backtest's ROC AUC for the model and an amount-only baseline."""
        return self.lake.table("models", "anomaly_classifier_quality")

    def learn(self, silver: DataFrame) -> None:
        """Train on all labelled payments, and save the result as the current model."""
        classifier.save_classifier(
            silver.sparkSession, classifier.train_classifier(silver), self.model_path
        )

    def backtest(self, silver: DataFrame) -> DataFrame:
        """Train and save a model with the most recent week held out, and return the holdout scores."""
        train_df, test_df = classifier.split_by_time(silver)
        model = classifier.train_classifier(train_df)
        classifier.save_classifier(silver.sparkSession, model, self.model_path)
        scores = classifier.score_payments(test_df, model).select(
            "transactionId",
            "amount",
            "isInjectedAnomaly",
            "score",
            (F.col("score") >= 0.5).alias("predicted"),
        )
        stored_scores = store(
            scores, self.lake.table("models", "anomaly_classifier_test_scores")
        )
        overwrite_table(classifier.compute_roc_auc(stored_scores), self.quality)
        return stored_scores

    def score(self, messages: DataFrame) -> DataFrame:
        """Score every valid batch or streaming message with the saved model, including duplicates."""
        offset_columns = ["partitionId", "sequenceNumber"]
        payments = parse_valid_messages(
            messages, offset_columns, classifier.INPUTS, self.validation
        )
        model = classifier.load_classifier(messages.sparkSession, self.model_path)
        return classifier.score_payments(payments, model).select(
            *offset_columns, "transactionId", "amount", "score"
        )
