"""Jobs that learn message labels from reviewed mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import labels
from ..sources import sinks
from ..sources.tables import Tables


def predict_annotations(spark: SparkSession, base: str) -> DataFrame:
    """Theme, tone and flow type of every reviewed message, predicted from other messages' labels."""
    return labels.predict_annotations(Tables(spark, base).reviewed_emails).select("review_id", *labels.LABELS.values())


def annotation_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """How often each label is predicted correctly for mail the model didn't learn from."""
    return labels.label_accuracy(labels.predict_annotations(Tables(spark, base).reviewed_emails))


def train_annotations(spark: SparkSession, base: str, target: str) -> None:
    """Fit the models on all reviewed mail and keep them at ``target/<label>``, with their accuracy at ``target/accuracy``.

    ``target`` must be a new folder: models are never written over.    ``pyspark.ml.PipelineModel.load`` reads them back; they take ``subject`` and ``text_content``.
    """
    for label, model in labels.fit_labels(Tables(spark, base).reviewed_emails).items():
        model.save(f"{target}/{label}")
    sinks.write_snapshot(annotation_accuracy(spark, base), f"{target}/accuracy")
