"""Label predictions: better than guessing, and independent of a row's own labels."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from mailfold.operators import labels
from mailfold.plans import labels as jobs
from mailfold.sources.tables import Tables

SCHEMA = ("review_id long, subject string, text_content string, campaign_theme string, emotional_tone string, flow_type string")


def test_predictions_beat_the_most_frequent_value(spark, data_root):
    for row in jobs.annotation_accuracy(spark, os.path.join(data_root, "sf0.1")).collect():
        assert row.labelled > 2000 and row.correct > row.most_frequent + 0.2, row


def test_own_labels_and_those_of_copies_change_nothing(spark, sf001):
    mail = Tables(spark, sf001).reviewed_emails.select(*[c.split()[0] for c in SCHEMA.split(", ")])
    chosen = mail.filter("campaign_theme is not null").orderBy("review_id").first()
    mail = mail.unionByName(mail.filter(F.col("review_id") == chosen.review_id).withColumn("review_id", F.lit(-1).cast("long")))
    own = F.col("review_id").isin(chosen.review_id, -1)
    changed = mail.withColumn("campaign_theme", F.when(own, "never seen").otherwise(F.col("campaign_theme")))
    first, second = ({r.review_id: r.predicted_theme for r in labels.predict_annotations(m).collect()} for m in (mail, changed))
    assert first[chosen.review_id] == second[chosen.review_id] == first[-1] == second[-1]
    assert len(first) == mail.count() and None not in first.values()


def test_few_labels_are_still_used_for_other_rows(spark):
    rows = [(1, "a", None, "sale", None, "none"), (2, "a", "", "sale", None, None), (3, None, "b", None, None, None)]
    found = {r.review_id: (r.predicted_theme, r.predicted_tone, r.predicted_flow_type)
             for r in labels.predict_annotations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (None, None, None), 2: (None, None, None), 3: ("sale", None, "none")}
    assert labels.predict_annotations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_kept_models_label_new_mail(spark, sf001, tmp_path):
    jobs.train_annotations(spark, sf001, str(tmp_path))
    mail = Tables(spark, sf001).reviewed_emails
    model = PipelineModel.load(str(tmp_path / "campaign_theme"))
    hits = model.transform(mail.filter("campaign_theme is not null")).agg(F.avg((F.col("_value") == F.col("campaign_theme")).cast("int"))).first()[0]
    assert hits > 0.7
