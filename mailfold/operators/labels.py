"""Learn message labels from mail that people labelled, and fill them in for other mail.

A label (campaign theme, tone, flow type) is predicted by a multinomial logistic
regression over the words and word pairs of subject and text.  Predictions for the
labelled table itself are made by cross-fitting: messages are dealt into folds by
their wording, and each fold is predicted by a model that saw only the others.
Neither a row's own labels nor those of its copies take part.

The models live on Spark ML: the driver holds ``FEATURES`` weights for every value
of a label, whatever the number of messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS = {"campaign_theme": "predicted_theme", "emotional_tone": "predicted_tone", "flow_type": "predicted_flow_type"}
FOLDS = 3
FEATURES = 1 << 15  # hashed words and word pairs

_WORDS = r"filter(split(lower(coalesce({column}, '')), '[^\\p{{L}}\\p{{N}}%]+'), w -> w != '')"
_PAIRS = "transform(filter(sequence(1, greatest(size({words}) - 1, 1)), i -> i < size({words})), i -> concat(get({words}, i - 1), ' ', get({words}, i)))"
WORDING = ("SELECT *, array_distinct(concat(_text, {text_pairs}, transform(concat(_subject, {subject_pairs}), w -> concat('subject ', w)))) "
           "AS _terms FROM (SELECT *, {text} AS _text, {subject} AS _subject FROM __THIS__)").format(
    text=_WORDS.format(column="text_content"), subject=_WORDS.format(column="subject"),
    text_pairs=_PAIRS.format(words="_text"), subject_pairs=_PAIRS.format(words="_subject"))
PREPARED = ("_text", "_subject", "_terms", "_features")


def _prepare() -> list:
    return [SQLTransformer(statement=WORDING),
            HashingTF(inputCol="_terms", outputCol="_features", numFeatures=FEATURES, binary=True)]


def _with_features(mail: DataFrame) -> DataFrame:
    return PipelineModel(_prepare()).transform(mail).drop("_text", "_subject", "_terms")


def _fit(prepared: DataFrame, label: str) -> list:
    """Stages from features to the label's value; none if nothing is labelled."""
    learned = prepared.filter(F.col(label).isNotNull()).select("_features", label)
    values = [row[0] for row in learned.select(label).distinct().orderBy(label).collect()]
    if not values:
        return []
    index = F.array_position(F.array(*map(F.lit, values)), F.col(label)) - 1
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.02, maxIter=30, family="multinomial",
                               rawPredictionCol="_scores", probabilityCol="_shares", predictionCol="_prediction")
    return [model.fit(learned.withColumn("_label", index.cast("double"))),
            IndexToString(inputCol="_prediction", outputCol="_value", labels=values)]


def _apply(stages: list, prepared: DataFrame, name: str) -> DataFrame:
    if not stages:
        return prepared.withColumn(name, F.lit(None).cast("string"))
    return PipelineModel(stages).transform(prepared).withColumn(name, F.col("_value")).drop(
        "_scores", "_shares", "_prediction", "_value")


def fit_labels(labelled: DataFrame) -> dict[str, PipelineModel]:
    """A model for each label, from all labelled mail; they turn subject and text_content into ``_value``."""
    prepared = _with_features(labelled)
    fitted = {label: _fit(prepared, label) for label in LABELS}
    return {label: PipelineModel(_prepare() + stages) for label, stages in fitted.items() if stages}


def apply_labels(models: dict[str, PipelineModel], mail: DataFrame) -> DataFrame:
    """``mail`` with a column for each label, NULL where there is no model."""
    prepared = _with_features(mail)
    for label in LABELS:
        prepared = _apply(models[label].stages[2:] if label in models else [], prepared, label)
    return prepared.drop("_features")


def _most_frequent_elsewhere(labelled: DataFrame, label: str, wording: Column) -> DataFrame:
    """Each wording's most frequent value among all other wordings (ties: the smaller value)."""
    counts = labelled.withColumn("_wording", wording).groupBy("_wording", label).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.filter(F.col(label).isNotNull()).groupBy(label).agg(F.sum("n").alias("n")).collect()
    own = counts.groupBy("_wording").agg(F.map_from_entries(F.collect_list(
        F.when(F.col(label).isNotNull(), F.struct(label, "n")))).alias("_own"))
    left = [F.struct((F.coalesce(F.try_element_at("_own", F.lit(r[0])), F.lit(0)) - r.n).alias("n"), F.lit(r[0]).alias("v"))
            for r in totals]
    best = F.array_min(F.filter(F.array(*left), lambda s: s.n < 0)).v if left else F.lit(None).cast("string")
    return own.select("_wording", best.alias("_other"))


def predict_annotations(reviewed: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``reviewed`` with a predicted value of each label for every row, labelled or not.

    A prediction is NULL only when no row of other wording has the label.  NULL
    subjects and texts count as empty.
    """
    wording = F.sha2(F.to_json(F.struct(*(F.coalesce(c, F.lit("")).alias(c) for c in ("subject", "text_content")))), 256)
    prepared = _with_features(reviewed.withColumns({"_wording": wording, "_fold": F.pmod(F.xxhash64(wording), F.lit(folds))}))
    parts = []
    for fold in range(folds):
        rows, others = prepared.filter(F.col("_fold") == fold), prepared.filter(F.col("_fold") != fold)
        for label, name in LABELS.items():
            stages = _fit(others, label)
            if stages:
                rows = _apply(stages, rows, name)
            else:  # every labelled row is in this fold
                rest = _most_frequent_elsewhere(reviewed, label, wording)
                rows = rows.join(rest, "_wording", "left").withColumnRenamed("_other", name)
        parts.append(rows)
    return reduce(DataFrame.unionByName, parts).drop("_wording", "_fold", "_features")


def label_accuracy(predicted: DataFrame) -> DataFrame:
    """Per label: labelled rows, the share predicted correctly, and that of the most frequent value."""
    pairs = F.array(*(F.struct(F.lit(label).alias("label"), F.col(label).alias("value"), F.col(name).alias("guess"))
                      for label, name in LABELS.items()))
    counts = (predicted.select(F.inline(pairs)).filter("value is not null").groupBy("label", "value")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value") == F.col("guess")).alias("hits")))
    return counts.groupBy("label").agg(F.sum("n").alias("labelled"), (F.sum("hits") / F.sum("n")).alias("correct"),
                                       (F.max("n") / F.sum("n")).alias("most_frequent"))
