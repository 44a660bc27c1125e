"""Train a role group classifier on labelled offices and predict groups for unlabelled ones."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lit,
    lower,
    split,
    transform,
)

from concordat.learning.evaluation import data_split, compute_holdout_score
from concordat.offices.export import deduplicate_offices
from concordat.operators.joins import join
from concordat.operators.trigrams import trigrams
from concordat.sinks.delivery import Delivery
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize

_FEATURE_COLUMNS = ["role", "institution", "diocese"]


def _build_examples(export: DataFrame) -> DataFrame:
    """Return one row per office with its feature columns, data split and role group."""
    derived_cols = {
        "role": concat_ws("", lit("^^"), lower("role_name"), lit("$$")),
        "institution": coalesce(lower("institution"), lit("")),
        "diocese": coalesce(lower("diocese"), lit("")),
        "data_split": data_split(isnotnull("role_group"), col("office_id") % 5 == 0),
    }
    return deduplicate_offices(
        export.withColumns(derived_cols), *derived_cols, "role_group"
    )


def _with_terms(examples: DataFrame) -> DataFrame:
    """Add `terms`: the role name, its trigrams (for misspelt or unseen names) and place tokens.

    Institution tokens are also crossed with the role, since its group may depend on them.
    """

    def prefixed_tokens(column: str, prefix: Column) -> Column:
        return transform(split(column, r"\s+"), lambda token: concat(prefix, token))

    terms = concat(
        array("role"),
        trigrams("role"),
        prefixed_tokens("institution", col("role")),
        prefixed_tokens("institution", lit("institution:")),
        prefixed_tokens("diocese", lit("diocese:")),
    )
    return examples.withColumn("terms", terms)


def _train(examples: DataFrame) -> PipelineModel:
    """Fit naive Bayes on count-weighted examples. It only sums counts, so it is deterministic."""
    stages = [
        StringIndexer(
            inputCol="role_group", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 16),
        NaiveBayes(weightCol="count", smoothing=0.001),
    ]
    return Pipeline(stages=stages).fit(_with_terms(examples))


def _predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add `predicted_group` and its `confidence`."""
    indexer, *classifier_stages = model.stages
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_group",
        labels=list(indexer.labelsArray[0]),
    )
    predictions = PipelineModel([*classifier_stages, label_decoder]).transform(
        _with_terms(examples)
    )
    confidence = array_max(vector_to_array(col("probability"))).alias("confidence")
    return predictions.select(*examples.columns, "predicted_group", confidence)


def learn_role_groups(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict a role group for every office from its role name, institution and diocese.

    The output includes the `model` and its accuracy on a 20% holdout of the offices. Pass a saved
    model as `model_dir` to predict without training.
    """
    offices = _build_examples(Snapshot.of(spark, inputs).office_export)
    # Many offices share the same features, so train and predict on deduplicated examples.
    examples = materialize(
        offices.groupBy(*_FEATURE_COLUMNS, "data_split", "role_group").count(), "cases"
    )
    training = examples.where("data_split = 'train'")
    distinct_features = examples.select(*_FEATURE_COLUMNS).distinct()
    with Delivery(spark, "learn_role_groups", output_dir, run_date) as out:
        if model_dir or not training.isEmpty():
            model = PipelineModel.load(model_dir) if model_dir else _train(training)
            out.meanwhile(lambda: model.save(out.staging_path("model")))
            predictions = _predict(model, distinct_features)
        else:
            predictions = distinct_features.selectExpr(
                "*", "string(NULL) AS predicted_group", "double(NULL) AS confidence"
            )
        predictions = materialize(predictions, "answers")
        office_predictions = join(offices, predictions, _FEATURE_COLUMNS)
        out.result(
            office_predictions.select(
                "office_id", "data_split", "predicted_group", "confidence"
            )
        )
        is_correct = expr("predicted_group <=> role_group")
        out.report(
            **compute_holdout_score(
                join(examples, predictions, _FEATURE_COLUMNS),
                is_correct,
                weight="count",
            )
        )
    return out.rows
