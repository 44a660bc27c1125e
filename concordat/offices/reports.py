"""Metrics and samples for office validation results and failure causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    posexplode,
    when,
)

from concordat.functions.expressions import rank_in
from concordat.offices.resolution import DISPOSITIONS, resolved_offices
from concordat.operators.joins import join, union_by_name
from concordat.operators.ordering import sample_groups
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import rules

# The column identifying the missing entity, for each failure that a single fix can resolve.
_CAUSE_COLUMNS = {
    "missing_institution": "institution_id",
    "missing_diocese": "diocese",
    "missing_role": "role_name",
    "missing_person": "catalogue_id",
}


def office_funnel(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the offices that reach and stop at each validation stage, per chapter and in total."""
    resolved = resolved_offices(Snapshot.of(spark, inputs))
    counts = resolved.groupBy("chapter", "disposition").count()
    with_totals = counts.withColumn("is_total", explode(lit([False, True])))
    with_totals = with_totals.withColumn(
        "chapter", when(~col("is_total"), col("chapter"))
    )
    empty_total = spark.range(1, numPartitions=1).select(lit(True).alias("is_total"))

    stages = posexplode(lit(list(DISPOSITIONS))).alias("stage", "gate")
    exit_stage = rank_in("disposition", DISPOSITIONS)
    stage = col("stage")
    count = col("count")
    return (
        union_by_name(with_totals, empty_total)
        .select("*", stages)
        .groupBy("is_total", "chapter", (stage + 1).alias("stage_no"), "gate")
        .agg(
            F.sum(when(exit_stage == stage, count)).alias("offices"),
            F.sum(when(exit_stage >= stage, count)).alias("reached"),
        )
        .fillna(0, ["offices", "reached"])
        .withColumnRenamed("gate", "disposition")
    )


def role_group_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count distinct offices and holders per chapter and ranked role group, including zeros."""
    export = Snapshot.of(spark, inputs).office_export
    counts = (
        export.where(col("role_group_qid").isin(*rules().ranked_role_groups))
        .groupBy("chapter", "role_group_qid")
        .agg(
            count_distinct("office_id").alias("offices"),
            count_distinct("catalogue_id").alias("holders"),
        )
    )
    ranking = lit(list(rules().ranked_role_groups))
    groups = posexplode(ranking).alias("group_rank", "role_group_qid")
    all_combinations = export.select("chapter").distinct().select("chapter", groups)
    filled = join(
        all_combinations,
        counts,
        ["chapter", "role_group_qid"],
        "left",
        match_nulls=True,
    ).fillna(0)
    return filled.select(
        "chapter", "role_group_qid", "group_rank", "offices", "holders"
    )


def blocked_office_causes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank missing institutions, dioceses, roles and persons by the number of offices blocked."""
    resolved = resolved_offices(Snapshot.of(spark, inputs))
    disposition = col("disposition")
    cause = coalesce(
        *(
            when(disposition == check, col(column).cast("string"))
            for check, column in _CAUSE_COLUMNS.items()
        )
    )
    causes = (
        resolved.where(disposition.isin(*_CAUSE_COLUMNS))
        .groupBy("disposition", cause.alias("cause"))
        .agg(
            F.count("*").alias("offices"),
            count_distinct("catalogue_id").alias("holders"),
        )
    )
    causes = materialize(causes, "causes")

    # Rank distinct office counts to keep window partitions small: n offices yield at most sqrt(2n).
    histogram = causes.groupBy("disposition", "offices").agg(
        F.count("*").alias("causes")
    )
    window = Window.partitionBy("disposition")
    num_larger_causes = F.sum("causes").over(window.orderBy(desc("offices"))) - col(
        "causes"
    )
    total_blocked = F.sum(col("offices") * col("causes")).over(window)
    ranks = histogram.select(
        "disposition",
        "offices",
        (num_larger_causes + 1).alias("cause_rank"),
        (col("offices") / total_blocked).alias("office_share"),
    )
    return join(causes, ranks, ["disposition", "offices"])


def review_sample(
    spark: SparkSession, inputs: Inputs, seed: int = 0, size: int = 3
) -> DataFrame:
    """Sample offices deterministically for spot checks, stratified by chapter and disposition."""
    group_columns = ["chapter", "disposition"]
    resolved = resolved_offices(Snapshot.of(spark, inputs))
    offices = materialize(resolved.select(*group_columns, "office_id"), "dispositions")
    sampled = sample_groups(offices, group_columns, ["office_id"], size, seed)
    return sampled.select(*group_columns, "sample_no", "group_size", "office_id")
