"""Approximate statistics using mergeable sketches, which avoid shuffling raw values."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    left,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    split,
    struct,
    substr,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from concordat.extracts.catalogue import filter_links_by_authority
from concordat.extracts.graph import has_predicate
from concordat.extracts.register import get_active_numbers
from concordat.functions.text import empty_to_null
from concordat.offices.export import deduplicate_offices
from concordat.offices.periods import parse_periods
from concordat.operators.joins import semi_join, union_with_label
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.vocabulary import Authority, Prop

# Distinct counts use 2^14 buckets, for a standard error below 1%.
SKETCH_BITS = 14

# Task sketches are first merged in this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("merge_group")


def approx_graph_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count rows and estimate distinct subjects, objects and statements for each predicate."""
    metric_columns = {
        "subjects": ["subj"],
        "objects": ["obj"],
        "statements": ["subj", "obj", "lang"],
    }
    sketches = [
        hll_sketch_agg(xxhash64(*columns), SKETCH_BITS).alias(name)
        for name, columns in metric_columns.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metric_columns
    ]
    return (
        Snapshot.of(spark, inputs)
        .graph_triples.select("*", _merge_group())
        .groupBy("pred", "merge_group")
        .agg(count("*").alias("rows"), *sketches)
        .groupBy("pred")
        .agg(F.sum("rows").alias("triple_rows"), *estimates)
    )


def approx_frequent_targets(
    spark: SparkSession, inputs: Inputs, share: float = 0.005
) -> DataFrame:
    """Find the predicate-object pairs that make up at least `share` of all triples.

    The sketch is sized to keep the frequency error below `0.1 * share`. Filtering at `0.9 * share`
    therefore gives no false negatives, and no false positives below `0.8 * share`.
    """
    max_items_tracked = int(40 / share)
    top_k = int(2 / share)
    # Prefix the predicate's length so that the concatenated pair can be decoded.
    pair_expr = "concat(length(pred), ':', pred, obj)"
    summary = (
        Snapshot.of(spark, inputs)
        .graph_triples.select("pred", "obj", _merge_group())
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate({pair_expr}, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Unlike a global aggregate, grouping by a constant yields no row or sketch on empty input.
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("total_rows"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        )
    )
    top_pairs = summary.selectExpr(
        "total_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    parts = split("item", ":", 2)
    pred_length = parts[0].cast("int")
    pair_text = parts[1]
    return top_pairs.where(col("count") >= col("total_rows") * (0.9 * share)).select(
        left(pair_text, pred_length).alias("pred"),
        substr(pair_text, pred_length + 1).alias("obj"),
        col("count").alias("est_rows"),
        "total_rows",
    )


def approx_number_overlap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the distinct register numbers per system and the overlap between each pair."""
    tables = Snapshot.of(spark, inputs)
    persons = tables.register_persons.where("deleted = 0")
    systems = {
        "catalogue": filter_links_by_authority(
            tables.catalogue_links, Authority.REGISTER_NO
        ).select("link_value"),
        "graph": tables.graph_triples.where(has_predicate(Prop.REGISTER_NO)).select(
            "obj"
        ),
        "register": semi_join(get_active_numbers(tables), persons, "item_id").select(
            "reg_no"
        ),
    }

    def build_sketch(system: str) -> Column:
        reg_no = when(col("system") == system, empty_to_null("reg_no"))
        return theta_sketch_agg(reg_no, SKETCH_BITS).alias(system)

    def estimate_overlap(a: str, b: str) -> Column:
        return struct(
            lit(a).alias("system_a"),
            lit(b).alias("system_b"),
            theta_sketch_estimate(a).alias("size_a"),
            theta_sketch_estimate(b).alias("size_b"),
            theta_sketch_estimate(theta_union(a, b, SKETCH_BITS)).alias("union_size"),
            theta_sketch_estimate(theta_intersection(a, b)).alias("shared"),
        )

    return (
        union_with_label(
            "system", {name: df.toDF("reg_no") for name, df in systems.items()}
        )
        .select("*", _merge_group())
        .groupBy("merge_group")
        .agg(*map(build_sketch, systems))
        .agg(
            *(theta_union_agg(system, SKETCH_BITS).alias(system) for system in systems)
        )
        .select(
            inline(
                array(*(estimate_overlap(a, b) for a, b in combinations(systems, 2)))
            )
        )
    )


def approx_office_year_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count dated offices per role group and estimate the 5th, 50th and 95th percentile years."""
    export = Snapshot.of(spark, inputs).office_export
    offices = parse_periods(
        deduplicate_offices(export, "role_group", "date_begin", "date_end")
    )
    year = coalesce("begin_year", "end_year")
    quantiles = {"year_p05": 0.05, "year_p50": 0.5, "year_p95": 0.95}
    group_stats = offices.groupBy("role_group").agg(
        count(year).alias("offices"),
        percentile_approx(year, list(quantiles.values()), accuracy=1_000).alias(
            "years"
        ),
    )
    quantile_cols = (
        col("years")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return group_stats.where("offices > 0").select(
        "role_group", "offices", *quantile_cols
    )
