"""Audit offices, roles, places and dates for issues that need a manual fix."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from concordat.extracts.catalogue import get_role_export
from concordat.extracts.graph import extract_institution_claims
from concordat.functions.dates import exact_year, parse_dates
from concordat.functions.expressions import all_matching_labels, has_several
from concordat.offices.export import deduplicate_offices
from concordat.offices.periods import extract_office_dates, parse_periods
from concordat.offices.resolution import resolved_offices
from concordat.offices.seats import SEAT_COLUMNS, with_seat
from concordat.operators.joins import (
    flag_key_exists,
    join,
    union_by_name,
    union_with_label,
)
from concordat.operators.keys import find_rows_with_duplicate_key
from concordat.operators.ordering import top_n_per_group
from concordat.sinks.delivery import Delivery
from concordat.sources.freshness import require_fresh_offices
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import rules

CHECKS = (
    "repeated_institution",
    "unexpected_diocese_role",
    "no_role_group",
    "no_institution_id",
    "no_diocese_id",
    "repeated_role_name",
    "unknown_role",
    "unlinked_person",
    "ambiguous_inst_role",
)
EXAMPLES_PER_CHECK = 5


def lacks_diocese_unexpectedly() -> Column:
    """Flag resolved offices with a missing diocese, unless that is expected for the role."""
    is_expected = col("role_name").isin(*rules().roles_often_missing_diocese)
    return (col("disposition") == "missing_diocese") & ~is_expected


def office_findings(
    resolved: DataFrame, roles: DataFrame, triples: DataFrame
) -> DataFrame:
    """Return one row per failed check and `entity` (an office, role, graph or catalogue id)."""
    disposition = col("disposition")
    role = col("role_name")
    no_institution = disposition == "missing_institution"
    no_diocese = disposition == "missing_diocese"
    checks = {
        "unexpected_diocese_role": lacks_diocese_unexpectedly(),
        "no_role_group": isnull("role_group"),
        "no_institution_id": no_institution & isnull("institution_id"),
        "no_diocese_id": no_diocese & isnull("diocese_id"),
        "unknown_role": ~no_institution
        & ~no_diocese
        & role.isNotNull()
        & ~col("role_is_known"),
        "unlinked_person": disposition == "missing_person",
        "ambiguous_inst_role": disposition == "ambiguous_inst_role",
    }
    is_person_check = col("check_name") == "unlinked_person"
    entity = when(is_person_check, col("catalogue_id")).otherwise(
        expr("string(office_id)")
    )
    office_failures = (
        flag_key_exists(resolved, roles, "role_name", into="role_is_known")
        .withColumn("check_name", explode(all_matching_labels(checks)))
        .select("check_name", entity.alias("entity"))
    )

    institutions = (
        extract_institution_claims(triples).drop("id_text").dropna().distinct()
    )
    duplicate_institutions = find_rows_with_duplicate_key(
        institutions, "institution_id"
    )
    duplicate_roles = find_rows_with_duplicate_key(roles, "role_name")
    lookup_failures = {
        "repeated_institution": duplicate_institutions.selectExpr(
            "institution_qid AS entity"
        ),
        "repeated_role_name": duplicate_roles.selectExpr("string(role_id) AS entity"),
    }
    return union_by_name(
        office_failures, union_with_label("check_name", lookup_failures)
    ).distinct()


def summarize_findings(
    findings: DataFrame, max_examples: int = EXAMPLES_PER_CHECK
) -> DataFrame:
    """Return each check's finding count and its first entities in lexicographic order."""
    top_findings = top_n_per_group(
        findings, ["check_name"], [asc_nulls_last("entity")], max_examples, "place"
    )
    examples = top_findings.groupBy("check_name").agg(
        array_join(sort_array(collect_list("entity")), " ").alias("first_entities")
    )
    counts = findings.groupBy("check_name").agg(count("*").alias("findings"))
    checks = findings.sparkSession.tvf.explode(lit(list(CHECKS))).toDF("check_name")
    summary = checks.join(counts.join(examples, "check_name"), "check_name", "left")
    return summary.fillna({"findings": 0, "first_entities": ""})


def audit_offices(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    chapter: str | None = None,
    allow_stale: bool = False,
    resolved: DataFrame | None = None,
) -> DataFrame:
    """Publish the step 4 findings with a summary. Pass `resolved` to skip office resolution."""
    tables = Snapshot.of(spark, inputs).of_chapter("office_export", chapter)
    with Delivery(
        spark, "audit_offices", output_dir, run_date, chapter=chapter
    ) as publisher:
        if resolved is None:
            resolved = resolved_offices(
                require_fresh_offices(tables, publisher.run_date, allow_stale)
            )
        findings = office_findings(
            resolved, get_role_export(tables), tables.graph_triples
        )
        publisher.sheet("summary", summarize_findings(publisher.result(findings)))
    return publisher.rows


def summarize_office_findings(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize each step 4 check with its failure count and first few examples."""
    tables = Snapshot.of(spark, inputs)
    resolved = resolved_offices(tables)
    roles = get_role_export(tables)
    findings = office_findings(resolved, roles, tables.graph_triples)
    return summarize_findings(materialize(findings, "findings"))


def duplicate_offices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find offices duplicated under another id, which would produce duplicate statements."""
    dedup_keys = ["catalogue_id", *SEAT_COLUMNS, "date_begin", "date_end"]
    person_offices = with_seat(
        Snapshot.of(spark, inputs).office_export.where("catalogue_id IS NOT NULL")
    )
    groups = person_offices.groupBy(*dedup_keys).agg(
        F.min("office_id").alias("first_office_id"),
        has_several("office_id").alias("is_repeated"),
    )
    offices = deduplicate_offices(person_offices, *dedup_keys)
    matches = join(offices, groups.where("is_repeated"), dedup_keys, match_nulls=True)
    duplicates = matches.where("office_id > first_office_id")
    return duplicates.select(
        "office_id", "first_office_id", "catalogue_id", "role_name"
    )


def deviating_role_groups(
    spark: SparkSession, inputs: Inputs, min_share: float = 0.8
) -> DataFrame:
    """Find offices outside their role's dominant group, which can get the wrong disposition."""
    export = Snapshot.of(spark, inputs).office_export
    offices = deduplicate_offices(export, "role_name", "role_group").dropna()
    most_common_group = F.max(struct("count", "role_group"))["role_group"]
    share = F.max("count") / F.sum("count")
    dominant_groups = (
        offices.groupBy("role_name", "role_group")
        .count()
        .groupBy("role_name")
        .agg(most_common_group.alias("usual_group"), share.alias("usual_share"))
        .where(col("usual_share") >= min_share)
    )
    return join(offices, dominant_groups, "role_name").where(
        "role_group <> usual_group"
    )


def rejected_date_shapes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the date phrases that the parser rejects, grouped by pattern with digits masked."""
    dates = extract_office_dates(Snapshot.of(spark, inputs).office_export)
    return (
        dates.where("date_status = 'rejected'")
        .groupBy(regexp_replace("phrase", "[0-9]+", "#").alias("shape"))
        .agg(
            count("*").alias("uses"),
            count_distinct("office_id").alias("offices"),
            count_distinct("phrase").alias("phrases"),
            F.min("phrase").alias("example"),
        )
    )


def implausible_office_periods(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find offices whose exact years are out of order or outside the holder's lifespan."""
    tables = Snapshot.of(spark, inputs)
    lifespans = (
        parse_dates(tables.person_export, birth="date_of_birth", death="date_of_death")
        .groupBy("catalogue_id")
        .agg(
            F.min(exact_year("birth")).alias("birth_year"),
            F.max(exact_year("death")).alias("death_year"),
        )
    )
    year_columns = {"begin_year": exact_year("begin"), "end_year": exact_year("end")}
    periods = parse_periods(tables.office_export).withColumns(year_columns)
    periods = deduplicate_offices(periods, "catalogue_id", *year_columns)
    checks = {
        "ends_before_begin": col("end_year") < col("begin_year"),
        "before_birth": least("begin_year", "end_year") < col("birth_year"),
        "after_death": greatest("begin_year", "end_year") > col("death_year"),
    }
    problem = explode(all_matching_labels(checks)).alias("problem")
    joined = join(periods, lifespans, "catalogue_id", "left")
    return joined.select(
        "office_id", problem, *year_columns, "birth_year", "death_year"
    )
