"""Resolve the graph ids of each office and record the first validation check it fails.

Lookups run on the distinct dioceses and seats, so the offices themselves are joined only twice.
Both lookup tables are materialised first to give the planner accurate size statistics. It
broadcasts them when they are small and otherwise uses a shuffle join that splits skewed keys.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from concordat.extracts.catalogue import get_role_export
from concordat.extracts.graph import OfficeLookups
from concordat.functions.expressions import first_matching_label
from concordat.offices import places
from concordat.offices.export import deduplicate_offices
from concordat.offices.periods import parse_periods
from concordat.offices.role_items import attach_role_items, with_search_pattern
from concordat.offices.seats import (
    SeatLookup,
    attach_seats,
    distinct_seats,
    roles_by_name,
    with_seat,
)
from concordat.operators.joins import join
from concordat.parallel import run_concurrently
from concordat.sources.freshness import require_fresh_offices
from concordat.sources.snapshot import Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import rules

# Validation checks in evaluation order, followed by the status of offices that pass them all.
DISPOSITIONS = (
    "missing_institution",
    "missing_diocese",
    "applicant",
    "missing_role",
    "missing_person",
    "missing_inst_role",
    "ambiguous_inst_role",
    "bad_date",
    "ready",
)

# Columns added by resolution, and export columns passed through to downstream jobs.
RESOLUTION_COLUMNS = (
    "institution_qid",
    "diocese_qid",
    "role_id",
    "role_qid",
    "inst_role_qid",
    "disposition",
)
_KIND_COLUMNS = (
    "role_name",
    "role_group",
    "role_group_qid",
    "institution",
    "institution_id",
    "diocese",
    "diocese_id",
)
_PASSTHROUGH_COLUMNS = (
    "catalogue_id",
    "graph_id",
    "chapter",
    *_KIND_COLUMNS,
    "date_begin",
    "date_end",
)

# Columns of a prepared office required by the validation checks and the creation lists.
CHECK_INPUT_COLUMNS = (
    "office_id",
    "graph_id",
    "role_name",
    "role_group",
    "role_group_qid",
    "institution",
    "institution_id",
    "diocese",
    "diocese_qid",
    "has_bad_date",
)


def _first_failed_check(last_check: str = "bad_date") -> Column:
    """Return the first failed check up to and including `last_check`, or "ready" if all pass.

    Columns used only by later checks may be absent.
    """
    failure_conditions = {
        "missing_institution": places.lacks_institution(),
        "missing_diocese": places.lacks_diocese(),
        "applicant": col("role_name").isin(*rules().applicant_roles),
        "missing_role": isnull("role_qid"),
        "missing_person": isnull("graph_id"),
        "missing_inst_role": col("candidates") == 0,
        "ambiguous_inst_role": col("candidates") > 1,
        "bad_date": col("has_bad_date"),
    }
    checks = DISPOSITIONS[: DISPOSITIONS.index(last_check) + 1]
    return first_matching_label(
        {check: failure_conditions[check] for check in checks}, "ready"
    )


def prepare_offices(offices: DataFrame, resolved_dioceses: DataFrame) -> DataFrame:
    """Validate dates and join dioceses, the steps unaffected by item creation in the graph."""
    has_bad_date = "'rejected' IN (begin_status, end_status) AS has_bad_date"
    validated = parse_periods(offices).selectExpr(
        "office_id", *_PASSTHROUGH_COLUMNS, has_bad_date
    )
    return places.attach_dioceses(validated, resolved_dioceses).drop("diocese_tier")


def apply_gates(prepared: DataFrame, resolved_seats: DataFrame) -> DataFrame:
    """Join prepared offices to their seats and validate them, completing `RESOLUTION_COLUMNS`."""
    return attach_seats(prepared, resolved_seats).withColumn(
        "disposition", _first_failed_check()
    )


def load_prepared_offices(tables: Snapshot, lookups: OfficeLookups) -> DataFrame:
    """Load a snapshot's offices via `require_fresh_offices`, then deduplicate and prepare them."""
    export = require_fresh_offices(tables).office_export
    dioceses = lookups.dioceses
    return prepare_offices(
        deduplicate_offices(export, *_PASSTHROUGH_COLUMNS),
        places.resolve_dioceses(export, dioceses),
    )


def resolved_offices(tables: Snapshot) -> DataFrame:
    """Return one row per office in a snapshot, with its export columns and `RESOLUTION_COLUMNS`."""
    tables = require_fresh_offices(tables)
    spark, export = tables.spark, tables.office_export
    lookups, seats = run_concurrently(
        spark, lambda: OfficeLookups.of(tables), lambda: distinct_seats(export)
    )
    offices_and_seats = run_concurrently(
        spark,
        lambda: load_prepared_offices(tables, lookups),
        lambda: SeatLookup.of(tables, lookups).resolve(seats),
    )
    return apply_gates(*offices_and_seats)


def kinds_without_role(tables: Snapshot) -> DataFrame:
    """Return office kinds that fail as `missing_role`, skipping label matching and date parsing."""
    _, kinds = _resolve_kind_places(tables, tables.office_export)
    return _filter_by_disposition("missing_role", kinds)


def kinds_without_role_item(tables: Snapshot) -> DataFrame:
    """Return office kinds that have an institution and fail as `missing_inst_role`."""
    eligible_offices = tables.office_export.dropna(subset=["institution", "graph_id"])
    return _filter_by_disposition(
        "missing_inst_role", _match_kinds_to_role_items(tables, eligible_offices)
    )


def blocked_kinds(tables: Snapshot) -> DataFrame:
    """Return both `kinds_without_role` and `kinds_without_role_item`, reading the graph once."""
    kinds = _match_kinds_to_role_items(tables, tables.office_export)
    lacks_role_item = "disposition = 'missing_inst_role' AND institution IS NOT NULL"
    kinds = kinds.withColumn("disposition", _first_failed_check("missing_inst_role"))
    return kinds.where(f"disposition = 'missing_role' OR {lacks_role_item}")


def _match_kinds_to_role_items(tables: Snapshot, offices: DataFrame) -> DataFrame:
    lookups, kinds = _resolve_kind_places(tables, offices)
    return attach_role_items(
        with_search_pattern(with_seat(kinds)), lookups.role_items, by_diocese=False
    )


def _resolve_kind_places(
    tables: Snapshot, offices: DataFrame
) -> tuple[OfficeLookups, DataFrame]:
    """Return the graph lookups and the distinct office kinds with places and roles resolved.

    A kind is a group of offices that differ only in their holder and dates.
    """
    tables = require_fresh_offices(tables)
    graph_id_placeholder = when(isnotnull("graph_id"), "").alias("graph_id")
    kinds = offices.select(*_KIND_COLUMNS, graph_id_placeholder).distinct()
    kinds = join(kinds, roles_by_name(get_role_export(tables)), "role_name", "left")
    lookups, kinds = run_concurrently(
        tables.spark,
        partial(OfficeLookups.of, tables),
        partial(materialize, kinds, "kinds"),
    )
    kinds = places.attach_dioceses(
        kinds, places.resolve_dioceses(kinds, lookups.dioceses)
    )
    institutions = places.institutions_by_id(lookups.institution_triples)
    return lookups, places.attach_institutions(kinds, institutions)


def _filter_by_disposition(disposition: str, kinds: DataFrame) -> DataFrame:
    return kinds.withColumn("disposition", _first_failed_check(disposition)).where(
        col("disposition") == disposition
    )
