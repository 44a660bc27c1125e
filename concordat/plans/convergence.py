"""Simulate repeated syncs to find records that never converge.

Each cycle runs the six steps and applies every change set before the next step. The simulation
stops when the three systems return to a previously visited state. Any change still proposed at
that point will recur indefinitely: a person with two active numbers oscillates between them, and a
bishop, who gets no back-link, is recreated on every run. Quarantined records are never uploaded,
so they never converge either.
"""

from __future__ import annotations

from datetime import date
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from concordat.extracts.catalogue import catalogue_person_ids
from concordat.extracts.graph import (
    OfficeLookups,
    graph_number_links,
    graph_person_links,
)
from concordat.extracts.register import (
    register_all_links,
    register_live_links,
    register_primary_ids,
)
from concordat.functions.expressions import (
    first_matching_label,
    has_several,
    single_distinct_value,
)
from concordat.links import changes
from concordat.links.verification import get_latest_responses, verify_links
from concordat.offices.passes import (
    CreationLists,
    add_created_items,
    may_become_ambiguous,
    provisional_id,
    is_blocked_by_missing_item,
)
from concordat.offices.resolution import apply_gates, load_prepared_offices
from concordat.offices.seats import SeatLookup, distinct_seats
from concordat.offices.statements import is_ready_for_statement, with_statements
from concordat.operators.joins import (
    compare_sets,
    semi_join,
    join,
    anti_join,
    union_by_name,
)
from concordat.operators.sieve import apply_bloom_filter
from concordat.parallel import run_concurrently
from concordat.persons.creation import is_unsafe, new_persons
from concordat.sinks.delivery import Delivery
from concordat.sources.freshness import require_fresh_offices
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize

# Changes proposed by one step: job name -> (change set, record id column).
# A change set may flag rows as `is_quarantined`.
Proposals = dict[str, tuple[DataFrame, str]]


class _SystemState(NamedTuple):
    """All state that an upload can modify."""

    register: DataFrame
    persons: DataFrame
    links: DataFrame
    numbers: DataFrame
    directory: SeatLookup
    statements: DataFrame


def _fingerprint(df: DataFrame) -> Column:
    return F.sum(xxhash64(to_json(struct(*df.columns))).cast("decimal(38, 0)"))


class _SyncSimulator:
    """Simulate the six sync steps on one snapshot.

    DataFrames are interned by content, so equal tables are the same object. This makes states
    comparable and allows each step to be memoized on its inputs.

    Items, back-links and statements are append-only. An office that is not waiting on any of them
    has therefore converged, and later cycles process only the pending offices.
    """

    def __init__(self, tables: Snapshot):
        self.spark, self.tables = tables.spark, tables
        self._by_content: dict[object, DataFrame] = {}
        self._settled: list[DataFrame] = []
        self._once = cache(lambda step, *inputs: step(*inputs))
        extract_args = (self.spark, tables)
        persons = tables.person_export.select(
            "catalogue_id", "graph_id", "reg_no"
        ).distinct()
        office_lookups = OfficeLookups.of(tables)
        empty_statements = self.spark.range(0).selectExpr(
            "id AS office_id", "string(NULL) AS line"
        )
        self._open, self.new, self.catalogue_ids, self.answers, *initial_state = (
            run_concurrently(
                self.spark,
                lambda: materialize(
                    load_prepared_offices(tables, office_lookups), "offices"
                ),
                lambda: materialize(new_persons(tables), "new_persons"),
                lambda: materialize(
                    catalogue_person_ids(*extract_args), "catalogue_ids"
                ),
                lambda: materialize(
                    get_latest_responses(tables.lookup_responses), "answers"
                ),
                lambda: self._keep(
                    tables.register_persons.drop("full_name", "life_dates")
                ),
                lambda: self._keep(persons),
                lambda: self._keep(graph_person_links(*extract_args)),
                lambda: self._keep(graph_number_links(*extract_args)),
                lambda: SeatLookup.of(tables, office_lookups),
                lambda: self._keep(empty_statements),
            )
        )
        self.start = _SystemState(*initial_state)

    def run(
        self, max_cycles: int | None
    ) -> tuple[_SystemState, list[Proposals], int | None]:
        """Return the final state, each cycle's proposals, and the recurrence period, if any."""
        state, visited, history = self.start, [], []
        while state not in visited and len(visited) != max_cycles:
            visited.append(state)
            state, proposals = self.cycle(state)
            history.append(proposals)
        period = len(visited) - visited.index(state) if state in visited else None
        return state, history, period

    def cycle(self, state: _SystemState) -> tuple[_SystemState, Proposals]:
        """Run all six steps and return the resulting state and the proposed changes."""
        (register, persons, links, numbers, seat_lookup, statements), cached = (
            state,
            self._once,
        )
        # Steps 1 and 2 modify different tables, and no step depends on step 4.
        (register, step_1_proposals), (links, persons, step_2_proposals) = (
            run_concurrently(
                self.spark,
                lambda: cached(self._step_1, register),
                lambda: cached(self._step_2, links, persons),
            )
        )
        new_links, new_numbers, step_3_proposals = cached(self._step_3, persons)
        links, numbers = cached(self._add, links, new_links), cached(
            self._add, numbers, new_numbers
        )
        (seat_lookup, statements, step_4_proposals), (
            register,
            numbers,
            step_5_6_proposals,
        ) = run_concurrently(
            self.spark,
            lambda: cached(self._step_4, seat_lookup, persons, statements),
            lambda: cached(self._steps_5_and_6, register, numbers),
        )
        proposals = (
            step_1_proposals
            | step_2_proposals
            | step_3_proposals
            | step_4_proposals
            | step_5_6_proposals
        )
        return (
            _SystemState(register, persons, links, numbers, seat_lookup, statements),
            proposals,
        )

    def dispositions(self, state: _SystemState) -> DataFrame:
        """Return the disposition of every office in the final state."""
        to_recheck = [batch.where(may_become_ambiguous()) for batch in self._settled]
        stable = [batch.where(~may_become_ambiguous()) for batch in self._settled]
        offices = union_by_name(self._open, *to_recheck).select(self._open.columns)
        resolved = self._resolve(offices, state.directory, state.persons)
        return union_by_name(resolved, *stable).select("office_id", "disposition")

    def _keep(self, df: DataFrame) -> DataFrame:
        materialized = materialize(df, "state")
        (fingerprint,) = materialized.agg(_fingerprint(materialized)).first()
        return self._by_content.setdefault((*df.columns, fingerprint), materialized)

    def _register(self, persons: DataFrame) -> Snapshot:
        """Build a register snapshot with `persons`, without any previously cached extracts."""
        static = {
            name: self.tables.table(name)
            for name in ("register_items", "register_numbers")
        }
        return Snapshot(self.spark, tables=static).having(register_persons=persons)

    def _add(self, existing: DataFrame, inserts: DataFrame) -> DataFrame:
        return self._keep(union_by_name(existing, inserts).distinct())

    def _update(
        self, register: DataFrame, target_col: str, updates: DataFrame, value_col: str
    ) -> DataFrame:
        new_values = updates.groupBy("register_id").agg(
            single_distinct_value(value_col).alias("agreed")
        )
        joined = register.join(new_values, "register_id", "left")
        return self._keep(
            joined.withColumn(target_col, coalesce("agreed", target_col)).drop("agreed")
        )

    def _resolve(
        self, offices: DataFrame, seat_lookup: SeatLookup, persons: DataFrame
    ) -> DataFrame:
        """Backfill office holders' graph ids from `persons`, then apply the resolution checks."""
        holders = persons.groupBy("catalogue_id").agg(
            F.min("graph_id").alias("item"),
            bool_or(isnull("graph_id")).alias("awaits_link"),
        )
        unlinked = join(
            offices.where("graph_id IS NULL"), holders, "catalogue_id", "left"
        )
        linked = union_by_name(offices.where("graph_id IS NOT NULL"), unlinked)
        linked = linked.withColumn("graph_id", coalesce("graph_id", "item"))
        return apply_gates(linked, seat_lookup.resolve(distinct_seats(offices)))

    def _step_1(self, register: DataFrame) -> tuple[DataFrame, Proposals]:
        existing = register_primary_ids(self.spark, self._register(register))
        updates = materialize(
            changes.register_id_updates(self.catalogue_ids, existing), "updates"
        )
        proposals = {"sync_register_catalogue_ids": (updates, "register_id")}
        return self._update(register, "catalogue_id", updates, "new_id"), proposals

    def _step_2(
        self, links: DataFrame, persons: DataFrame
    ) -> tuple[DataFrame, DataFrame, Proposals]:
        replacements = changes.find_graph_id_replacements(
            verify_links(links, self.answers), persons
        )
        replacements = materialize(replacements, "replacements")
        links = self._keep(changes.links_after_upload(links, replacements))
        backlinks = changes.find_missing_backlinks(links, persons)
        unlinked = persons.where("graph_id IS NULL")
        persons = union_by_name(
            persons.where("graph_id IS NOT NULL"),
            join(unlinked.drop("graph_id"), backlinks, "catalogue_id"),
            anti_join(unlinked, backlinks, "catalogue_id"),
        )
        proposals = {
            "sync_graph_catalogue_ids": (replacements, "graph_id"),
            "backfill_catalogue_links": (backlinks, "catalogue_id"),
        }
        return links, self._keep(persons.distinct()), proposals

    def _step_3(self, persons: DataFrame) -> tuple[DataFrame, DataFrame, Proposals]:
        candidates = semi_join(
            self.new, persons.where("graph_id IS NULL"), "catalogue_id"
        )
        candidates = candidates.withColumn("is_quarantined", is_unsafe(candidates))
        created = candidates.where("NOT is_quarantined")
        created = created.withColumn(
            "graph_id", provisional_id("person", "catalogue_id")
        )
        links = created.select("graph_id", "catalogue_id")
        numbers = created.select("graph_id", "reg_no").dropna()
        return links, numbers, {"create_missing_persons": (candidates, "catalogue_id")}

    def _step_4(
        self, seat_lookup: SeatLookup, persons: DataFrame, statements: DataFrame
    ) -> tuple[SeatLookup, DataFrame, Proposals]:
        seat_lookup, created, ready = self._once(self._export, seat_lookup, persons)
        # Uploading a statement that already exists in the graph is a no-op.
        pending = compare_sets(
            apply_bloom_filter(statements, ready, "office_id"), ready
        ).where("NOT in_before")
        pending = materialize(pending.select(ready.columns), "pending")
        if not pending.dropna().isEmpty():
            statements = union_by_name(statements, pending.dropna())
        pending = pending.withColumn("is_quarantined", isnull("line"))
        proposals = {
            "create_missing_institutions": (created.institutions, "institution_id"),
            "create_missing_roles": (created.roles, "role_id"),
            "create_missing_institution_roles": (created.role_items, "label_de"),
            "create_office_statements": (pending, "office_id"),
        }
        return seat_lookup, statements, proposals

    def _export(
        self, seat_lookup: SeatLookup, persons: DataFrame
    ) -> tuple[SeatLookup, CreationLists, DataFrame]:
        resolved = with_statements(self._resolve(self._open, seat_lookup, persons))
        resolved = materialize(resolved, "resolved")
        # A quarantined office is proposed again in every cycle.
        is_quarantined = is_ready_for_statement() & (
            isnull("line") | isnull("office_id")
        )
        is_pending = (
            is_blocked_by_missing_item()
            | col("awaits_link").eqNullSafe(True)
            | is_quarantined
        )
        exported = resolved.withColumn(
            "graph_id", when(isnull("item"), col("graph_id"))
        )
        self._open = exported.where(is_pending).select(self._open.columns)
        self._settled.append(resolved.where(~is_pending))
        created = CreationLists.of(resolved, materialize)
        ready = resolved.where(is_ready_for_statement()).select("office_id", "line")
        return add_created_items(seat_lookup, created), created, ready

    def _steps_5_and_6(
        self, register: DataFrame, numbers: DataFrame
    ) -> tuple[DataFrame, DataFrame, Proposals]:
        active_links = register_live_links(self.spark, self._register(register))
        comparison = changes.compare_by_number(numbers, active_links)
        backfills = materialize(changes.find_graph_id_backfills(comparison), "fills")
        register = self._update(register, "graph_id", backfills, "graph_id")

        all_links = register_all_links(self.spark, self._register(register))
        replacements = materialize(
            changes.find_graph_number_replacements(all_links, numbers), "swaps"
        )
        numbers = self._keep(
            changes.apply_replacements(
                numbers, "reg_no", replacements, "old_no", "new_no"
            )
        )
        proposals = {
            "sync_register_graph_ids": (backfills, "register_id"),
            "sync_graph_register_numbers": (replacements, "graph_id"),
        }
        return register, numbers, proposals


def _find_unconverged_records(
    history: list[Proposals], period: int | None
) -> DataFrame:
    """Return the records proposed in the recurring cycles, classified by convergence behaviour."""
    last_cycles = history[-(period or 1) :]

    def aggregate_by_record(job: str, df: DataFrame, key: str) -> DataFrame:
        is_quarantined = (
            col("is_quarantined") if "is_quarantined" in df.columns else lit(False)
        )
        group_keys = lit(job).alias("job_name"), col(key).cast("string").alias(
            "record_id"
        )
        return df.groupBy(*group_keys).agg(
            _fingerprint(df).alias("content"), bool_and(is_quarantined).alias("is_held")
        )

    proposed = [
        aggregate_by_record(job, *change)
        for proposals in last_cycles
        for job, change in proposals.items()
    ]
    conditions = {
        "quarantined": bool_and("is_held"),
        "still_changing": lit(period is None),
        "oscillates": has_several("content") | (count("*") < len(last_cycles)),
    }
    behaviour = first_matching_label(conditions, "repeats").alias("behaviour")
    return union_by_name(*proposed).groupBy("job_name", "record_id").agg(behaviour)


def sync_until_stable(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    max_cycles: int | None = None,
    allow_stale: bool = False,
) -> DataFrame:
    """Repeat all six steps until a state recurs, and return the records that never converge.

    Each record is classified as `repeats` (same proposal every cycle), `oscillates` or
    `quarantined`. If `max_cycles` is reached first, the last cycle's non-quarantined records are
    `still_changing`. The output also includes the final identifiers, offices and statements.
    """
    tables = require_fresh_offices(Snapshot.of(spark, inputs), run_date, allow_stale)
    with Delivery(spark, "sync_until_stable", output_dir, run_date) as out:
        simulator = _SyncSimulator(tables)
        state, history, period = simulator.run(max_cycles)
        out.report(cycles=len(history), period=period)
        out.attach("final/register_persons", state.register)
        out.attach("final/catalogue_persons", state.persons)
        out.attach("final/person_links", state.links)
        out.attach("final/number_links", state.numbers)
        out.attach("final/offices", simulator.dispositions(state))
        out.attach("final/office_statements", state.statements)
        out.result(
            _find_unconverged_records(history, period).withColumn(
                "cycles", lit(len(history))
            )
        )
    return out.rows
