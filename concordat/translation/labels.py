"""Translate German labels to English using the graph's labels, falling back to drafts."""

from __future__ import annotations

import math
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from concordat.extracts.graph import is_label
from concordat.functions.expressions import first_matching_label, map_lookup
from concordat.functions.text import empty_to_null, concat_or_null
from concordat.operators.joins import join
from concordat.operators.sieve import apply_bloom_filter
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize, materialize_with_count, scratch_path
from concordat.storage.tables import StoredTable
from concordat.translation.service import INSTITUTION_ROLE, ROLE, Translator

_DRAFT_SCHEMA = "label_de string, draft_en string, label_kind string"
_LABEL_COLS = ["label_de", "label_kind"]

# Drafts are persisted at roughly this interval, so an interrupted run loses little work. Without
# a rate limit, each wave (the labels translated between writes) is sized from an assumed call rate.
MINUTES_PER_WAVE = 10
ASSUMED_CALLS_PER_TASK_MINUTE = 6


def _with_label_kind(labels: DataFrame) -> DataFrame:
    kind = col("label_kind") if "label_kind" in labels.columns else lit(ROLE)
    return labels.select("label_de", kind.alias("label_kind"))


def look_up_glossary(
    labels: DataFrame, triples: DataFrame, allow_empty: bool = True
) -> DataFrame:
    """Return each distinct `label_de` and `label_kind` with the graph's translation, `glossary_en`.

    To minimize the shuffle, Bloom filters prune the graph's German labels to the requested ones,
    and its English labels to the remaining items. `label_kind` defaults to `ROLE` if the column is
    missing. If `allow_empty` is false, empty translations become null.
    """
    labels = _with_label_kind(labels).dropna().distinct()
    german = (
        triples.where(is_label("de")).selectExpr("subj", "obj AS label_de").dropna()
    )
    german = apply_bloom_filter(german, labels, "label_de").distinct()
    english = apply_bloom_filter(triples.where(is_label("en")), german, "subj")
    english = english.groupBy("subj").agg(F.min("obj").alias("label_en"))
    translation = F.min("label_en") if allow_empty else empty_to_null(F.min("label_en"))
    glossary = (
        join(german, english, "subj")
        .groupBy("label_de")
        .agg(translation.alias("glossary_en"))
    )
    return materialize(join(labels, glossary, "label_de", "left"), "glossary")


def _get_translator_settings(translator: Translator) -> dict[str, Column]:
    """Return columns for the translator's model and its prompt for each row's `label_kind`."""
    model = lit(translator.model)
    prompt = map_lookup("label_kind", translator.prompts)
    return {"model": model.cast("string"), "prompt": prompt.cast("string")}


def _get_reusable_drafts(
    drafts_table: StoredTable, translator: Translator
) -> DataFrame:
    """Return the stored drafts that match the translator's current settings."""
    drafts, settings = drafts_table.read(), _get_translator_settings(translator)
    # Legacy drafts written before settings were recorded are treated as having null settings.
    missing_cols = [
        name for name in (*settings, "drafted_at") if name not in drafts.columns
    ]
    drafts = drafts.select("*", *(lit(None).alias(name) for name in missing_cols))
    for name, value in settings.items():
        drafts = drafts.where(col(name).eqNullSafe(value))
    return drafts.drop(*settings)


def store_drafts(
    labels: DataFrame,
    translator: Translator,
    drafts_table: StoredTable,
    minutes_per_wave: float = MINUTES_PER_WAVE,
) -> datetime:
    """Translate the labels that have no reusable draft, and append the results to `drafts_table`.

    `labels` must be distinct. Each draft is stored with its `model`, its `prompt` and the returned
    timestamp, `drafted_at`. Failures are not stored, so the next run retries them. Each wave reads
    only its own partition.
    """
    labels = _with_label_kind(labels)
    drafted_at = datetime.now(UTC)
    if drafts_table.exists():
        labels = labels.join(
            _get_reusable_drafts(drafts_table, translator), _LABEL_COLS, "left_anti"
        )
    labels, num_labels = materialize_with_count(labels, "untranslated")
    if not num_labels and drafts_table.exists():
        return drafted_at

    num_tasks = translator.tasks or labels.sparkSession.sparkContext.defaultParallelism
    calls_per_minute = (
        translator.calls_per_minute or num_tasks * ASSUMED_CALLS_PER_TASK_MINUTE
    )
    num_calls = math.ceil(num_labels / translator.batch_size) or 1
    num_waves = math.ceil(num_calls / (calls_per_minute * minutes_per_wave))
    labels = labels.withColumn("wave", pmod(xxhash64("label_de"), lit(num_waves)))
    if num_waves > 1:
        labels = materialize(
            labels.hint("rebalance", "wave"), "waves", partition_by="wave"
        )
    provenance = _get_translator_settings(translator) | {"drafted_at": lit(drafted_at)}
    for wave_index in range(num_waves):
        wave_df = labels.where(col("wave") == wave_index).drop("wave")
        wave_df = wave_df.repartition(min(num_tasks, num_calls)).sortWithinPartitions(
            "label_kind"
        )
        translated = wave_df.mapInArrow(
            translator.draft_batches, _DRAFT_SCHEMA
        ).dropna()
        drafts_table.append(translated.withColumns(provenance))
    return drafted_at


def with_drafts(
    labels: DataFrame, translator: Translator, drafts_dir: str
) -> DataFrame:
    """Add `label_en` to the output of `look_up_glossary`, translating any labels still missing one.

    The `origin` is `glossary`, `kept` (cached by an earlier run), `drafted` (in this run), or
    `failed`. Drafts are cached per translator in `drafts_dir`, so a stub's output never prevents a
    better translator from being called.
    """
    drafts_table = StoredTable(
        labels.sparkSession, f"{drafts_dir}/{translator.identity}"
    )
    drafted_at = store_drafts(
        labels.where("glossary_en IS NULL"), translator, drafts_table
    )
    origin_conditions = {
        "glossary": isnotnull("glossary_en"),
        "drafted": col("drafted_at") == drafted_at,
        "kept": isnotnull("draft_en"),
    }
    return labels.join(
        _get_reusable_drafts(drafts_table, translator), _LABEL_COLS, "left"
    ).select(
        "label_de",
        "glossary_en",
        coalesce("glossary_en", "draft_en").alias("label_en"),
        first_matching_label(origin_conditions, "failed").alias("origin"),
        "label_kind",
    )


def english_labels(
    labels: DataFrame,
    triples: DataFrame,
    translator: Translator = Translator(),
    drafts_dir: str | None = None,
    allow_empty: bool = True,
) -> DataFrame:
    """Translate labels via `look_up_glossary` and `with_drafts`. All drafts get origin `draft`."""
    drafts_dir = drafts_dir or scratch_path(labels.sparkSession, "drafts")
    translated = with_drafts(
        look_up_glossary(labels, triples, allow_empty), translator, drafts_dir
    )
    return translated.replace(["kept", "drafted"], "draft", "origin")


def translate_labels(
    spark: SparkSession,
    inputs: Inputs,
    translator: Translator = Translator(),
    drafts_dir: str | None = None,
) -> DataFrame:
    """Return English labels for every office role, both alone and combined with its institution."""
    tables = Snapshot.of(spark, inputs)
    label_variants = array("role_name", concat_or_null(" ", "role_name", "institution"))
    labels = tables.office_export.select(
        posexplode(label_variants).alias("place", "label_de")
    )
    kind = get(lit([ROLE, INSTITUTION_ROLE]), F.min("place"))
    labels = labels.groupBy("label_de").agg(kind.alias("label_kind"))
    return english_labels(labels, tables.graph_triples, translator, drafts_dir).drop(
        "label_kind"
    )
