"""Learn to match register persons to catalogue persons using only names and life dates.

A rule requires two records to agree on one name key and one date key. The model consists of each
rule's reliability, estimated from existing links. A candidate's score is the reliability of its
best rule divided by the number of catalogue persons in that block. Candidates in a block score the
same, so one representative is enough: a common name produces one row, not one per pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    lit,
    max_by,
    regexp_extract,
    when,
    xxhash64,
)

from concordat.functions.dates import YEAR, parse_dates
from concordat.functions.expressions import evaluate_once
from concordat.functions.names import tokenize_name
from concordat.learning.evaluation import data_split, compute_holdout_score
from concordat.operators.joins import flag_key_exists, join, join_without_broadcast
from concordat.sinks.delivery import Delivery
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize

MIN_SCORE = 0.3

# Blocking key SQL expressions over `name`, its tokens (`words`) and the `birth` and `death` years.
# Name keys are arrays, since an epithet may follow the family name in only one source.
_LATER_WORDS_SQL = "slice(words, 2, size(words))"
_FULL_NAME_SQL = "if(size(words) > 1, array_join(words, ' '), NULL)"
_GIVEN_NAME_PAIRS_SQL = (
    f"transform({_LATER_WORDS_SQL}, word -> words[0] || ' ' || word)"
)
_NAME_KEY_EXPRS = {
    "as_written": "array(nullif(lower(trim(name)), ''))",
    "all_words": f"array({_FULL_NAME_SQL})",
    "given_and_later": _GIVEN_NAME_PAIRS_SQL,
    "consonants": f"transform({_GIVEN_NAME_PAIRS_SQL}, pair -> translate(pair, 'bdgvwaeiouh', 'ptkff'))",
    "family": "array(if(size(words) > 1, element_at(words, -1), NULL))",
    "any_later": _LATER_WORDS_SQL,
    "given": "array(get(words, 0))",
}
_DATE_KEY_EXPRS = {
    "both_years": "birth * 10000 + death",
    "death_year": "death",
    "birth_year": "birth",
    "death_decade": "death DIV 10",
    "any_time": "0",
}
RULES = [f"{name}+{dates}" for name in _NAME_KEY_EXPRS for dates in _DATE_KEY_EXPRS]


def _person() -> Column:
    """Hash the catalogue id to a numeric surrogate key to keep the blocking key rows small."""
    return xxhash64("catalogue_id").alias("person")


def _build_blocking_keys(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Generate hashed blocking keys (`key`) per record and `rule_no`, skipping null components."""
    names_sql, dates_sql = (
        f"array({', '.join(exprs.values())})"
        for exprs in (_NAME_KEY_EXPRS, _DATE_KEY_EXPRS)
    )
    return (
        records.withColumn("words", evaluate_once(tokenize_name("name")))
        .selectExpr(
            *keep_cols,
            f"{dates_sql} AS dates",
            f"posexplode({names_sql}) AS (i, seen_names)",
        )
        .selectExpr(
            *keep_cols, "dates", "i", "explode(array_distinct(seen_names)) AS seen_name"
        )
        .selectExpr("*", "posexplode(dates) AS (j, seen_dates)")
        .where("seen_name IS NOT NULL AND seen_dates IS NOT NULL")
        .selectExpr(
            *keep_cols,
            f"i * {len(_DATE_KEY_EXPRS)} + j AS rule_no",
            "xxhash64(i, j, seen_name, seen_dates) AS key",
        )
    )


def _build_catalogue_blocks(export: DataFrame) -> DataFrame:
    """Return the catalogue person count and min/max person (`first`, `last`) per blocking key."""

    def exact_year(event: str) -> Column:
        return when(col(f"{event}_precision") == YEAR, col(f"{event}_year"))

    attributes = export.select(
        "catalogue_id", "displayname", "date_of_birth", "date_of_death"
    )
    records = parse_dates(
        attributes.distinct(), birth="date_of_birth", death="date_of_death"
    )
    records = records.select(
        _person(), "displayname", exact_year("birth"), exact_year("death")
    )
    keys = _build_blocking_keys(
        records.toDF("person", "name", "birth", "death"), "person"
    )
    min_person = F.min("person")
    max_person = F.max("person")
    block_size = when(min_person == max_person, 1).otherwise(count("*"))
    return (
        keys.groupBy("key")
        .agg(block_size, min_person, max_person)
        .toDF("key", "persons", "first", "last")
    )


def _prepare_register_records(tables: Snapshot) -> DataFrame:
    def extract_year(prefix_regex: str) -> Column:
        return regexp_extract(
            "life_dates", prefix_regex + " *([0-9]{3,4})", 1
        ).try_cast("int")

    named_persons = tables.register_persons.where("full_name IS NOT NULL")
    return flag_key_exists(
        named_persons, tables.person_export, "catalogue_id", into="is_linked"
    ).select(
        "register_id",
        data_split(col("is_linked"), col("register_id") % 5 == 0),
        _person(),
        col("full_name").alias("name"),
        extract_year(r"^(?:geb\.|\*)?").alias("birth"),
        extract_year(r"(?:-|–|gest\.|†)").alias("death"),
    )


def _estimate_rule_reliability(candidates: DataFrame) -> DataFrame:
    """Estimate each rule's reliability as its smoothed precision on the training split.

    A block with the correct person and exactly one other counts as a false positive: the other
    would have been chosen had the correct person been missing, as many unlinked persons are.
    """
    is_in_block = col("person").isin(col("first"), col("last"))
    block_size = col("persons")
    true_positives = count_if((block_size == 1) & is_in_block)
    false_positives = count_if(
        ((block_size == 1) & ~is_in_block) | ((block_size == 2) & is_in_block)
    )
    by_rule = candidates.where("data_split = 'train'").groupBy("rule_no")
    return by_rule.agg(
        get(lit(RULES), "rule_no").alias("rule"),
        (true_positives / (true_positives + false_positives + 1)).alias("reliability"),
    )


def _select_best_matches(
    candidates: DataFrame, model: DataFrame, min_score: float
) -> DataFrame:
    scored = join(candidates, model, "rule_no").withColumn(
        "score", expr("reliability / persons")
    )
    # Break ties by rule number so that results are deterministic.
    sort_key = floor(col("score") * 1e12) * len(RULES) + col("rule_no")
    eligible = scored.where(col("score") >= min_score).groupBy("register_id")
    return eligible.agg(
        max_by("first", sort_key).alias("person"), F.max("score").alias("score")
    )


def learn_person_matches(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    model_dir: str | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Predict a catalogue id for every register person with a name.

    The output includes the `model` and its accuracy on a 20% holdout of the links. Pass a saved
    model as `model_dir` to predict without training.
    """
    tables = Snapshot.of(spark, inputs)
    register = _prepare_register_records(tables)
    blocks = _build_catalogue_blocks(tables.person_export)
    keys = _build_blocking_keys(register, "register_id", "data_split", "person")
    id_lookup = tables.person_export.groupBy(_person()).agg(
        F.min("catalogue_id").alias("predicted_id")
    )
    with Delivery(spark, "learn_person_matches", output_dir, run_date) as out:
        candidates = materialize(
            join_without_broadcast(keys, blocks, "key").drop("key"), "hits"
        )
        model = (
            spark.read.parquet(model_dir)
            if model_dir
            else _estimate_rule_reliability(candidates)
        )
        matches = join(
            _select_best_matches(candidates, out.table("model", model), min_score),
            id_lookup,
            "person",
        )
        predictions = register.join(matches, "register_id", "left")
        result = out.result(
            predictions.select("register_id", "data_split", "predicted_id", "score")
        )
        with_labels = result.join(tables.register_persons, "register_id")
        out.report(
            **compute_holdout_score(with_labels, expr("predicted_id <=> catalogue_id"))
        )
    return out.rows
