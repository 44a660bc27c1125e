"""Find the graph's item for a role at its place, such as "Bischof von Passau".

With an institution, the item's label must be the role and the institution. With only a diocese,
it must start with the role and mention the place later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    regexp_replace,
    replace,
    when,
)

from concordat.functions.expressions import map_lookup
from concordat.functions.text import concat_or_null
from concordat.operators.containment import match_prefix_and_infix
from concordat.operators.joins import join, union_by_name
from concordat.vocabulary import rules

_SEARCH_COLUMNS = ["prefix", "infix"]


def _lookup_by_role_and_place(
    role_col: str, place_col: str, mappings: Sequence[Sequence[str]]
) -> Column:
    return coalesce(
        *(
            when((col(role_col) == role_name) & (col(place_col) == place_name), value)
            for role_name, place_name, value in mappings
        ),
        lit(None),
    )


def with_search_pattern(seats: DataFrame) -> DataFrame:
    """Add the `prefix` and `infix` used to match labels. A null infix means an exact match."""
    role = col("role_name")
    diocese = col("seat_diocese")
    title_regex = "|".join(rf"\Q{title}\E" for title in rules().diocese_titles)
    without_title = regexp_replace(diocese, f"^(?:{title_regex})? *", "")
    place = when(role.isin(*rules().roles_keeping_diocese_title), diocese).otherwise(
        without_title
    )
    canonical_name = role
    for name, synonym in rules().role_synonyms:
        canonical_name = replace(canonical_name, lit(name), lit(synonym))
    local_name = coalesce(
        _lookup_by_role_and_place("role_name", "infix", rules().local_role_names), role
    )
    prefix = when(
        isnull("infix"), concat_or_null(" ", canonical_name, "institution")
    ).otherwise(local_name)
    infix = when(role.isNotNull() & isnull("institution"), place)
    return seats.withColumn("infix", infix).withColumn("prefix", prefix)


def _match_by_pattern(
    seat_patterns: DataFrame, role_items: DataFrame
) -> list[DataFrame]:
    patterns = (
        seat_patterns.where("infix IS NOT NULL").select(*_SEARCH_COLUMNS).distinct()
    )
    by_pattern = match_prefix_and_infix(role_items, "label", patterns)
    overrides = [
        role_items.where(col("inst_role_qid") == item_qid).withColumns(
            {"prefix": lit(role), "infix": lit(place)}
        )
        for role, place, item_qid in rules().pinned_role_items
    ]
    return [
        by_pattern.where(
            _lookup_by_role_and_place(
                *_SEARCH_COLUMNS, rules().pinned_role_items
            ).isNull()
        ),
        *overrides,
    ]


def _find_candidates(
    seat_patterns: DataFrame, role_items: DataFrame, by_diocese: bool
) -> DataFrame:
    """Return the candidate count and minimum QID for each search pattern that has a match."""
    by_label = role_items.selectExpr(
        "label AS prefix", "string(NULL) AS infix", "inst_role_qid"
    )
    return (
        union_by_name(
            by_label,
            *(_match_by_pattern(seat_patterns, role_items) if by_diocese else []),
        )
        .select(*_SEARCH_COLUMNS, "inst_role_qid")
        .distinct()
        .groupBy(*_SEARCH_COLUMNS)
        .agg(
            count("*").alias("candidates"),
            F.min("inst_role_qid").alias("inst_role_qid"),
        )
    )


def attach_role_items(
    seat_patterns: DataFrame, role_items: DataFrame, by_diocese: bool = True
) -> DataFrame:
    """Replace each seat's search pattern with its `candidates` count and `inst_role_qid`.

    `inst_role_qid` is null unless there is exactly one candidate. If all seats have an
    institution, set `by_diocese=False` to skip the expensive pattern matching.
    """
    override_qid = map_lookup("role_name", dict(rules().placeless_role_items))
    candidate_count = coalesce(when(override_qid.isNotNull(), 1), "candidates", lit(0))
    item_qid = when(candidate_count == 1, coalesce(override_qid, "inst_role_qid"))
    candidates = _find_candidates(seat_patterns, role_items, by_diocese)
    joined = join(seat_patterns, candidates, _SEARCH_COLUMNS, "left", match_nulls=True)
    return joined.withColumns(
        {"candidates": candidate_count, "inst_role_qid": item_qid}
    ).drop(*_SEARCH_COLUMNS)
