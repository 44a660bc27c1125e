"""Parse fuzzy German date phrases, such as `kurz nach 1470`, and render them as graph claims.

A single regular expression splits a phrase into parts; everything else is arithmetic on those
parts, so the whole step is a narrow transformation that runs in the JVM.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lpad,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from concordat.functions.expressions import (
    all_matching_labels,
    any_of,
    evaluate_once,
    first_matching_label,
    map_lookup,
)
from concordat.functions.text import concat_or_null, quoted

# Keywords that mark a date as an upper or lower bound, wherever they appear in the phrase.
ANTE_WORDS = ("bis", "vor", "spätestens")
POST_WORDS = ("nach", "frühestens", "ab", "zwischen")

# Representative year for each portion of a century, as an offset from the century's start.
QUARTER_OFFSETS = {"erstes": 13, "zweites": 38, "drittes": 63, "viertes": 88}
PHASE_OFFSETS = {"frühes": 10, "Anfang": 17, "Mitte": 50, "Ende": 83, "spätes": 90}
_CENTURY_PORTIONS = {
    "": ("whole", 100),
    "Wende zum": ("turn", -10),
    **{str(half): ("half", 50 * half - 25) for half in range(10)},
    **{word: ("quarter", offset) for word, offset in QUARTER_OFFSETS.items()},
    **{word: ("phase", offset) for word, offset in PHASE_OFFSETS.items()},
}

# The graph's precision codes, and the first year it labels as Gregorian.
CENTURY, DECADE, YEAR = 7, 8, 9
FIRST_GREGORIAN_YEAR = 1582

# Graph properties per slot: one for each date bound, plus the item and text qualifiers.
SLOT_PROPERTIES = {
    "only": {
        "exact": "P106",
        "ante": "P43",
        "post": "P41",
        "item": "P467",
        "text": "P73",
    },
    "begin": {
        "exact": "P49",
        "ante": "P1124",
        "post": "P1126",
        "item": "P785",
        "text": "P787",
    },
    "end": {
        "exact": "P50",
        "ante": "P1123",
        "post": "P1125",
        "item": "P786",
        "text": "P788",
    },
}

# Graph items that express uncertainty, in output order.
QUALIFIER_ITEMS = {
    "or_next_year": "Q912616",
    "likely": "Q23356",
    "circa": "Q10",
    "shortly_before": "Q255211",
    "shortly_after": "Q266009",
}

_C, _Y = "[0-9]{1,2}", "[0-9]{3,4}"

# Patterns matched at the start of a phrase. The first match wins; trailing text is ignored.
_DATE_PATTERNS = (
    rf"(?:(?<phase>{'|'.join(PHASE_OFFSETS)}) |(?<turn>Wende zum) )?"
    rf"(?<century>{_C})\. (?:Jh\.|Jahrhundert)",
    rf"(?:(?<half>[0-9])\. Hälfte (?:des )?|(?<quarter>{'|'.join(QUARTER_OFFSETS)}) Viertel des )"
    rf"(?<ofCentury>{_C})\. (?:Jhs\.|Jahrhundert)",
    rf"(?<early>Anfang der )?(?<decade>{_Y})er Jahre",
    rf"\({_Y} ?\?\) (?<corrected>{_Y})",
    rf"zwischen (?<earliest>{_Y}) und {_Y}",
    rf"(?<either>{_Y})/(?<alternative>{_Y})",
    rf"(?<likely>wohl )?(?:(?<shortly>kurz )?(?:{'|'.join(ANTE_WORDS + POST_WORDS)}) )?"
    rf"(?<circa>(?:etwa|ca\.|um) )?(?<year>{_Y})(?<doubt>\?)?",
)
_PHRASE_PATTERN = f"^(?:{'|'.join(_DATE_PATTERNS)})?(?s:.*)"

# The parts extracted from a phrase, each populated by whichever of its capture groups matched.
_CAPTURE_GROUPS_BY_PART = {
    "year": ("year", "either", "earliest", "corrected", "decade"),
    "century": ("century", "ofCentury"),
    "portion": ("half", "quarter", "phase", "turn"),
    "decade": ("decade",),
    "alternative": ("alternative",),
    "wordy": ("early", "corrected", "earliest", "doubt"),
    "likely": ("likely",),
    "circa": ("circa",),
    "shortly": ("shortly",),
}


def _extract_date_parts(phrase: Column) -> Column:
    groups = ["", *re.findall(r"\(\?<(\w+)>", _PHRASE_PATTERN)]
    template = ";".join(
        "".join(f"${groups.index(g)}" for g in part)
        for part in _CAPTURE_GROUPS_BY_PART.values()
    )
    # Fast path: most dates are a plain year and do not need the full regex.
    year_only_parts = array(phrase, *[lit("")] * (len(_CAPTURE_GROUPS_BY_PART) - 1))
    parts = split(regexp_replace(phrase, _PHRASE_PATTERN, template), ";")
    return when(phrase.rlike(rf"\A{_Y}\z"), year_only_parts).otherwise(parts)


@cache
def _build_parse_steps() -> tuple[Column, Column, dict[str, Column]]:
    """Build the expressions that derive `_parts`, `_facts` and the output fields from `_phrase`."""
    phrase = col("_phrase")
    parts = {
        name: get("_parts", index) for index, name in enumerate(_CAPTURE_GROUPS_BY_PART)
    }
    has_part = {name: text != "" for name, text in parts.items()}

    def part_as_int(name: str) -> Column:
        return when(has_part[name], parts[name].cast("int"))

    def lookup_portion(field_index: int) -> Column:
        return map_lookup(
            parts["portion"],
            {word: entry[field_index] for word, entry in _CENTURY_PORTIONS.items()},
        )

    facts = struct(
        coalesce(
            part_as_int("year"), (part_as_int("century") - 1) * 100 + lookup_portion(1)
        ).alias("year"),
        any_of(map(phrase.contains, ANTE_WORDS)).alias("ante"),
        any_of(map(phrase.contains, POST_WORDS)).alias("post"),
    )

    year = col("_facts.year")
    is_ante = col("_facts.ante")
    is_post = col("_facts.post")
    is_valid = (year >= 1) & ~(is_ante & is_post)
    is_next_year = part_as_int("alternative") == year + 1
    allows_item_qualifiers = ~has_part["wordy"]
    qualifiers = {
        "text": has_part["portion"] | has_part["wordy"] | ~is_next_year,
        "or_next_year": is_next_year,
        "likely": allows_item_qualifiers & has_part["likely"],
        "circa": allows_item_qualifiers & has_part["circa"],
        "shortly_before": allows_item_qualifiers & has_part["shortly"] & is_ante,
        "shortly_after": allows_item_qualifiers & has_part["shortly"] & ~is_ante,
    }
    statuses = {
        "ok": is_valid,
        "unknown": phrase == "?",
        "rejected": phrase.isNotNull(),
    }
    precision = (
        when(has_part["century"], CENTURY)
        .when(has_part["decade"], DECADE)
        .otherwise(YEAR)
    )
    fields = {
        "status": first_matching_label(statuses),
        "year": when(is_valid, year),
        "precision": when(is_valid, precision),
        "bound": when(
            is_valid, first_matching_label({"ante": is_ante, "post": is_post}, "exact")
        ),
        "qualifiers": when(is_valid, all_matching_labels(qualifiers)),
        "is_verbatim": is_valid & qualifiers["text"],
        "items": concat_ws(
            ",", *(when(qualifiers[name], qid) for name, qid in QUALIFIER_ITEMS.items())
        ),
        "century": part_as_int("century"),
        "portion": when(has_part["century"], lookup_portion(0)),
        "stated_year": year,
    }
    return _extract_date_parts(phrase), facts, fields


def parse_dates(rows: DataFrame, **phrase_cols: str) -> DataFrame:
    """Parse date phrase columns, given as `prefix="column"`. Each adds these prefixed columns:

    - `status`: `ok`, `unknown` for a lone question mark, or `rejected`; null for a null phrase.
    - `year`, `precision`, `bound` (`exact`, `ante` or `post`), `qualifiers`: null unless `ok`.
    - `is_verbatim`, `items`: whether the phrase itself is the qualifier, or else which items are.
    - `century`, `portion`, `stated_year`: the parsed values, even if the phrase is rejected.
    """
    parts, facts, fields = _build_parse_steps()
    for prefix, phrase_col in phrase_cols.items():
        rows = (
            rows.withColumn("_phrase", col(phrase_col))
            .withColumn("_parts", evaluate_once(parts))
            .withColumn("_facts", evaluate_once(facts))
            .withColumns({f"{prefix}_{name}": field for name, field in fields.items()})
            .drop("_phrase", "_parts", "_facts")
        )
    return rows


def exact_year(prefix: str) -> Column:
    """Return the year parsed under `prefix`, or null if it is a bound, decade or century."""
    is_exact = (col(f"{prefix}_precision") == YEAR) & (
        col(f"{prefix}_bound") == "exact"
    )
    return when(is_exact, col(f"{prefix}_year"))


def qualifier_value(qualifier_col: str, phrase_col: str) -> Column:
    """Return a qualifier's graph value: its item id, or the quoted phrase for `text`."""
    return coalesce(map_lookup(qualifier_col, QUALIFIER_ITEMS), quoted(phrase_col))


def add_claim(
    rows: DataFrame, prefix: str, phrase_col: str, slot_col: str
) -> DataFrame:
    """Add the prefixed `property`, `time_literal` and `clause` of a date parsed under `prefix`.

    `slot_col` names a column containing `begin`, `end` or `only`. The clause is the tab-separated
    claim with its qualifiers. All three are null unless the date is valid.
    """

    def build_qualifier_prefix(kind: str) -> Column:
        return map_lookup(
            slot_col,
            {name: f"\t{codes[kind]}\t" for name, codes in SLOT_PROPERTIES.items()},
        )

    property_by_slot_and_bound = {
        name + kind: code
        for name, codes in SLOT_PROPERTIES.items()
        for kind, code in codes.items()
    }
    year = col(f"{prefix}_year")
    items = col(f"{prefix}_items")
    claim_cols = {
        f"{prefix}_property": map_lookup(
            concat(slot_col, f"{prefix}_bound"), property_by_slot_and_bound
        ),
        f"{prefix}_time_literal": concat(
            lit("+"),
            lpad(year.cast("string"), when(year < 10_000, 4).otherwise(5), "0"),
            lit("-00-00T00:00:00Z/"),
            col(f"{prefix}_precision").cast("string"),
            when(year < FIRST_GREGORIAN_YEAR, "/J").otherwise(""),
        ),
    }
    text_qualifier = concat(build_qualifier_prefix("text"), quoted(phrase_col))
    item_qualifiers = replace(
        concat(lit(","), items), lit(","), build_qualifier_prefix("item")
    )
    qualifiers = when(col(f"{prefix}_is_verbatim"), text_qualifier).when(
        items != "", item_qualifiers
    )
    clause = concat(concat_or_null("\t", *claim_cols), qualifiers.otherwise(""))
    return rows.withColumns(claim_cols).withColumn(f"{prefix}_clause", clause)
