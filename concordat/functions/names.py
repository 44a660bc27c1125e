"""Normalize spelling variants of historical German person names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
)

from concordat.functions.expressions import ColumnOrName

# Words that join a given name to a family name and vary freely between sources.
PARTICLES = ("de", "van", "vom", "von", "zu", "zum", "zur")

# Rules that unify old and new spellings of a sound, applied in order to the lower-cased name.
_SPELLING_RULES = (
    (r"\p{M}", ""),
    ("ph", "f"),
    ("th+", "t"),
    ("([aou])e", "$1"),
    (r"(\p{L})\1+", "$1"),
)


def tokenize_name(name: ColumnOrName) -> Column:
    """Split a name into normalized tokens, with the given name first and particles removed."""
    reordered = regexp_replace(lower(name), r"^\s*([^\s,]+),(.*)", "$2 $1")
    normalized = translate(reordered, "äöüßyc", "aousik")
    for pattern, replacement in _SPELLING_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    tokens = regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)
    return array_except(tokens, lit(list(PARTICLES)))
