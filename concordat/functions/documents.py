"""Strict parsing of JSON documents that may be truncated or malformed."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from concordat.functions.expressions import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def extract_json(
    df: DataFrame, json_col: str, path: str, schema: str, output_col: str
) -> DataFrame:
    """Add the value at `path` (like `.a.b[0]`) in `json_col` as a column of type `schema`.

    The new column is null unless the entire document is valid JSON. Spark's parsers stop after
    the first value and ignore trailing text, so the document is parsed as `[document, checksum]`
    and accepted only if the second element equals the checksum. For duplicate keys, the last
    value wins.
    """
    checksum = xxhash64(json_col).cast("string")
    wrapped = concat(lit("["), json_col, lit(","), checksum, lit("]"))
    is_valid = try_variant_get("_document", "$[1]", "string") == checksum
    value = when(is_valid, try_variant_get("_document", f"$[0]{path}", schema))
    # The variant parser rejects duplicate keys, so fall back to the slower `from_json` on failure.
    is_valid = (
        get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1) == checksum
    )
    value = value.when(is_valid, _parse_along_path(col(json_col), path, schema))
    parsed = df.withColumn("_document", try_parse_json(wrapped))
    return parsed.withColumn(output_col, evaluate_once(value)).drop("_document")


def _parse_along_path(text: Column, path: str, schema: str) -> Column:
    """Parse only the fields along `path`, so that other fields cannot cause a schema mismatch."""
    for name, index in re.findall(r"\.(\w+)|\[(\d+)]", path):
        if name:
            text = from_json(text, f"{name} string", _STRICT_JSON_OPTIONS)[name]
        else:
            text = get(
                from_json(text, "array<string>", _STRICT_JSON_OPTIONS), int(index)
            )
    parsed = from_json(
        concat(lit('{"it":'), text, lit("}")), f"it {schema}", _STRICT_JSON_OPTIONS
    )
    return parsed["it"]
