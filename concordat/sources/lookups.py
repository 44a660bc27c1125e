"""Parse stored responses from the catalogue lookup service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, when

from concordat.functions.documents import extract_json
from concordat.sources.snapshot import Inputs, Snapshot

_PERSON_SCHEMA = "struct<catalogueId: string, identifier: struct<Graph: string>>"


def with_answers(responses_df: DataFrame) -> DataFrame:
    """Add `usable`, `current_id`, `back_link` and `redirected` to batch or streaming responses.

    A response is usable if its body contains a person's catalogue ID, regardless of HTTP status.
    Looking up a retired ID returns the current one, so that response is flagged as `redirected`.
    """
    current_id = col("_person.catalogueId")
    back_link = substring_index("_person.identifier.Graph", "/", -1)
    derived_columns = {
        "usable": current_id.isNotNull(),
        "current_id": current_id,
        "back_link": when(current_id.isNotNull(), back_link),
        "redirected": current_id != col("requested_id"),
    }
    parsed_df = extract_json(
        responses_df, "body", ".persons[0]", _PERSON_SCHEMA, "_person"
    )
    return parsed_df.withColumns(derived_columns).drop("_person")


def parse_lookup_responses(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the current catalogue ID and graph back-link from each response."""
    parsed_df = with_answers(Snapshot.of(spark, inputs).lookup_responses)
    columns = (
        "response_id",
        "requested_id",
        "usable",
        "current_id",
        "back_link",
        "redirected",
    )
    return parsed_df.select(*columns).distinct()
