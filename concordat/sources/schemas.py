"""Explicit schemas for all inputs. Schema inference is not used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "register_items": _build_schema(item_id=_LONG, deleted=_INT, item_status=_TEXT),
    "register_persons": _build_schema(
        register_id=_LONG,
        item_id=_LONG,
        deleted=_INT,
        catalogue_id=_TEXT,
        graph_id=_TEXT,
        full_name=_TEXT,
        life_dates=_TEXT,
    ),
    "register_numbers": _build_schema(
        number_id=_LONG, item_id=_LONG, reg_no=_TEXT, deleted=_INT
    ),
    "catalogue_items": _build_schema(
        item_id=_LONG,
        is_online=_INT,
        merged_into_id=_LONG,
        name_role_ids=ArrayType(_LONG),
    ),
    "catalogue_links": _build_schema(
        item_id=_LONG, authority_id=_INT, link_value=_TEXT
    ),
    "catalogue_corpus": _build_schema(item_id=_LONG, corpus_id=_TEXT, id_public=_TEXT),
    "catalogue_roles": _build_schema(role_id=_LONG, role_name=_TEXT, graph_id=_TEXT),
    "person_export": _build_schema(
        catalogue_id=_TEXT,
        graph_id=_TEXT,
        displayname=_TEXT,
        biographical_dates=_TEXT,
        date_of_birth=_TEXT,
        date_of_death=_TEXT,
        library_no=_TEXT,
        reg_no=_TEXT,
        data_link=_TEXT,
        article_title=_TEXT,
        chapter=_TEXT,
    ),
    "office_export": _build_schema(
        office_id=_LONG,
        catalogue_id=_TEXT,
        graph_id=_TEXT,
        role_name=_TEXT,
        role_group=_TEXT,
        role_group_en=_TEXT,
        role_group_qid=_TEXT,
        institution=_TEXT,
        institution_id=_LONG,
        diocese=_TEXT,
        diocese_id=_TEXT,
        date_begin=_TEXT,
        date_end=_TEXT,
        date_sort_key=_LONG,
        chapter=_TEXT,
    ),
    "graph_triples": _build_schema(
        subj=_TEXT, pred=_TEXT, obj=_TEXT, lang=_TEXT, edited_at=_INSTANT
    ),
    "graph_downloads": _build_schema(
        download_id=_LONG, query_name=_TEXT, saved_at=_INSTANT, body=_TEXT
    ),
    "lookup_responses": _build_schema(
        response_id=_LONG,
        requested_id=_TEXT,
        http_status=_INT,
        fetched_at=_INSTANT,
        received_at=_INSTANT,
        body=_TEXT,
    ),
}

# Query results that can be exported from the databases and supplied instead of the source tables.
EXTRACT_SCHEMAS = {
    "catalogue_person_ids": _build_schema(
        item_id=_LONG, catalogue_id=_TEXT, reg_no=_TEXT
    ),
    "register_primary_ids": _build_schema(
        catalogue_id=_TEXT, register_id=_LONG, number_id=_LONG, reg_no=_TEXT
    ),
    "register_live_links": _build_schema(
        graph_id=_TEXT, register_id=_LONG, reg_no=_TEXT
    ),
    "register_all_links": _build_schema(
        graph_id=_TEXT, register_id=_LONG, reg_no=_TEXT, is_deleted=_INT
    ),
    "role_export": _build_schema(role_id=_LONG, role_name=_TEXT, graph_id=_TEXT),
    "graph_bindings": _build_schema(
        download_id=_LONG,
        binding_no=_INT,
        graph_id=_TEXT,
        catalogue_id=_TEXT,
        number_text=_TEXT,
        label=_TEXT,
        alias=_TEXT,
        saved_at=_INSTANT,
        label_tag=_TEXT,
        alternative_tag=_TEXT,
        query_name=_TEXT,
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""
