"""Factories for synthetic input records."""

import json

from tests.support import make_triple


def records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def offices(columns, *rows):
    return records(
        f"office_id {columns}",
        *((office_id, *row) for office_id, row in enumerate(rows)),
    )


def items(class_qid, **labels):
    return [
        triple
        for qid, label in labels.items()
        for triple in (
            make_triple(qid, "P2", class_qid),
            make_triple(qid, "label", label, "de"),
        )
    ]


def page(*bindings):
    return json.dumps({"results": {"bindings": bindings}})


def statements(pred, **objects):
    """Build a triple for each space-separated object, using the keyword name as the subject."""
    return [
        make_triple(qid, pred, obj)
        for qid, objs in objects.items()
        for obj in objs.split()
    ]


def make_person_triples(**catalogue_ids):
    class_triples = statements("P2", **dict.fromkeys(catalogue_ids, "Q7"))
    return class_triples + statements("P601", **catalogue_ids)


def register(*persons):
    """The register's tables for live persons `(register_id, catalogue_id, graph_id, reg_no)`."""
    rows = [
        {
            "item_id": key,
            "number_id": key,
            "deleted": 0,
            "item_status": "online",
            **person,
        }
        for person in records("register_id catalogue_id graph_id reg_no", *persons)
        for key in [person["register_id"]]
    ]
    return dict.fromkeys(
        ["register_items", "register_persons", "register_numbers"], rows
    )


def catalogue(*persons):
    """The catalogue's tables for online persons `(item_id, catalogue_id, reg_no[, corpus])`."""
    rows = [
        {
            "is_online": 1,
            "name_role_ids": [1],
            "authority_id": 200,
            "corpus_id": "can",
            **person,
        }
        for person in records("item_id id_public link_value corpus_id", *persons)
    ]
    return dict.fromkeys(
        ["catalogue_items", "catalogue_corpus", "catalogue_links"], rows
    )
