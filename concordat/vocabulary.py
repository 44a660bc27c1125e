"""Codes used by the three systems, and editorial rules that can be overridden per run."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, fields
from pathlib import Path


class Prop:
    """Graph predicates."""

    LABEL = "label"
    ALIAS = "alias"
    DESCRIPTION = "description"
    INSTANCE_OF = "P2"
    SUBCLASS_OF = "P3"
    LIBRARY_NO = "P76"
    PROJECT = "P131"
    SEX = "P154"
    OFFICE = "P165"
    PLACE = "P267"
    INSTITUTION_ID = "P471"
    REGISTER_NO = "P472"
    CATALOGUE_ID = "P601"
    COMPOSITE_KEY = "P1100"
    CATALOGUE_SOURCE = "S601"


class Item:
    """Ids of well-known graph items."""

    HUMAN = "Q7"
    MALE = "Q18"
    ROLE = "Q37073"
    PROJECT = "Q153178"
    DIOCESE = "Q164535"
    INSTITUTION_ROLE = "Q257052"


class Authority:
    """The catalogue's authority codes for external identifiers."""

    GRAPH_ID = 42
    REGISTER_NO = 200


@dataclass(frozen=True)
class Rules:
    """Configurable editorial rules. Jobs use the active instance; see `using_rules`."""

    # URL prefixes for a graph item's entity URI and wiki page.
    entity_url: str = "https://graph.example/entity/"
    item_page_url: str = "https://graph.example/wiki/Item:"

    # Register numbers known to be shared by multiple catalogue persons; they are never synced.
    ignored_register_numbers: Sequence[str] = ("046-02872-001", "007-00413-001")

    # Catalogue id prefix for bishops, who get no back-link to the graph.
    bishop_id_prefix: str = "CAT-Pers-EPISC"

    # Corpora that give a catalogue person a public id, highest priority first.
    corpus_priority: Sequence[str] = ("epc", "can", "dreg-can")

    # Corpora that include a person only after an editor has reviewed their record.
    reviewed_corpora: Sequence[str] = ("epc", "can")

    # Role groups used for a person's description, highest priority first.
    ranked_role_groups: Sequence[str] = ("Q648236", "Q648232", "Q648226", "Q648233")

    # Role groups whose offices have one holder at a time.
    leading_role_groups: Sequence[str] = ("Q648236", "Q648232", "Q648233")

    # Role groups exported as statements for a newly created person.
    exported_role_groups: Sequence[str] = (
        "Q254893",
        "Q385344",
        "Q648226",
        "Q648227",
        "Q648228",
        "Q648229",
        "Q648230",
        "Q648232",
        "Q648233",
        "Q648234",
        "Q648235",
        "Q648236",
        "Q648239",
    )

    # Role groups that need no place, and those that need a diocese. All others need an institution.
    unbound_role_groups: Sequence[str] = ("Kurienamt", "Papst", "Kardinal")
    diocesan_role_groups: Sequence[str] = (
        "Oberstes Leitungsamt Diözese",
        "Leitungsamt Diözese",
        "Bischöfliches Hilfspersonal",
    )

    # Diocesan roles for which the diocese is optional, and those for which it is often missing.
    roles_without_diocese: Sequence[str] = ("Erzbischöflicher Prokurator",)
    roles_often_missing_diocese: Sequence[str] = (
        "Archipresbyter",
        "Propst und Archidiakon",
    )

    # Roles of applicants for an office, which are never exported.
    applicant_roles: Sequence[str] = (
        "Vikariatsbewerber",
        "Kanonikatsbewerber",
        "Domherr, Anwärter",
    )

    # Mappings from the catalogue's role names to the graph's labels. Synonyms are (role, synonym)
    # tuples, and local names are (role, place, local name) tuples.
    role_synonyms: Sequence[Sequence[str]] = (("Domkanoniker", "Domherr"),)
    diocese_titles: Sequence[str] = ("Bistum", "Erzbistum", "Patriarchat")
    roles_keeping_diocese_title: Sequence[str] = ("Archidiakon", "Koadjutor")
    local_role_names: Sequence[Sequence[str]] = (
        ("Fürstbischof", "Passau", "Bischof"),
        ("Fürstbischof", "Straßburg", "Bischof"),
    )

    # Manual overrides that bypass label matching, as (role, item) and (role, place, item) tuples.
    placeless_role_items: Sequence[Sequence[str]] = (("Kardinal", "Q254893"),)
    pinned_role_items: Sequence[Sequence[str]] = (
        ("Erzbischof", "Salzburg", "Q172567"),
    )

    def __post_init__(self) -> None:
        for field in fields(self):
            if isinstance(getattr(self, field.name), str) != isinstance(
                field.default, str
            ):
                raise TypeError(f"The rule {field.name} must be of type {field.type}")

    @classmethod
    def from_file(cls, path: str) -> Rules:
        """Load rules from a local JSON file, using the defaults for any it omits."""
        return cls(**json.loads(Path(path).read_text("utf-8")))


_active_rules = ContextVar("rules", default=Rules())


def rules() -> Rules:
    """Return the active rules."""
    return _active_rules.get()


@contextmanager
def using_rules(chosen: Rules) -> Iterator[None]:
    """Apply the given rules to jobs and streams started within the `with` block."""
    token = _active_rules.set(chosen)
    try:
        yield
    finally:
        _active_rules.reset(token)
