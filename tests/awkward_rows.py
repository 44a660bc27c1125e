"""Edge-case rows for every table, sampled from small value pools to force key collisions.

All values are synthetic, and many are deliberately malformed.
"""

import json
import random

from tests.support import at, make_triple

CATALOGUE_IDS = [
    *(f"CAT-Pers-CANON-9000{n}-001" for n in range(9)),
    "CAT-Pers-EPISC-90009-001",
    "CAT-Pers-CANON-90001-001\n",
    ' cat\'\\id,"x" ',
    "\ufeffmark\r\nid",
    "NULL",
    "",
]
GRAPH_IDS = [f"Q9900{n}" for n in range(12)]
GRAPH_IDS += ["q1\xa0", 'Q,"2', "Q\t3", "#4", "\U0001f600", "\uffe6", ""]
REGISTER_NUMBERS = [
    *(f"999-0000{n}-001" for n in range(9)),
    "046-02872-001",
    " 999-00001-001",
    "9\r9",
    "",
]
ROLES = [
    "Bischof",
    "Fürstbischof",
    "Erzbischof",
    "Archidiakon",
    "Archipresbyter",
    "Kardinal",
    "Domkanoniker",
    "Domherr, Anwärter",
    "Erzbischöflicher Prokurator",
    "Glöckner (1.)",
    "Glockner (1)",
    "Wächter",
    "Zwilling",
    "NULL",
    "",
]
GROUPS = ["Kardinal", "Papst", "Leitungsamt Diözese", "Amt Domstift", ""]
GROUP_ITEMS = ["Q648236", "Q648232", "Q648226", "Q648239", "Q1"]
INSTITUTIONS = ["Stift Aa", "Stift Bb, St. Cc", "von Ödland", ""]
DIOCESES = [
    "Bistum Passau",
    "Passau",
    "Erzbistum  Salzburg",
    "Bistum",
    "Ödland",
    "Odlan",
    "x",
    "",
]
DATE_PREFIXES = [
    "",
    "",
    "",
    "wohl ",
    "kurz vor ",
    "wohl kurz nach ca. ",
    "bis um ",
    "zwischen ",
    " ",
]
DATE_CORES = [
    *(
        "1200",
        "1200",
        "1201",
        "1210",
        "999",
        "0000",
        "12345",
        "1581",
        "1582",
        "?",
        "",
        "1200/1201",
    ),
    *(
        "1200/1300",
        "1230er Jahre",
        "Anfang der 990er Jahre",
        "(1014 ?) 1015",
        "0. Jh.",
        "13. Jh.",
    ),
    *("9. Hälfte 99. Jhs.", "viertes Viertel des 1. Jahrhunderts", "Wende zum 1. Jh."),
    "Mitte 9. Jh.",
]
DATE_SUFFIXES = [
    "",
    "",
    "",
    "",
    "?",
    " und 1300",
    " (Abgabe)",
    " bis 1300",
    "?\tx",
    '\n"y"; $1',
]
EDIT_MINUTES = [-90_000, -50_000, 0]
INSTITUTION_IDS = ["9002", "9002 ", "4294967296", "9" * 30, "9003\n", ""]


def generate_edge_case_tables(seed):
    """Generate edge-case records, keyed by table name."""
    rng = random.Random(seed)
    choice, base_id = rng.choice, 8_000_000_000_000

    def choice_or_none(values, non_null_rate=0.8):
        return choice(values) if rng.random() < non_null_rate else None

    def random_flag():
        return choice([0, 0, 0, 0, 0, 1, None])

    def random_item_id():
        return choice_or_none(range(base_id, base_id + 34), 0.95)

    def random_date_phrase():
        full_phrase = choice(DATE_PREFIXES) + choice(DATE_CORES) + choice(DATE_SUFFIXES)
        return choice_or_none(
            [full_phrase, choice(DATE_CORES) + choice(DATE_SUFFIXES), *DATE_CORES[:4]]
        )

    def to_fuzzed_json(payload):
        text = json.dumps(payload, indent=choice([None, 1]))
        malformed = [
            text[:-1],
            text + "x",
            text + text,
            text.replace('"', "'"),
            f"[{text}]",
            "",
            None,
        ]
        return choice(malformed) if rng.random() < 0.25 else text

    def make_office(n):
        return {
            "office_id": base_id + n,
            "catalogue_id": choice_or_none(CATALOGUE_IDS, 0.9),
            "graph_id": choice_or_none(GRAPH_IDS),
            "chapter": choice_or_none(["Aa", "", "a/b=%c ", "007"]),
            "role_name": choice_or_none(ROLES, 0.95),
            "role_group": choice_or_none(GROUPS),
            "role_group_en": choice_or_none(["Canon", ""]),
            "role_group_qid": choice_or_none(GROUP_ITEMS),
            "institution": choice_or_none(INSTITUTIONS, 0.5),
            "institution_id": choice_or_none(
                [9001, 9002, 9003, 4294967295, 4294967296]
            ),
            "diocese": choice_or_none(DIOCESES),
            "diocese_id": choice_or_none(["D1", "D2", ""], 0.3),
            "date_begin": random_date_phrase(),
            "date_end": random_date_phrase(),
            "date_sort_key": choice_or_none([-(2**63), 0, 1, 2**63 - 1]),
        }

    def make_person():
        return {
            "catalogue_id": choice(CATALOGUE_IDS),
            "graph_id": choice_or_none(GRAPH_IDS, 0.5),
            "displayname": choice_or_none(
                ["Aa von Bb", 'Aa; "Bb"', "Aa\nBb", "Aa", ""]
            ),
            "biographical_dates": choice_or_none(["† 1200", ""]),
            "date_of_birth": random_date_phrase(),
            "date_of_death": random_date_phrase(),
            "library_no": choice_or_none(["L1", "L2", ""], 0.5),
            "reg_no": choice_or_none(REGISTER_NUMBERS),
            "data_link": choice_or_none(["$1\\"], 0.3),
            "chapter": choice_or_none(["Aa", "", "a/b=%c ", "007"]),
        }

    def make_lookup_response(n):
        back_link = choice_or_none(
            [
                f"https://graph.example/entity/{choice(GRAPH_IDS)}",
                choice(GRAPH_IDS),
                "x/",
            ],
            0.4,
        )
        person = {
            "catalogueId": choice_or_none(CATALOGUE_IDS, 0.9),
            "identifier": choice_or_none([{"Graph": back_link}, 5]),
        }
        minutes = choice([0, 5, 10, 20, 30.01, 45, 55, 300])
        return {
            "response_id": base_id + n,
            "requested_id": choice(CATALOGUE_IDS[2:]),
            "http_status": choice_or_none([200, 500, 503]),
            "fetched_at": at(minutes),
            "received_at": at(minutes + choice([-600, 0, 1, 60, 60.01, 3000])),
            "body": to_fuzzed_json(
                {
                    "persons": choice(
                        [[person], [person], [person, 7], [None, person], []]
                    )
                }
            ),
        }

    def make_download(n):
        value_pools = {
            "person": ["https://graph.example/entity/" + qid for qid in GRAPH_IDS],
            "item": GRAPH_IDS,
            "catalogue": CATALOGUE_IDS,
            "number": REGISTER_NUMBERS,
        }
        bindings = [
            {
                name: {"value": choice(pool)}
                for name, pool in value_pools.items()
                if rng.random() < 0.7
            }
            for _ in range(rng.randrange(5))
        ]
        return {
            "download_id": base_id + n,
            "query_name": choice(["person_links", "number_links", "dioceses", "other"]),
            "saved_at": at(choice([-0.01, 0, 1439.99, -365 * 1440])),
            "body": to_fuzzed_json(
                {"results": {"bindings": choice([bindings * 2, [*bindings, None], {}])}}
            ),
        }

    def random_triples(subjects, predicate, objects, count, languages=(None,)):
        return [
            make_triple(
                choice(subjects),
                predicate,
                choice(objects),
                choice(languages),
                choice(EDIT_MINUTES),
            )
            for _ in range(count)
        ]

    class_ids = [f"Q9800{n}" for n in range(12)]
    place_ids = [f"Q9700{n}" for n in range(6)]
    position_ids = [*(f"Q9600{n}" for n in range(14)), "Q172567"]
    labels = [
        f"{role} {place}"
        for role in (
            "Bischof",
            "Bischofsvikar",
            "Domherr",
            "Archidiakon",
            "Glöckner (1.)",
        )
        for place in ("Stift Aa", "von Passau", "im Bistum Passau")
    ]
    languages = ("de", "de", "en", "la", None)
    unmatched_office = {
        "office_id": base_id - 1,
        "graph_id": GRAPH_IDS[0],
        "role_name": "Torhüter",
        "role_group": "Amt Domstift",
        "role_group_qid": "Q648226",
        "institution": "Stift Neu",
        "institution_id": 9004,
    }
    offices = [*map(make_office, range(700)), unmatched_office]
    lookups = [make_lookup_response(n) for n in range(90)]
    persons = [make_person() for _ in range(26)]
    return {
        "register_items": [
            {
                "item_id": base_id + n,
                "deleted": random_flag(),
                "item_status": choice_or_none(["online"] * 9 + ["x"]),
            }
            for n in range(30)
        ],
        "register_persons": [
            {
                "register_id": base_id + n,
                "item_id": random_item_id(),
                "deleted": random_flag(),
                "catalogue_id": choice_or_none(CATALOGUE_IDS),
                "graph_id": choice_or_none(GRAPH_IDS, 0.6),
                "full_name": choice_or_none(["Bb, Aa von", "", ",", "von"]),
                "life_dates": choice_or_none(
                    ["1200-1210", "gest. 1200", "99999999999", ""]
                ),
            }
            for n in range(60)
        ],
        "register_numbers": [
            {
                "number_id": base_id + n,
                "item_id": random_item_id(),
                "reg_no": choice_or_none(REGISTER_NUMBERS),
                "deleted": random_flag(),
            }
            for n in range(60)
        ],
        "catalogue_items": [
            {
                "item_id": base_id + n,
                "is_online": choice_or_none([1, 1, 1, 1, 0], 0.9),
                "merged_into_id": choice_or_none([random_item_id()], 0.7),
                "name_role_ids": choice_or_none([[1], [1, 2], [None], []], 0.9),
            }
            for n in range(30)
        ],
        "catalogue_links": [
            {
                "item_id": random_item_id(),
                "authority_id": authority,
                "link_value": choice_or_none(values),
            }
            for authority, values in [
                (200, REGISTER_NUMBERS),
                (200, REGISTER_NUMBERS),
                (42, GRAPH_IDS),
                (None, CATALOGUE_IDS),
            ]
            * 25
        ],
        "catalogue_corpus": [
            {
                "item_id": random_item_id(),
                "corpus_id": choice_or_none(["epc", "can", "dreg-can", "priest"], 0.9),
                "id_public": choice_or_none(CATALOGUE_IDS),
            }
            for _ in range(70)
        ],
        "catalogue_roles": [
            {"role_id": base_id + 100 + n, "role_name": name, "graph_id": qid}
            for n, (name, qid) in enumerate(
                [
                    ("Glöckner (1.)", "Q95001"),
                    ("Wächter", "NULL"),
                    ("Torhüter", None),
                    ("Zwilling", "Q95002"),
                    ("Zwilling", None),
                    ("NULL", "Q95003"),
                    ("", ""),
                ]
            )
        ],
        "person_export": persons + persons[:4],
        "office_export": offices + offices[:60],
        "lookup_responses": lookups + lookups[:20],
        "graph_downloads": [make_download(n) for n in range(40)],
        "graph_triples": [
            *random_triples(GRAPH_IDS, "P2", ["Q7", "Q7", "Q7", class_ids[0]], 35),
            *random_triples(GRAPH_IDS, "P601", CATALOGUE_IDS, 26),
            *random_triples(GRAPH_IDS, "P472", REGISTER_NUMBERS, 18),
            *random_triples(GRAPH_IDS, "P76", ["L1", "L3", ""], 6),
            *random_triples(GRAPH_IDS, "P165", [*position_ids, "Q254893"], 40),
            *random_triples(
                GRAPH_IDS,
                "label",
                ["Aa von Bb", "Aa", "\U0001f600", "\uffe6"],
                30,
                languages,
            ),
            *(
                make_triple(child, "P3", parent)
                for child, parent in zip(class_ids, [*class_ids[1:], "Q164535"])
            ),
            *random_triples(class_ids, "P3", class_ids[:3], 4),
            *random_triples(place_ids, "P2", class_ids, 8),
            *random_triples(
                place_ids, "label", ["Bistum Passau", "Ödland"], 9, languages
            ),
            *random_triples(
                place_ids, "alias", ["Passau", "BETA 1", "BITECA 2"], 6, languages
            ),
            *random_triples(place_ids, "P601", ["D1", ""], 3),
            *random_triples(place_ids, "P471", INSTITUTION_IDS, 12),
            make_triple(place_ids[0], "P471", "0" * 30 + "9001"),
            make_triple(place_ids[1], "P471", "4294967295"),
            *random_triples(position_ids, "P2", ["Q257052"], 30),
            *random_triples(position_ids, "label", labels, 22, languages),
        ],
    }
