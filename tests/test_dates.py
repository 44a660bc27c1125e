import pytest

from concordat.functions.dates import add_claim, parse_dates

ACCEPTED_DATES = {
    "12. Jahrhundert": (1200, 7, "exact", []),
    "1. Hälfte des 12. Jhs.": (1125, 7, "exact", ["text"]),
    "1. Hälfte des 12. Jahrhunderts": (1125, 7, "exact", ["text"]),
    "2. Hälfte des 12. Jhs.": (1175, 7, "exact", ["text"]),
    "erstes Viertel des 12. Jhs.": (1113, 7, "exact", ["text"]),
    "zweites Viertel des 12. Jhs.": (1138, 7, "exact", ["text"]),
    "drittes Viertel des 12. Jhs.": (1163, 7, "exact", ["text"]),
    "viertes Viertel des 12. Jhs.": (1188, 7, "exact", ["text"]),
    "frühes 12. Jh.": (1110, 7, "exact", ["text"]),
    "spätes 12. Jh.": (1190, 7, "exact", ["text"]),
    "Anfang 12. Jh.": (1117, 7, "exact", ["text"]),
    "Anfang 15. Jahrhundert": (1417, 7, "exact", ["text"]),
    "Mitte 12. Jh.": (1150, 7, "exact", ["text"]),
    "Mitte 14. Jahrhundert?": (1350, 7, "exact", ["text"]),
    "Ende 12. Jh.": (1183, 7, "exact", ["text"]),
    "Ende 12. Jahrhundert": (1183, 7, "exact", ["text"]),
    "Ende 11. Jahrhundert/1. Viertel 12. Jahrhundert": (1083, 7, "exact", ["text"]),
    "1230er Jahre": (1230, 8, "exact", []),
    "Wende zum 12. Jh.": (1090, 7, "exact", ["text"]),
    "Anfang der 1480er Jahre": (1480, 8, "exact", ["text"]),
    "(1014?) 1015": (1015, 9, "exact", ["text"]),
    "zwischen 1087 und 1093": (1087, 9, "post", ["text"]),
    "1164/1165": (1164, 9, "exact", ["or_next_year"]),
    "1164/1177": (1164, 9, "exact", ["text"]),
    "1164/65": (1164, 9, "exact", []),
    "996": (996, 9, "exact", []),
    "1205": (1205, 9, "exact", []),
    "1581": (1581, 9, "exact", []),
    "1582": (1582, 9, "exact", []),
    "1605": (1605, 9, "exact", []),
    "1205?": (1205, 9, "exact", ["text"]),
    "um 1200?": (1200, 9, "exact", ["text"]),
    "etwa 1147": (1147, 9, "exact", ["circa"]),
    "ca. 1050": (1050, 9, "exact", ["circa"]),
    "um 1050": (1050, 9, "exact", ["circa"]),
    "wohl etwa 1249": (1249, 9, "exact", ["likely", "circa"]),
    "ab 1534": (1534, 9, "post", []),
    "nach 1230": (1230, 9, "post", []),
    "frühestens 1342": (1342, 9, "post", []),
    "kurz nach 1200": (1200, 9, "post", ["shortly_after"]),
    "1300 (laut Abgabenliste)": (1300, 9, "post", []),
    "vor 1230": (1230, 9, "ante", []),
    "spätestens 1277": (1277, 9, "ante", []),
    "bis etwa 1147": (1147, 9, "ante", ["circa"]),
    "1200 bis 1210": (1200, 9, "ante", []),
    "wohl vor 1249": (1249, 9, "ante", ["likely"]),
    "kurz vor 1200": (1200, 9, "ante", ["shortly_before"]),
    "wohl kurz vor ca. 1200": (1200, 9, "ante", ["likely", "circa", "shortly_before"]),
}
REJECTED_DATES = [
    "nach 1177/vor 1305",
    "(996)",
    "12. oder 13. Jahrhundert",
    "(vor 1254) 1256",
    "(1140) 1145",
    "letztes Viertel des 12. Jhs.",
    "1. Hälfte 12. Jh.",
    "Wende zum 1. Jh.",
    "0000",
    " 1200",
    "Um 1200",
    "kurz 1200",
    "",
]

# Property IDs per slot: (exact date, latest date, earliest date, item qualifier, text qualifier).
PROPERTIES = {
    "only": ("P106", "P43", "P41", "P467", "P73"),
    "begin": ("P49", "P1124", "P1126", "P785", "P787"),
    "end": ("P50", "P1123", "P1125", "P786", "P788"),
}
ITEMS = {
    "or_next_year": "Q912616",
    "likely": "Q23356",
    "circa": "Q10",
    "shortly_before": "Q255211",
    "shortly_after": "Q266009",
}


@pytest.fixture(scope="module")
def readings(spark):
    cases = [
        (phrase, slot)
        for phrase in [*ACCEPTED_DATES, *REJECTED_DATES, "?", None]
        for slot in PROPERTIES
    ]
    parsed_df = parse_dates(
        spark.createDataFrame(cases, "phrase string, slot string"), d="phrase"
    )
    claims = add_claim(parsed_df, "d", "phrase", "slot").collect()
    return {(row.phrase, row.slot): row for row in claims}


@pytest.mark.parametrize("phrase", ACCEPTED_DATES)
def test_accepted_phrase_produces_claim_in_every_slot(readings, phrase):
    year, precision, bound, qualifiers = ACCEPTED_DATES[phrase]
    for slot, (
        exact_prop,
        ante_prop,
        post_prop,
        item_prop,
        text_prop,
    ) in PROPERTIES.items():
        row = readings[phrase, slot]
        assert row.d_status == "ok"
        assert (
            row.d_year,
            row.d_precision,
            row.d_bound,
            row.d_qualifiers,
        ) == ACCEPTED_DATES[phrase]
        expected = [
            {"exact": exact_prop, "ante": ante_prop, "post": post_prop}[bound],
            f"+{year:04d}-00-00T00:00:00Z/{precision}" + ("/J" if year < 1582 else ""),
        ]
        for name in qualifiers:
            expected += (
                [text_prop, f'"{phrase}"']
                if name == "text"
                else [item_prop, ITEMS[name]]
            )
        assert row.d_clause.split("\t") == expected


@pytest.mark.parametrize(
    ("phrase", "status"),
    [*((text, "rejected") for text in REJECTED_DATES), ("?", "unknown"), (None, None)],
)
def test_rejected_unknown_and_null_phrases_produce_no_claim(readings, phrase, status):
    row = readings[phrase, "begin"]
    assert (row.d_status, row.d_year, row.d_property, row.d_clause) == (
        status,
        None,
        None,
        None,
    )
