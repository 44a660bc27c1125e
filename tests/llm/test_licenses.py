import random

import pytest

from concordat.llm.license_notices import standard_notices
from concordat.llm.licenses import _Scanner, align_template, scan_licenses
from tests.llm.corpora import (
    DOC_SCHEMA,
    make_docs_df,
    levenshtein,
    make_edge_case_docs_df,
    prose,
)

NOTICES_BY_LICENSE = dict(reversed(standard_notices()))
MIT_GRANT = NOTICES_BY_LICENSE["MIT"]


def notices(spark, texts, **options):
    return [
        row.notices
        for row in sorted(
            scan_licenses(make_docs_df(spark, texts), **options).collect()
        )
    ]


def test_alignment_minimizes_edit_distance_over_all_spans():
    rng = random.Random(0)
    for _ in range(300):
        template, block = (
            rng.choices("abc", k=rng.randint(1, size)) for size in (5, 9)
        )
        start, stop, edits = align_template(template, block)
        offsets = range(len(block) + 1)
        min_distance = min(
            levenshtein(template, block[i:j]) for i in offsets for j in offsets
        )
        assert len(edits) == min_distance == levenshtein(template, block[start:stop])


def test_detects_every_standard_notice_at_any_offset(spark):
    rng = random.Random(0)
    cases = [
        (license_id, prose(rng, num_prefix_words) + "\n", wording)
        for license_id, wording in standard_notices()
        for num_prefix_words in (0, rng.randint(1, 300))
    ]
    texts = [
        f"{prefix}{wording} {prose(rng, rng.randint(0, 99))}"
        for _, prefix, wording in cases
    ]
    for (license_id, prefix, wording), detected in zip(
        cases, notices(spark, texts), strict=True
    ):
        span = len(prefix), len(prefix) + len(wording.rstrip("."))
        assert [(*notice[:3], notice.differences) for notice in detected] == [
            (license_id, *span, [])
        ]


def test_detects_short_notice_among_long_tokens(spark):
    # The clauses and checksums are synthetic.
    rng = random.Random(0)

    def make_cjk_clauses():
        chars = [chr(code_point) for code_point in range(0x4E00, 0x5A00)]
        return "，".join(
            "".join(rng.choices(chars, k=rng.randint(5, 15))) for _ in range(30)
        )

    def make_checksums():
        return "\n".join(
            f"{rng.getrandbits(256):064x}  {prose(rng, 1)}" for _ in range(15)
        )

    license_by_wording = {
        "the MIT License": "MIT",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    cases = [
        (make_filler, wording)
        for make_filler in (make_cjk_clauses, make_checksums)
        for wording in license_by_wording
    ] * 10
    texts = [
        f"{make_filler()}\n{wording}\n{make_filler()}" for make_filler, wording in cases
    ]
    actual = [[notice.license for notice in row] for row in notices(spark, texts)]
    assert actual == [[license_by_wording[wording]] for _, wording in cases]


def test_distinguishes_similar_notices_by_wording(spark):
    # The modified notices are synthetic.
    expected = {
        "# " + MIT_GRANT.upper().replace("\n", "\n# "): ["MIT"],
        MIT_GRANT.replace("is hereby granted", "is not hereby granted"): [],
        "Licensed under the Apache License, Version 1.1.": [],
        "Released under the XYZ License.": [],
        "Her driving license had expired, and the copyright too.": [],
        "Under CC BY-NC-SA 4.0, or under CC BY 4.0.": ["CC-BY-NC-SA-4.0", "CC-BY-4.0"],
        "GNU General Public License, version 2 or later": ["GPL-2.0-or-later"],
        "GNU General Public License, version 3 or any later version": [
            "GPL-3.0-or-later"
        ],
        "SPDX-License-Identifier: MIT-0": [],
        "SPDX-License-Identifier: BSD-3-Clause-Clear": [],
        "SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC.": [
            "MIT",
            "Apache-2.0",
            "ISC",
        ],
        "They studied at Harvard or MIT": [],
        MIT_GRANT.replace("hereby granted", "hereby denied"): [],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "MIT License\n\nCopyright 2020": ["MIT"],
        "版权所有All rights reserved": ["LicenseRef-All-Rights-Reserved"],
        "All rights reserved. " * 3: ["LicenseRef-All-Rights-Reserved"] * 3,
        "filler " * 200_000 + "See the MIT license.": ["MIT"],
    }
    actual = [
        [notice.license for notice in row] for row in notices(spark, list(expected))
    ]
    assert actual == list(expected.values())


def test_compression_ranking_selects_among_verified_matches(monkeypatch):
    scanner = _Scanner(standard_notices(), 0.1)
    texts = [
        "GNU General Public License, version 2 or later",
        NOTICES_BY_LICENSE["BSD-3-Clause"],
    ]

    def detect_licenses():
        return [notice.license for text in texts for notice in scanner.notices(text)]

    assert detect_licenses() == ["GPL-2.0-or-later", "BSD-3-Clause"]
    monkeypatch.setattr(
        scanner, "_saving", lambda *args, original=scanner._saving: -original(*args)
    )
    assert detect_licenses() == ["GPL-2.0-only", "BSD-2-Clause"]


def test_scanner_matches_brute_force_template_alignment():
    # The corrupted notices are synthetic.
    rng = random.Random(1)
    scanner = _Scanner(standard_notices(), 0.1)
    indexed_templates = (
        template for entries in scanner.by_anchor.values() for template, _ in entries
    )
    templates = [
        template for template in dict.fromkeys(indexed_templates) if not template.is_tag
    ]
    for _ in range(60):
        words = []
        for template in rng.choices(templates, k=4):
            for word in template.words:
                words += [word] if rng.random() < 0.95 else ["xyz"] * rng.randrange(3)
            words += ["filler"] * 15
        alignments = [
            (start, len(edits) - len(template.words), stop, template.license)
            for template in templates
            for start, stop, edits in template.occurrences(words)
        ]
        expected, covered_positions = [], set()
        for start, _, stop, license_id in sorted(
            alignments, key=lambda entry: entry[1]
        ):
            if covered_positions.isdisjoint(range(start, stop)):
                covered_positions.update(range(start, stop))
                expected.append((start, license_id))
        actual = [notice.license for notice in scanner.notices(" ".join(words))]
        assert actual == [license_id for _, license_id in sorted(expected)]


def test_reports_word_level_differences(spark):
    reworded = MIT_GRANT.replace("any person", "any legal person").replace(
        "merge", "combine"
    )
    [[notice]] = notices(spark, [reworded.replace("hereby ", "")])
    assert notice.differences == [
        ("hereby", None),
        (None, "legal"),
        ("merge", "combine"),
    ]


def test_tolerates_replacing_any_single_word_except_granted(spark):
    # The corrupted notices are synthetic.
    cases = [
        (
            [license_id] * (word != "granted"),
            " ".join([*words[:pos], "xyz", *words[pos + 1 :]]),
        )
        for license_id in ("Unlicense", "MPL-2.0", "ISC", "MIT")
        for words in [NOTICES_BY_LICENSE[license_id].replace(",", "").split()]
        for pos, word in enumerate(words)
        if word.isalpha()
    ]
    actual = notices(spark, [text for _, text in cases])
    assert [[notice.license for notice in row] for row in actual] == [
        expected for expected, _ in cases
    ]


def test_flags_negated_notices_as_denied(spark):
    # The sentences are synthetic.
    expected = {
        "This is not under the MIT License.": [True],
        "It isn't released under the terms of the\nApache License, Version 2.0": [True],
        "No longer under CC BY 4.0, but under the MIT License": [True, False],
        "Do not copy. All rights reserved.": [False],
        "Do not copy\nAll rights reserved": [False],
        "It is not" + " " * 500 + "to be" + " " * 500 + "under the MIT License": [True],
        "A knot under the MIT License": [False],
    }
    actual = [
        [notice.is_denied for notice in row] for row in notices(spark, list(expected))
    ]
    assert actual == list(expected.values())


@pytest.mark.parametrize(
    "wording", ["For members of the guild only", "Только для членов гильдии"]
)
def test_custom_templates_support_arbitrary_words(spark, wording):
    # The custom license terms are synthetic.
    text = "– " + wording.upper().replace(" ", "\N{NO-BREAK SPACE}") + "!"
    [[notice], []] = notices(
        spark, [text, "other words"], templates=[("House-1", wording)]
    )
    assert notice[:3] == ("House-1", 2, len(text) - 1)


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="House-1"):
        notices(spark, [""], templates=[("House-1", "...")])
    assert notices(spark, ["All rights reserved"], templates=[]) == [[]]


def test_scan_handles_edge_cases_and_empty_input(spark):
    rows = scan_licenses(
        make_edge_case_docs_df(spark, notices="old", license="x")
    ).collect()
    assert [row[2:] for row in rows] == [([], "x")] * 11
    assert scan_licenses(spark.createDataFrame([], DOC_SCHEMA)).collect() == []
