"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

DOC_SCHEMA = "doc_id long, text string"
SYLLABLES = ["ka", "lo", "mi", "ren", "tus", "va", "ne", "sor", "di", "pel", "ün", "é"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "1234 !?",
    "\x00 ▁ \U0001f9ec 漢字",
    "long " * 120_000,
]


def words(rng, count, syllables=SYLLABLES):
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng, count, syllables=SYLLABLES):
    return " ".join(words(rng, count, syllables))


def add_typo(rng, text):
    """Return the text with at most one character inserted, deleted or replaced."""
    pos = rng.randrange(len(text) + 1)
    return (
        text[:pos] + rng.choice(["", "a", "ß", "k"]) + text[pos + rng.randint(0, 1) :]
    )


def make_docs_df(spark, texts, first_id=0):
    return spark.createDataFrame(list(enumerate(texts, first_id)), DOC_SCHEMA).coalesce(
        2
    )


def make_edge_case_docs_df(spark, **extra_columns):
    """Build a DataFrame with edge-case texts, a duplicate row, a duplicate id and a null id.

    Each keyword argument adds a constant string column, for testing column name collisions.
    """
    normal_text = prose(random.Random(0), 30)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, normal_text),
        (20, normal_text),
        (20, "other"),
        (None, normal_text),
    ]
    extra_schema = "".join(f", {name} string" for name in extra_columns)
    rows = [(*row, *extra_columns.values()) for row in rows]
    return spark.createDataFrame(rows, DOC_SCHEMA + extra_schema).coalesce(2)


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]
