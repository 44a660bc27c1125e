import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from concordat.llm import key_groups
from concordat.llm import lines as line_dedup
from concordat.llm.edit_distance import SKETCH_BITS_PER_EDIT, TOO_FAR, Lines
from concordat.llm.lines import dedup_lines
from concordat.llm.segments import EditThreshold, line_keys, rarest_grams
from concordat.llm.sifting import (
    flag_match_candidates,
    compute_sketch_widths,
    build_sketches,
)
from tests.llm.corpora import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    levenshtein,
    make_edge_case_docs_df,
    prose,
    add_typo,
)

short_texts = st.text("abé", max_size=14)


def banded_distances(cases):
    """Compute the banded edit distance of each `(a, b, limit)` case in one batch."""
    lines = Lines([line for case in cases for line in case[:2]])
    indices = np.arange(len(cases))
    limits = np.array([limit for _, _, limit in cases], int)
    return lines.distances(2 * indices, 2 * indices + 1, limits).tolist()


def group_sizes_by_bucket(texts, reach, shard_rows=2, buckets=1):
    """Return one Counter per bucket, mapping each group ID to its size."""
    shards = pa.table({"id": range(len(texts)), "text": texts}).to_batches(shard_rows)
    emitted = pa.Table.from_batches(
        key_groups._emit_bucket_rows(partial(line_keys, reach=reach), buckets, shards)
    )
    bucket_tables = (
        emitted.filter(emitted["bucket"].to_numpy() == n)
        for n in np.unique(emitted["bucket"])
    )
    return [
        Counter(key_groups._group_bucket_entries(bucket)[0].tolist())
        for bucket in bucket_tables
    ]


@given(st.lists(st.tuples(short_texts, short_texts, st.integers(0, 11)), max_size=8))
@trials(max_examples=600, deadline=None, database=None)
def test_banded_distance_is_exact_within_band(cases):
    exact = [(levenshtein(a, b), limit) for a, b, limit in cases]
    assert banded_distances(cases) == [
        n if n <= limit else TOO_FAR for n, limit in exact
    ]


def test_banded_distance_finds_alignments_on_band_boundaries():
    body = "".join(map(chr, range(300, 700)))
    cases = []
    expected = []
    for edits in (8, 9, 10, 20, 21, 41, 42, 84, 85, 170):
        for prefix_len in (0, edits // 3, edits // 2, edits - edits // 2, edits):
            pair = "<" * prefix_len + body, body + ">" * (edits - prefix_len)
            cases += [(*pair, edits), (*pair, edits - 1)]
            expected += [edits, TOO_FAR]
    assert banded_distances(cases) == expected


@pytest.mark.parametrize("max_edits", [1, 2, 4])
def test_filters_keep_all_pairs_within_threshold(max_edits):
    rng = random.Random(max_edits)
    threshold = EditThreshold(max_edits, 0, 3)
    for _ in range(1500):
        line = edited = "".join(rng.choices("abcé\U0001f9ec", k=rng.randint(3, 40)))
        for _ in range(edits := threshold.edits(len(line))):
            edited = add_typo(rng, edited)
        assert any(group_sizes_by_bucket([line, edited], threshold))
        line_sketch, edited_sketch = Lines([line, edited]).sketches()
        assert (
            np.bitwise_count(line_sketch ^ edited_sketch).sum()
            <= SKETCH_BITS_PER_EDIT * edits
        )


def test_hot_segment_key_is_split_across_tasks():
    # The order numbers are synthetic. Only the last shard has too few rows to detect a hot key.
    texts = [f"Thanks for your order number {n:012d}" for n in range(20_005)]
    sizes = group_sizes_by_bucket(
        texts, EditThreshold(2, 5, 10), shard_rows=2_000, buckets=50
    )
    assert max(max(bucket_sizes.values(), default=0) for bucket_sizes in sizes) <= 2_000
    assert max(sum(sizes, Counter()).values()) == len(texts)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 4])
def test_lines_within_threshold_share_a_rarest_gram_regardless_of_frequencies(
    max_edits,
):
    rng = random.Random(max_edits)
    for _ in range(1000):
        alphabet = rng.choice(["a", "ab", "abcdé\U0001f9ec"])
        line = edited = "".join(rng.choices(alphabet, k=rng.randint(1, 40)))
        for _ in range(max_edits):
            edited = add_typo(rng, edited)
        line_indices, grams = rarest_grams(
            [line, edited], lambda grams: grams % 5, max_edits
        )
        assert len(np.intersect1d(grams[line_indices == 0], grams[line_indices == 1]))


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    # The order codes are synthetic. The last 40 are copies of the first 40 with a typo.
    rng = random.Random(0)
    codes = [f"{rng.getrandbits(80):020x}" for _ in range(2000)]
    codes += [add_typo(rng, code) for code in codes[:40]]
    texts = [
        f"Thank you for your order, whose tracking code is {code}" for code in codes
    ]
    original_compare = line_dedup._compare
    pair_counts = []

    def compare_spy(assignments_df, *args):
        by_tile = assignments_df.where("is_visitor <> is_host").groupBy("tile")
        pair_counts_df = by_tile.agg(expr("count_if(is_visitor) * count_if(is_host)"))
        pair_counts.extend(count for _, count in pair_counts_df.collect())
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(line_dedup, "_compare", compare_spy)
    monkeypatch.setattr(key_groups, "HOT_ENTRIES", 500)
    emptied_rows = (
        dedup_lines(make_docs_df(spark, texts), block_lines=100)
        .where("text = ''")
        .collect()
    )
    matched_doc_ids = {
        row.doc_id: row.removed_lines[0].like_doc_id for row in emptied_rows
    }
    assert matched_doc_ids == {2000 + i: i for i in range(40)}
    assert 0 < sum(pair_counts) < 10 * len(texts)


@pytest.mark.parametrize("max_edits, block_lines", [(2, 1000), (3, 4)])
def test_dedup_matches_brute_force(spark, monkeypatch, max_edits, block_lines):
    monkeypatch.setattr(line_dedup, "_SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(line_dedup, "HOT_COPIES", block_lines // 2)
    rng = random.Random(max_edits)
    pool = [prose(rng, rng.randint(1, 5)) for _ in range(40)]
    pool += [f"page footer number {rng.randrange(10**5)}" for _ in range(30)]
    for _ in range(110):
        pool.append(add_typo(rng, add_typo(rng, rng.choice(pool))))
    texts = [
        "\n".join(rng.choices([*pool, "", " "], k=rng.randint(1, 6))) for _ in range(60)
    ]

    def bounded_distance(a, b):
        a, b = a.strip(), b.strip()
        limit = min(max_edits, max(len(a), len(b)) // 5)
        is_match = a and abs(len(a) - len(b)) <= limit and levenshtein(a, b) <= limit
        return levenshtein(a, b) if is_match else max_edits + 1

    result = dedup_lines(
        make_docs_df(spark, texts), max_edits, 5, block_lines=block_lines
    )
    seen, distances = [], set()
    for row in sorted(result.collect()):
        lines = texts[row.doc_id].split("\n")
        expected_lines = []
        for line in lines:
            if all(bounded_distance(line, earlier) > max_edits for earlier in seen):
                expected_lines.append(line)
            seen.append(line)
        assert row.text == "\n".join(expected_lines)
        for line_no, match_doc_id, match_line_no, edits in row.removed_lines:
            assert (match_doc_id, match_line_no) < (row.doc_id, line_no)
            assert (
                bounded_distance(
                    lines[line_no], texts[match_doc_id].split("\n")[match_line_no]
                )
                == edits
            )
            distances.add(edits)
    assert distances == set(range(max_edits + 1))


def test_edit_threshold_scales_with_line_length(spark):
    rng = random.Random(0)
    prefix, suffix = prose(rng, 30), prose(rng, 30)
    texts = [f"{prefix} winter {suffix}", f"{prefix} autumn {suffix}"]
    texts += ["It was a long and cold winter", "It was a long and cold autumn"]
    texts += [
        "Page 1",
        "Page 2",
        "Back to the top",
        "Back to the tap!",
        "Bak to the top",
    ]
    rows = sorted(dedup_lines(make_docs_df(spark, texts)).collect())
    assert [row.text for row in rows] == [texts[0], "", *texts[2:-1], ""]
    assert rows[1].removed_lines == [(0, 0, 0, levenshtein("winter", "autumn"))]


@pytest.mark.parametrize(
    "reach",
    [
        EditThreshold(2, 5, 10),
        EditThreshold(0, 10, 5),
        EditThreshold(3, 30, 4),
        EditThreshold(1, 2, 9),
    ],
)
def test_pairs_at_threshold_share_a_key_at_every_length(reach):
    rng = random.Random(0)
    for length in [*range(10, 420), 1000, 5000] * 3:
        line = edited = "".join(
            rng.choices(rng.choice(["ab", "abcdefé\U0001f9ec"]), k=length)
        )
        edits = reach.edits(length)
        edit_ops = rng.choice([[""], ["?"], ["", "?", "+"]])
        # Apply each edit to a different segment, so that only one segment stays intact.
        for segment in sorted(rng.sample(range(edits + 1), edits), reverse=True):
            pos = length * segment // (edits + 1) + 1
            op = rng.choice(edit_ops)
            edited = edited[:pos] + op + edited[pos + (op != "+") :]
        assert any(group_sizes_by_bucket([line, edited], reach))


def test_banded_distance_beyond_initial_band():
    line = prose(random.Random(0), 1000)[:4000]
    edited = "".join("?" if pos % 20 == 0 else char for pos, char in enumerate(line))
    assert banded_distances([(line, edited, 199), (line, edited, 200)]) == [
        TOO_FAR,
        200,
    ]


@pytest.mark.parametrize("block_lines, wave_chars", [(1000, 1 << 20), (3, 5000)])
def test_long_line_dedup_matches_brute_force(
    spark, monkeypatch, block_lines, wave_chars
):
    rng = random.Random(block_lines)
    lines = [prose(rng, count) for count in (8, 9, 10, 14, 20, 30, 45)]
    for _ in range(90):
        line = rng.choice(lines)
        for _ in range(rng.randint(1, len(line) // 12)):
            line = add_typo(rng, line).strip()
        lines.append(line)
    rng.shuffle(lines)

    monkeypatch.setattr(line_dedup, "WAVE_CHARS", wave_chars)
    rows = sorted(
        dedup_lines(make_docs_df(spark, lines), block_lines=block_lines).collect()
    )
    for row, line in zip(rows, lines, strict=True):
        cases = [
            (line, earlier, max(40, len(line), len(earlier)) // 20)
            for earlier in lines[: row.doc_id]
        ]
        is_first_occurrence = set(banded_distances(cases)) <= {TOO_FAR}
        assert row.text == (line if is_first_occurrence else "")
        for _, match_doc_id, _, edits in row.removed_lines:
            assert (
                match_doc_id < row.doc_id
                and levenshtein(line, lines[match_doc_id]) == edits
            )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = make_edge_case_docs_df(
        spark, doc="a", row="b", removed="c", removed_lines="d"
    )
    edited = (
        f"{EDGE_CASE_TEXTS[-1][:300_000]}?{EDGE_CASE_TEXTS[-1][300_000:]}\n\n x\r\nnew"
    )
    docs = docs.union(
        spark.createDataFrame([(30, edited, "a", "b", "c", "d")], docs.schema)
    )
    result = dedup_lines(docs)
    assert result.columns == docs.columns
    rows = result.collect()
    assert {(row.doc, row.row, row.removed) for row in rows} == {("a", "b", "c")}
    null_id_text = docs.where("doc_id IS NULL").first().text
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, null_id_text),
        (20, ""),
        (20, ""),
        (20, "other"),
    ]
    assert Counter(row[:2] for row in rows) == Counter([*expected, (30, "\nnew")])


def test_finds_pairs_with_one_intact_segment_at_every_length(spark):
    rng, texts = random.Random(0), []
    for length in [*range(10, 420), 1000, 5000]:
        line = edited = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=length))
        edits = EditThreshold(2, 5, 10).edits(length)
        edit_ops = rng.choice([[""], ["?"], ["", "?", "+"]])
        for segment in sorted(rng.sample(range(edits + 1), edits), reverse=True):
            pos = length * segment // (edits + 1) + 1
            op = rng.choice(edit_ops)
            edited = edited[:pos] + op + edited[pos + (op != "+") :]
        texts += rng.sample([line, edited], 2)
    retained_rows = (
        dedup_lines(make_docs_df(spark, texts)).where("text <> ''").collect()
    )
    assert sorted(row.doc_id for row in retained_rows) == list(range(0, len(texts), 2))


def test_hot_line_keeps_first_occurrence_when_first_document_is_duplicated(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "HOT_COPIES", 100)
    docs = spark.range(6_000, numPartitions=4).selectExpr(
        "id % 3000 doc_id", "'Home\\nHome' text"
    )
    retained_df = dedup_lines(docs).where("text <> ''").select("doc_id", "text")
    assert retained_df.collect() == [(0, "Home")] * 2


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(spark.createDataFrame([], DOC_SCHEMA)).collect() == []


def test_mixed_width_sketches_keep_pairs_at_threshold_and_drop_unrelated_lines():
    rng, threshold, lines = random.Random(0), EditThreshold(2, 5, 10), []
    for length in [*range(60, 460), 1000, 5000]:
        line, unrelated = (
            "".join(rng.choices("abcdefghijklmnopé", k=length)) for _ in range(2)
        )
        deletions = rng.sample(range(length), threshold.edits(length))
        lines += [
            line,
            "".join(c for pos, c in enumerate(line) if pos not in deletions),
            unrelated,
        ]
    indices = np.arange(len(lines))
    lengths = np.array([len(line) for line in lines])
    edits = threshold.edits(lengths)
    sketches = build_sketches(lines, compute_sketch_widths(edits))
    is_candidate = flag_match_candidates(
        indices // 3, lengths, edits, indices % 3 == 0, sketches
    )
    assert is_candidate.tolist() == (indices % 3 < 2).tolist()


def test_batched_or_skipped_group_filtering_finds_all_pairs(spark, monkeypatch):
    # Each line consists of four boilerplate phrases, and any two lines share at most one.
    rng = random.Random(0)
    phrases = [[f"{rng.getrandbits(160):040x}" for _ in range(17)] for _ in range(4)]
    coefficients = [(a, b) for a in range(17) for b in range(a + 1)]
    texts = [
        "".join(phrases[n][(a + n * b) % 17] for n in range(4)) for a, b in coefficients
    ]
    texts += [f"?{text[:70]}{text[72:]}" for text in texts[::5]]
    original_materialize = key_groups.materialize
    materialized_names = []

    def materialize_spy(df, name):
        materialized_names.append(name)
        return original_materialize(df, name)

    monkeypatch.setattr(key_groups, "materialize", materialize_spy)
    monkeypatch.setattr(key_groups, "TURN_BYTES", 1)
    monkeypatch.setattr(key_groups, "SIFTED_MEMBERS", 17)
    retained_rows = (
        dedup_lines(make_docs_df(spark, texts)).where("text <> ''").collect()
    )
    assert sorted(row.doc_id for row in retained_rows) == list(range(len(coefficients)))
    assert "turn" in materialized_names


def make_line_variants(rng, line, count, edit_counts):
    """Yield `count` variants of `line`, each with its own marker character at random positions.

    The number of substitutions in each variant is drawn from `edit_counts`.
    """
    for i in range(count):
        chars = list(line)
        for pos in rng.sample(range(len(line)), rng.choice(edit_counts)):
            chars[pos] = chr(0x4E00 + i)
        yield "".join(chars)


def test_sketches_distinguish_lines_with_different_repeated_words():
    lines = [
        f"the {'the ' * 20}{f'{word} ' * 60}end"
        for word in ("cat", "dog", "owl", "owl")
    ]
    lines[3] = lines[3].replace("owl", "awl", 5)
    lengths = np.array([len(line) for line in lines])
    edits = EditThreshold(2, 5, 10).edits(lengths)
    sketches = build_sketches(lines, compute_sketch_widths(edits))
    is_candidate = flag_match_candidates(
        np.zeros(4, int), lengths, edits, np.ones(4, bool), sketches
    )
    assert is_candidate.tolist() == [False, False, True, True]


@given(short_texts, short_texts, st.integers(1, 300))
@trials(max_examples=600, deadline=None, database=None)
def test_folded_sketch_bit_flips_per_edit_are_bounded_for_repetitive_text(
    text, edited, repeats
):
    sketches = build_sketches(
        [text * repeats, text * (repeats - 1) + edited], np.array([2, 4])
    )
    flipped_bits = np.bitwise_xor.reduce(sketches.view(np.uint64).reshape(3, 2))
    assert np.bitwise_count(flipped_bits).sum() <= SKETCH_BITS_PER_EDIT * levenshtein(
        text, edited
    )


def test_dense_cluster_writes_fewer_intermediate_rows_than_input_characters(
    spark, monkeypatch
):
    rng = random.Random(0)
    texts = list(make_line_variants(rng, prose(rng, 200)[:400].strip(), 250, [28]))
    texts += [add_typo(rng, text) for text in texts]
    original_parquet = DataFrameWriter.parquet
    row_counts = {}

    def parquet_spy(writer, path, **options):
        original_parquet(writer, path, **options)
        row_counts[path] = spark.read.parquet(path).count()

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    retained_rows = (
        dedup_lines(make_docs_df(spark, texts), block_lines=50)
        .where("text <> ''")
        .collect()
    )
    assert sorted(row.doc_id for row in retained_rows) == list(range(250))
    assert any(count for path, count in row_counts.items() if "/helped-" in path)
    assert max(row_counts.values()) < sum(map(len, texts))


def test_batched_cluster_comparison_finds_all_pairs_with_bounded_replication(
    spark, monkeypatch
):
    rng = random.Random(0)
    texts = list(
        make_line_variants(
            rng, "".join(rng.choices("abcdefgh", k=400)), 200, range(8, 25)
        )
    )
    original_compare = line_dedup._compare
    assignment_counts = []

    def compare_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.where("is_visitor <> is_host").count())
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(line_dedup, "_compare", compare_spy)
    monkeypatch.setattr(line_dedup, "TURN_CHARS", 1, raising=False)
    retained_rows = (
        dedup_lines(make_docs_df(spark, texts)).where("text <> ''").collect()
    )
    cases_by_line = (
        [(line, earlier, 20) for earlier in texts[:i]] for i, line in enumerate(texts)
    )
    expected_ids = [
        n
        for n, cases in enumerate(cases_by_line)
        if set(banded_distances(cases)) <= {TOO_FAR}
    ]
    assert sorted(row.doc_id for row in retained_rows) == expected_ids
    assert sum(assignment_counts) < 8 * len(texts)
    assert len(assignment_counts) > 2


def test_only_lines_that_share_a_segment_are_sketched(spark, monkeypatch):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcdefghijklmnop", k=200)) for _ in range(500)]
    texts += [f"{text}?" for text in texts[:10]]
    original_materialize = key_groups.materialize
    sketched_ids = []

    def materialize_spy(df, name):
        df = original_materialize(df, name)
        if name == "sketches":
            sketched_ids.extend(df.selectExpr("explode(ids)").collect())
        return df

    monkeypatch.setattr(key_groups, "materialize", materialize_spy)
    retained_rows = (
        dedup_lines(make_docs_df(spark, texts)).where("text <> ''").collect()
    )
    assert sorted(row.doc_id for row in retained_rows) == list(range(500))
    assert 20 <= len(sketched_ids) < 30
