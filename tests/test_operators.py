"""Tests for the table operators against brute-force results on small random inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from concordat.operators import joins, keys, ordering
from concordat.operators.components import connected_components
from concordat.operators.containment import match_prefix_and_infix
from concordat.operators.edit_distance import match_within_two_edits
from concordat.operators.paths import (
    filter_to_subtree,
    find_descendants,
    resolve_pointer_chains,
    shortest_paths,
)
from concordat.operators.sieve import apply_bloom_filter
from concordat.operators.trigrams import find_similar_texts
from concordat.storage.scratch import materialize, scratch_scope
from tests.support import (
    assert_rows,
    row_multiset,
    get_executed_plan,
    count_shuffled_rows,
    started_jobs,
)


def words(rng, count, lengths, alphabet="abä.\U0001f600"):
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(count)}
    )


def mutate(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "a", "z"]) + text[pos + rng.randrange(2) :]
    return text


def column(spark, name, texts):
    return spark.createDataFrame([(text,) for text in texts], f"{name} string")


def test_null_keys_match_only_when_match_nulls_is_set(spark):
    left = column(spark, "k", ["a", "b", None])
    right = column(spark, "k", ["a", None])
    assert_rows(joins.join(left, right, "k"), [("a",)])
    assert_rows(joins.join(left, right, "k", match_nulls=True), [("a",), (None,)])
    assert_rows(joins.anti_join(left, right, "k"), [("b",), (None,)])
    assert_rows(
        joins.outer_join(left, right, "k"),
        [("a", "both"), ("b", "left_only"), (None, "left_only"), (None, "right_only")],
    )


def test_join_triggers_aqe_skew_split_when_native_join_does_not(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(90_000, numPartitions=8)
    df = df.selectExpr("if(id % 3 = 0, 0, id) AS k", "sha(string(id))")
    key_counts = df.groupBy("k").count()
    native_join = df.join(key_counts, "k", "left")
    skew_join = joins.join(df, key_counts, "k", "left")
    assert row_multiset(native_join) == row_multiset(skew_join)
    assert "skew=true" not in get_executed_plan(native_join)
    assert "skew=true" in get_executed_plan(skew_join)


def test_salted_join_matches_native_join(spark):
    left = spark.range(30).selectExpr("least(id, 3) AS k", "id AS l")
    right = spark.range(1, 40).selectExpr("least(id, 3) AS k", "id AS r")
    assert row_multiset(
        joins.salted_join(left, right, "k", block_size=4)
    ) == row_multiset(left.join(right, "k"))


def test_duplicate_key_check_treats_nulls_as_equal(spark):
    df = column(spark, "k", ["once", "twice", "twice", None, None])
    assert_rows(keys.find_rows_with_duplicate_key(df, "k"), [("twice",), (None,)] * 2)


@pytest.mark.parametrize(
    ("group", "max_group_rows"), [(["k"], 10_000), (["k"], 10), ([], 10)]
)
def test_row_numbers_match_with_and_without_group_splitting(
    spark, settings, group, max_group_rows
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    choice = random.Random(1).choice
    rows = [
        (
            choice(["hot", None, f"k{n % 40}"]),
            choice([None, 1, 2]),
            n,
            choice([None, "v"]),
        )
        for n in range(600)
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] or 0, row[2])):
        groups[row[0] if group else None].append(row)
    expected = [
        (*row, index + 1, *(group_rows[index - 1][2:] if index else (None, None)))
        for group_rows in groups.values()
        for index, row in enumerate(group_rows)
    ]
    df = spark.createDataFrame(rows, "k string, a int, b int, v string")
    numbered = ordering.number_rows(
        df, group, ["a", "b"], "n", ["b", "v"], max_group_rows
    )
    assert_rows(numbered, expected)


def test_top_n_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).withColumn("k", col("id") % 2)
    top_rows = ordering.top_n_per_group(df, ["k"], ["id"], 2, "n")
    assert_rows(top_rows, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_rows)


def test_sampling_depends_on_seed_not_partitioning(spark):
    df = spark.range(502).withColumn("k", when(col("id") < 500, "large"))
    sample = row_multiset(ordering.sample_groups(df, ["k"], ["id"], 3, seed=1))
    ranks_and_sizes = sorted((rank, size) for _, _, rank, size in sample)
    assert ranks_and_sizes == [(1, 2), (1, 500), (2, 2), (2, 500), (3, 500)]
    assert sample == row_multiset(
        ordering.sample_groups(df.repartition(5), ["k"], ["id"], 3, seed=1)
    )
    assert sample != row_multiset(ordering.sample_groups(df, ["k"], ["id"], 3, seed=2))


def test_shortest_paths_in_deep_hierarchy_with_cycles(spark):
    edges = [*((n, n + 1) for n in range(40)), (30, 10), (5, 5), (2, 9), (2, 9)]
    expected = []
    for source in range(41):
        visited, frontier, depth = {source}, {source}, 0
        while frontier := {b for a, b in edges if a in frontier} - visited:
            visited, depth = visited | frontier, depth + 1
            expected += [(source, target, depth) for target in frontier]
    assert_rows(
        shortest_paths(spark.createDataFrame(edges, "source int, target int")), expected
    )


def test_pointer_chains_are_classified_as_resolved_dangling_or_cyclic(spark):
    chain = [(n, n - 1) for n in range(1, 140)]
    edge_cases = [
        (0, None),
        (200, 200),
        (201, 202),
        (202, 201),
        (203, 201),
        (300, 999),
        (301, 300),
    ]
    assert_rows(
        resolve_pointer_chains(
            spark.createDataFrame(chain + edge_cases, "node long, target long")
        ),
        [
            *((n, "resolved", 0, n) for n, _ in chain),
            *((n, "cycle", None, None) for n in (200, 201, 202, 203)),
            *((n, "dangling", None, None) for n in (300, 301)),
        ],
    )


@pytest.mark.parametrize("chunk_size", [20, 100_000])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, settings, chunk_size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(150)] + [(200, n) for n in range(200, 300)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(90)]
    expected = {n: frozenset([n]) for n in range(500)}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected.update(dict.fromkeys(merged, merged))

    nodes_df = spark.range(500).toDF("node")
    edges_df = spark.createDataFrame(edges, "a long, b long")
    actual = defaultdict(list)
    for node, component in connected_components(
        nodes_df, edges_df, chunk_size
    ).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )


def test_prefix_and_infix_matching_finds_all_matches(spark):
    rng = random.Random(3)
    texts = [*words(rng, 80, range(12)), "b" * 200 + "aä"]
    prefixes = [*words(rng, 15, range(4)), "b" * 150, "b" * 149 + "a"]
    patterns = [
        (prefix, infix) for prefix in prefixes for infix in words(rng, 8, range(4))
    ]
    patterns_df = spark.createDataFrame(patterns, "prefix string, infix string")
    assert_rows(
        match_prefix_and_infix(column(spark, "text", texts), "text", patterns_df),
        [
            (t, p, i)
            for t in texts
            for p, i in patterns
            if t.startswith(p) and i in t[len(p) :]
        ],
    )


def edit_distance(left, right):
    prev_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        row = [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
        prev_row = row
    return prev_row[-1]


def test_finds_all_pairs_within_two_edits(spark):
    rng = random.Random(4)
    candidates = words(rng, 90, [*range(20), 33])
    queries = sorted(
        {
            mutate(rng, text, num_edits)
            for text in candidates
            for num_edits in (0, 1, 2, 2, 2, 3)
        }
    )
    distances = ((a, b, edit_distance(a, b)) for a in queries for b in candidates)
    assert_rows(
        match_within_two_edits(
            column(spark, "wanted", queries), column(spark, "known", candidates)
        ),
        [pair for pair in distances if pair[2] <= 2],
    )


def test_similarity_search_has_high_recall_regardless_of_bucket_size_threshold(spark):
    rng = random.Random(5)
    names = [
        f"aldbert von {name}"
        for name in words(rng, 150, range(3, 16), "abcdefgh\U0001f600")
    ]
    texts = sorted({"", "ab", *names, *(mutate(rng, name, 1) for name in names)})
    trigrams = {text: {text[n : n + 3] for n in range(len(text) - 2)} for text in texts}
    expected = {
        (a, b, f"{similarity:.9f}")
        for a, b in combinations(filter(trigrams.get, texts), 2)
        if (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= 0.7
    }
    actual = row_multiset(
        find_similar_texts(column(spark, "text", texts), 0.7, crowded=10_000)
    )
    assert set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected) > 100
    assert actual == row_multiset(
        find_similar_texts(column(spark, "text", texts), 0.7, crowded=1)
    )


def test_skew_safe_join_matches_native_join_with_and_without_hot_keys(spark):
    rng = random.Random(0)
    keys = [None, "hot", "hot", "hot", *"abcdefghijklmnopqrstuvwxyz"]
    left, right = (
        [(rng.choice(keys), rng.randrange(40)) for _ in range(120)] for _ in range(2)
    )
    right += [("only right", 1)] * 20
    inputs = spark.createDataFrame(left, "k string, a int"), spark.createDataFrame(
        right, ["k", "b"]
    )
    expected = [
        (k, a, b) for k, a in left for right_key, b in right if k and k == right_key
    ]
    for block_size in (4, 500):
        assert_rows(joins.skew_safe_join(*inputs, "k", block_size=block_size), expected)
    # With block_size=1, many of a key's salt buckets are empty and must not yield unmatched rows.
    left_joined = joins.skew_safe_join(*inputs, "k", how="left", block_size=1)
    assert row_multiset(left_joined) == row_multiset(
        inputs[0].join(inputs[1], "k", "left")
    )


def test_skew_safe_join_is_lazy_and_reuses_right_side_shuffle(spark):
    left = spark.range(300).selectExpr("least(id, 50) AS k", "id AS a")
    right = (
        spark.range(999)
        .selectExpr("least(id, 50) AS k", "nullif(id % 400, 7) AS b")
        .distinct()
    )
    with started_jobs(spark) as jobs:
        joined = joins.skew_safe_join(left, right, "k").where("a <> b")
    assert jobs == []
    assert row_multiset(joined) == row_multiset(left.join(right, "k").where("a <> b"))
    assert (
        get_executed_plan(joined).split("Initial Plan")[0].count("Range (0, 999") == 1
    )


@pytest.mark.parametrize(
    ("key", "sizes"), [("0", (9_000, 1)), ("0", (1, 9_000)), ("NULL", (9_000, 1))]
)
def test_skew_safe_join_spreads_one_sided_hot_key_across_partitions(spark, key, sizes):
    left, right = (
        spark.range(size).selectExpr(f"string({key})", "id") for size in sizes
    )
    joined = joins.skew_safe_join(
        left.toDF("k", "a"), right.toDF("k", "b"), "k", how="left"
    )
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9_000 and max(partition_sizes) < 3_000


@pytest.mark.parametrize(
    ("words", "most_strangers"), [(1 << 20, 0), (256, 1_000), (1, 99_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_strangers):
    df = spark.range(100_000)
    lookup = spark.range(0, 100_000, 100).selectExpr("int(id) AS id")
    filtered = apply_bloom_filter(df, lookup, "id", words)
    counts = Counter(
        row_id % 100 == 0 for (row_id,) in row_multiset(filtered).elements()
    )
    assert counts[True] == 1_000 and counts[False] <= most_strangers
    assert "hashpartitioning(id" not in get_executed_plan(filtered)


def test_lookup_keys_are_computed_once_for_bloom_filter_and_join(spark):
    lookup = (
        spark.range(999)
        .selectExpr("nullif(id % 9, 3) AS k", "id % 2 AS flag")
        .distinct()
    )
    joined = joins.join(
        apply_bloom_filter(spark.range(50).toDF("k"), lookup, "k"), lookup, "k"
    )
    assert row_multiset(joined).total() == 16
    assert (
        get_executed_plan(joined).split("Initial Plan")[0].count("Range (0, 999") == 1
    )


@pytest.mark.parametrize(("chunk_edges", "most_tables"), [(1_000_000, 1), (3_000, 2)])
def test_find_descendants_writes_each_node_of_deep_chain_once(
    spark, chunk_edges, most_tables
):
    chain = [(f"c{n + 1}", f"c{n}") for n in range(2_000)] + [("c0", "c2000")]
    edge_rows = chain + [(f"leaf{n}", f"c{n % 7}") for n in range(5_000)]
    random.Random(0).shuffle(edge_rows)
    edges = materialize(
        spark.createDataFrame(edge_rows, "source string, target string"), "edges"
    )
    with scratch_scope(spark):
        nodes, count = find_descendants(edges, "c0", chunk_edges=chunk_edges)
        assert_rows(nodes, [(source,) for source, _ in edge_rows])
        written = spark.read.parquet(
            nodes.inputFiles()[0].rsplit("/", 2)[0] + "/reached-*"
        )
        assert written.count() == count - 1 == 7_000
        assert (
            len({file.rsplit("/", 1)[0] for file in written.inputFiles()})
            <= most_tables
        )


@pytest.mark.parametrize("branches", ["a", "ab"])
def test_find_descendants_needs_few_iterations_for_deep_chunked_hierarchy(
    spark, settings, branches
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    branch_nodes = [(f"{branch}{n}", n) for n in range(40) for branch in branches]
    subtree_edges = [
        edge
        for node, n in branch_nodes
        for edge in [(node, f"c{n}"), (f"c{n + 1}", node)]
    ]
    unrelated_edges = [(f"ring{n}", f"ring{(n + 1) % 7}") for n in range(7)] + [
        ("c9", "ring0"),
        ("x", "x"),
    ]
    edge_rows = [
        *subtree_edges,
        *unrelated_edges,
        ("c0", "c40"),
        ("c5", "c5"),
        *subtree_edges[:9],
    ]
    random.Random(0).shuffle(edge_rows)
    edges = materialize(
        spark.createDataFrame(edge_rows, "source string, target string"), "edges"
    )
    nodes, count = find_descendants(edges, "c0", chunk_edges=20)
    assert_rows(nodes, [(node,) for node in {"c0", *dict(subtree_edges)}])
    assert count == 41 + len(branch_nodes)
    assert len({file.rsplit("/", 1)[0] for file in nodes.inputFiles()}) <= 9


def test_descendants_are_found_across_many_chunks(spark):
    rng = random.Random(3)
    edge_rows = [
        (f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(450)
    ]
    reachable = {"n0"}
    for _ in range(150):
        reachable |= {source for source, target in edge_rows if target in reachable}
    edges = spark.createDataFrame(
        [*edge_rows, (None, "n0"), ("n1", None)], ["source", "target"]
    )
    nodes, count = find_descendants(materialize(edges, "edges"), "n0", chunk_edges=100)
    assert_rows(nodes, [(node,) for node in reachable])
    assert 100 < count == len(reachable) < 150


@pytest.mark.parametrize("max_listed", [3, 1_000])
def test_subtree_filter_reaches_any_depth_without_materializing_unrelated_nodes(
    spark, max_listed
):
    subtree_edges = [(f"c{n + 1}", f"c{n}") for n in range(9)] + [
        ("c3", "c8"),
        ("c0", "c5"),
        ("c0", "up"),
    ]
    unrelated_edges = [(f"x{n + 1}", f"x{n}") for n in range(2_000)]
    edges = spark.createDataFrame(
        subtree_edges + unrelated_edges, "source string, target string"
    )
    edges = materialize(edges, "edges")
    with scratch_scope(spark):
        subtree = filter_to_subtree(
            edges.selectExpr("source AS node"), "node", edges, "c0", max_listed
        )
        subtree = materialize(subtree.distinct(), "found")
        assert_rows(subtree, [(f"c{n}",) for n in range(10)])
        scratch_dir = subtree.inputFiles()[0].rsplit("/", 2)[0]
        assert spark.read.parquet(f"{scratch_dir}/*").where("node LIKE 'x%'").isEmpty()


def test_false_positive_candidate_pairs_are_not_shuffled(spark):
    # The synthetic names share a common prefix that makes up about half of each name.
    rng = random.Random(0)
    names = [f"Hildebrand von {rng.getrandbits(48):012x}" for _ in range(2_000)]
    similar = find_similar_texts(column(spark, "text", [*names, f"{names[0]}s"]), 0.7)
    assert count_shuffled_rows(similar) < 5 * len(names)
    assert_rows(similar.drop("similarity"), [(names[0], f"{names[0]}s")])


def test_unmatched_substrings_are_not_shuffled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = spark.range(1_000).selectExpr(
        "'Propst an der Alten Abtei Am Anger ' || id AS text"
    )
    pattern_rows = [("Propst", place) for place in ("Anger 999", "Aachen", "Augsburg")]
    patterns = spark.createDataFrame(pattern_rows, ["prefix", "infix"])
    matched = match_prefix_and_infix(texts, "text", patterns)
    assert count_shuffled_rows(matched) < 1_100
    assert_rows(matched.select("infix"), [("Anger 999",)])


def test_join_sorts_string_keys_by_hash_and_matches_int_to_long(spark):
    left = spark.createDataFrame(
        [("CAT-Pers-1", 1), (None, 2), ("other", 1)], "k string, n int"
    )
    right = spark.createDataFrame([("CAT-Pers-1", 1), (None, 2)], "k string, n long")
    joined = joins.join(left.hint("merge"), right, ["k", "n"], match_nulls=True)
    assert get_executed_plan(joined).count("Sort [xxhash64(") == 2
    assert_rows(joined, [("CAT-Pers-1", 1), (None, 2)])
