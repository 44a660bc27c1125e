import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from concordat.llm.mixing import (
    SLICE_ROWS,
    MixConfig,
    allocate_quotas,
    cyclic_weights,
    mix_documents,
    plan_mix,
)

DOC_SCHEMA = "doc_id long, source string, text string"
WEIGHT_SCHEMA = "source string, weight double"


def test_quotas_match_sequential_block_allocation(spark):
    targets = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 23.0, "e": 0.7, "f": 0.0, "g": 8.0}
    allocated, expected = Counter(), Counter()
    for block in range(103):
        selected_source = max(
            targets, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[selected_source] += 1
        expected[block // 10, selected_source] += 1
    targets_df = spark.createDataFrame(
        list(targets.items()), "source string, target double"
    )
    quotas = {
        (row.shard, row.source): row.quota
        for row in allocate_quotas(targets_df, 103, 10).collect()
    }
    assert Counter(quotas) == expected


def test_mix_with_skewed_source_meets_targets_with_balanced_shards(spark):
    rng = random.Random(0)
    doc_counts = {
        "B": 2 * SLICE_ROWS + 100,
        "a": 30,
        "c": 700,
        "d": 260,
        "é": 900,
        None: 400,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(i, source, "w\t" * rng.randint(0, 9)) for i, source in enumerate(sources)]
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    config = MixConfig(block_words=8, shard_blocks=500)
    plan = plan_mix(docs, cyclic_weights(docs), config).collect()

    source_sizes = Counter()
    sampled_words = Counter()
    shard_sizes = Counter()
    word_offsets = defaultdict(list)
    for row in plan:
        assert row.size == rows[row.doc_id][2].count("w")
        assert row.taken == sum(piece.words for piece in row.pieces) <= 3 * row.size
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        for shard, epoch, first_word, word_count in row.pieces:
            shard_sizes[shard] += word_count
            word_offsets[row.doc_id, epoch] += range(
                first_word, first_word + word_count
            )
    assert all(
        offsets == list(range(len(offsets))) for offsets in word_offsets.values()
    )
    assert all(
        4000 - 3 * 8 <= shard_sizes[shard] <= 4000 for shard in range(max(shard_sizes))
    )

    capped_targets = {source: 3 * source_sizes[source] for source in ("a", None, "c")}
    words_per_weight = (source_sizes.total() - sum(capped_targets.values())) / 4
    targets = capped_targets | {
        "B": words_per_weight,
        "d": words_per_weight,
        "é": 2 * words_per_weight,
    }
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plan} == source_sizes
    assert sampled_words == pytest.approx(targets, abs=8)

    repartitioned_plan = plan_mix(
        docs.repartition(3), cyclic_weights(docs), config
    ).collect()
    assert sorted(repartitioned_plan) == sorted(plan)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "wanted", "long " * 100_000),
        (2, "wanted", "twice here"),
        (2, "wanted", "twice here"),
        (None, None, "no id at all"),
        (3, "wanted", None),
        (4, "blank", " "),
        (5, "unweighted", "filler " * 300_000),
    ]
    colliding_columns = {
        name: lit(name) for name in ("size", "row", "key", "copies", "draw")
    }
    docs = spark.createDataFrame(rows, DOC_SCHEMA).withColumns(colliding_columns)
    weights = spark.createDataFrame(
        [("wanted", 1.0), (None, 1.0), ("blank", 5.0)], WEIGHT_SCHEMA
    )
    mixed = mix_documents(docs, weights, MixConfig(block_words=1))
    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter(
        (*row, *colliding_columns) for row in rows[:4] * 3
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", None), (2, None, "")]])
def test_input_without_words_samples_nothing(spark, rows):
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    plan = plan_mix(docs, cyclic_weights(docs)).collect()
    assert sorted(row[:5] for row in plan) == [(row[0], 0, 0, 0.0, 0) for row in rows]
