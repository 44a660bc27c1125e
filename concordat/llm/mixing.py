"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

The mix is a series of shards, each with the same number of blocks, each block with the same number
of words. Blocks go to the sources with the highest quotients `target / (2 * allocated blocks + 1)`.
Increasing the total never reduces a source's allocation, so apportioning cumulatively over the
first `n` shards, for each `n`, gives every shard integer quotas without accumulating rounding error.

Each source fills its quotas from a stream of its documents, shuffled by seed, repeated up to the
epoch limit and split into blocks. At most one document per source is therefore partially sampled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from concordat.llm.steps import materialize_step
from concordat.operators.joins import join
from concordat.operators.ordering import number_rows
from concordat.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each source's documents are sorted in parallel, in slices of roughly this many rows.
SLICE_ROWS = 2_000


class MixConfig(NamedTuple):
    """Mix settings: sample `share` times the corpus word count, each text at most `max_epochs` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 32
    shard_blocks: int = 1 << 19
    seed: int = 0


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Return `(source, weight)`, repeating `cycle` over sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    numbered = number_rows(sources, [], ["is_null", "source"], "number")
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select("source", get(lit(list(cycle)), cycle_index).alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the sampling plan for each row of `docs (doc_id, source, text)`.

    Returns `doc_id`, `source`, the document's `size` in words, its source's `source_size` and
    `target`, the words `taken` including repeats, and the sampled `pieces`: `shard`, `epoch`,
    `first_word` and `words`.

    Targets are proportional to `weights (source, weight)` but capped at `max_epochs` times a
    source's size; the excess is redistributed. Null is treated as a regular source. Sources without
    a positive weight and null or empty texts contribute nothing. Duplicate rows count separately.
    Ties between quotients are broken by source name. Long texts are not truncated, other columns
    are ignored, and empty input gives empty output.
    """
    return materialize_step(
        docs.sparkSession, "mix", lambda: _build_plan(docs, weights, config)
    ).drop("draw")


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the rows sampled by `plan_mix`, with all columns, once for each time they are sampled.

    Texts are never split: a partially sampled document is included if at least half of it is
    sampled. Rows with the same id, source and text are treated as copies of an arbitrary one of them.
    """
    plan = materialize_step(
        docs.sparkSession, "mix", lambda: _build_plan(docs, weights, config)
    )
    by_key = plan.where("taken > 0").groupBy(struct("doc_id", "draw").alias("key"))
    copy_counts = by_key.agg(
        F.sum(expr("(2 * taken + size) DIV (2 * size)")).alias("copies")
    )
    join_key = struct("doc_id", _sampling_key(config.seed)).alias("key")
    unique_docs = docs.select(join_key, struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    sampled = unique_docs.join(copy_counts.where("copies > 0"), "key")
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def allocate_quotas(
    targets: DataFrame, num_blocks: int, shard_blocks: int
) -> DataFrame:
    """Apportion `num_blocks` among `targets (source, target)`, in shards of `shard_blocks`.

    Returns `shard`, `source`, the source's `quota` in that shard, and `held`, its cumulative block
    count up to and including that shard.
    """
    targets = targets.where("target > 0").select("source", "target")
    num_sources, total_target = targets.agg(count("*"), F.sum("target")).first()
    shards = explode(sequence(lit(0), lit(max(num_blocks - 1, 0) // shard_blocks)))
    cumulative_blocks = least(
        (col("shard").cast("long") + 1) * shard_blocks, lit(num_blocks)
    )

    def rounded_share(total: Column) -> Column:
        return floor(
            col("target") * greatest(total, lit(0)) / (total_target or 1) + 0.5
        )

    # Rounding error is at most half a block per source, so its shares of a slightly smaller and a
    # slightly larger total bound its allocation. Only quotients within those bounds need ranking.
    margin = num_sources / 2 + 1
    bounds = targets.withColumn("shard", shards).withColumns(
        {
            "sure": rounded_share(cumulative_blocks - margin),
            "most": rounded_share(cumulative_blocks + margin),
        }
    )
    remaining = bounds.groupBy("shard").agg(
        (F.max(cumulative_blocks) - F.sum("sure")).alias("left_over")
    )
    quotients = bounds.withColumn("held", explode(sequence("sure", "most")))
    quotients = quotients.withColumn(
        "descending", -col("target") / (2 * col("held") + 1)
    )
    quotients = number_rows(
        quotients, ["shard"], ["descending", "source", "held"], "place"
    )
    extra_blocks = count_if(col("place") <= col("left_over"))
    allocations = join(quotients, remaining, "shard").groupBy("shard", "source")
    allocations = allocations.agg((F.max("sure") + extra_blocks).alias("held"))
    previous_total = lag("held", default=0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return allocations.withColumn("quota", col("held") - previous_total)


def _sampling_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", "text").alias("draw")


def _join_on_source(
    left: DataFrame, right: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    return join(left, right, ["source", *keys], how, match_nulls=True)


def _build_plan(docs: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = materialize(
        docs.select("doc_id", "source", size, _sampling_key(config.seed)), "sized"
    )
    sources, total_words = _compute_source_targets(doc_sizes, weights, config)
    num_blocks = round(total_words / config.block_words)
    quotas = materialize(
        allocate_quotas(sources, num_blocks, config.shard_blocks), "quotas"
    )

    doc_offsets = _with_offsets(_join_on_source(doc_sizes, sources))
    doc_offsets = materialize(
        doc_offsets.withColumn("row", monotonically_increasing_id()), "placed"
    )
    pieces = _join_overlapping_quotas(
        doc_offsets, _join_on_source(quotas, sources), num_blocks, config
    )
    pieces_by_row = pieces.groupBy("row").agg(
        F.sum("words").alias("taken"),
        collect_list(struct("shard", "epoch", "first_word", "words")).alias("pieces"),
    )
    return doc_offsets.join(pieces_by_row, "row", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "source",
        "sort_array(coalesce(pieces, array())) AS pieces",
        "draw",
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each source's `documents`, `source_size` and `target`, and the sum of the targets."""
    weights = (
        weights.where("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sources = doc_sizes.groupBy("source").agg(
        count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources = materialize(
        _join_on_source(sources, weights, how="left").fillna({"weight": 0}), "sources"
    )
    weight = col("weight").cast("double")
    limit = col("source_size") * config.max_epochs
    # Water-filling: raise the words per unit of weight until no further source reaches its limit.
    words_per_weight = 0.0
    while True:
        is_capped = limit <= weight * words_per_weight
        budget, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size") * float(config.share),
            coalesce(F.sum(when(is_capped, limit)), lit(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or (
            budget - capped_words
        ) / uncapped_weight <= words_per_weight * (1 + 1e-12):
            targets = sources.withColumn(
                "target", least(limit, weight * words_per_weight)
            )
            return targets, capped_words + words_per_weight * (uncapped_weight or 0)
        words_per_weight = (budget - capped_words) / uncapped_weight


def _with_offsets(docs: DataFrame) -> DataFrame:
    """Add `offset`, the total word count of preceding rows in the same source, ordered by `draw`."""
    num_slices = ceil(col("documents") / SLICE_ROWS)
    docs = docs.withColumn("slice", floor((col("draw") / 2.0**64 + 0.5) * num_slices))

    def sum_preceding_sizes(partition_cols: list[str], order_cols: list[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    slice_sizes = docs.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    starts = slice_sizes.select(
        "source",
        "slice",
        sum_preceding_sizes(["source"], ["slice"]).alias("slice_start"),
    )
    offset_in_slice = sum_preceding_sizes(
        ["source", "slice"], ["draw", "doc_id", "size"]
    )
    return _join_on_source(docs, starts, "slice").withColumn(
        "offset", col("slice_start") + offset_in_slice
    )


def _join_overlapping_quotas(
    doc_offsets: DataFrame, quotas: DataFrame, num_blocks: int, config: MixConfig
) -> DataFrame:
    """Return the overlaps between document and quota ranges in each source's stream.

    The stream is split into bins roughly one quota wide, turning the range join into an equi-join.
    """
    num_shards = num_blocks // config.shard_blocks + 1
    bin_width = f"greatest(ceil(target / {num_shards}), {config.block_words})"

    def explode_bins(spans: DataFrame, start_col: str, stop_col: str) -> DataFrame:
        bins = expr(
            f"explode(sequence({start_col} DIV {bin_width}, ({stop_col} - 1) DIV {bin_width}))"
        )
        return spans.where(f"{start_col} < {stop_col}").withColumn("cell", bins)

    doc_spans = doc_offsets.withColumn(
        "epoch", explode(lit(list(range(config.max_epochs))))
    )
    doc_spans = doc_spans.withColumn("start", expr("epoch * source_size + offset"))
    doc_spans = explode_bins(
        doc_spans.withColumn("stop", expr("start + size")), "start", "stop"
    )
    quotas = quotas.withColumns(
        {
            "opens": (col("held") - col("quota")) * config.block_words,
            "closes": col("held") * config.block_words,
        }
    )
    quotas = explode_bins(quotas, "opens", "closes")
    quotas = quotas.select("source", "cell", "shard", "opens", "closes")
    candidates = _join_on_source(doc_spans, quotas, "cell").withColumn(
        "first", greatest("start", "opens")
    )
    return candidates.where(
        f"first < least(stop, closes) AND first DIV {bin_width} = cell"
    ).selectExpr(
        "row",
        "shard",
        "epoch",
        "first - start AS first_word",
        "least(stop, closes) - first AS words",
    )
