"""Remove lines that are exact or near duplicates, by edit distance, of an earlier line."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from concordat.llm.batches import (
    counted,
    offsets,
    find_run_boundaries,
    iter_runs,
    iter_text_slices,
    encode_utf8,
)
from concordat.llm.corpus_counts import (
    CountLookup,
    document_key,
    map_with_corpus_counts,
)
from concordat.llm.edit_distance import Lines, find_first_matches
from concordat.llm.key_groups import build_key_groups
from concordat.llm.segments import (
    EditThreshold,
    distinct_grams,
    line_keys,
    rarest_grams,
)
from concordat.llm.steps import materialize_step
from concordat.operators.joins import (
    flag_key_exists,
    semi_join,
    join,
    join_without_broadcast,
    union_by_name,
)
from concordat.operators.sieve import apply_bloom_filter
from concordat.storage.scratch import materialize, scratch_path, scratch_scope, store

# Lines that share an index key are compared in blocks of about this many; fewer if they are long.
BLOCK_LINES = 1_000
_LONG_LINE_CHARS = 1_000

# A group with more lines than this may be a cluster of near duplicates.
_SMALL_GROUP_SIZE = 10

# Index keys take more space than their lines, so a large corpus is indexed one length range at a
# time. With this many ranges, each one's keys need about as much scratch space as the compressed
# corpus.
WAVE_CHARS = 64 << 20
_MAX_LENGTH_RANGES = 4

# Parquet readers skip whole pages, so small pages avoid reading lines from other length ranges.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 1_000,
    "parquet.enable.dictionary": False,
}

# The stored lines share disk space first with their own shuffle files, then with each range's keys.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

# Text is shuffled to tiles in passes, capped at the greater of this and the largest length range.
TURN_CHARS = 256 << 20
_TILE_ROW_OVERHEAD_CHARS = 64

# Lines with about this many duplicates are hot keys. A limited number are detected from a sample.
HOT_COPIES = 5_000
_MAX_HOT_LINES = 10_000
_SAMPLE_SHARE = 0.005

_MEMBER_COLUMNS = "id", "rank", "length", "is_settled", "home"

_SLICE_BYTES = 2 << 20
_COMPARED_BYTES = 12 << 20
_TASK_CHARS = 8 << 20


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    chars_per_edit: int = 10,
    into: str = "removed_lines",
    block_lines: int = BLOCK_LINES,
    edit_percent: int = 5,
    copy_percent: int | None = None,
) -> DataFrame:
    """Remove from each row's `text` the lines that match an earlier line in the corpus.

    Text is split on line feeds, and whole lines are compared with surrounding whitespace stripped.
    Two lines match if their edit distance is within the threshold: one edit per `chars_per_edit`
    characters of the longer line, up to `max_edits`, or `edit_percent` of its length if that is
    greater. Lines are ordered by `doc_id` (nulls first, ties broken by a hash of the text), then by
    line number. No two remaining lines match each other.

    The `into` column lists each removal: its zero-based `line_no`, the `like_doc_id` and
    `like_line_no` of an earlier match, and the edit `distance`. `block_lines` can affect which match
    is reported, but not which lines are removed. An existing `into` column is replaced. Blank lines
    and null texts are preserved, and empty input produces empty output. Rows with the same `doc_id`
    and `text` count as one document, and each gets its result.

    Set `copy_percent` to avoid leaving fragments of near-duplicate documents: a text is emptied if
    the lines it duplicates from one earlier document exceed that percentage of the characters in
    each of the two.
    """
    if max_edits < 0 or chars_per_edit < 2:
        raise ValueError(
            "Lines must be longer than their edits to be cut into segments"
        )
    if not 0 <= edit_percent < 100:
        raise ValueError("edit_percent must be at least 0 and below 100")
    reach = EditThreshold(max_edits, edit_percent, chars_per_edit)
    build_removals = partial(
        _find_lines_to_remove, docs, reach, block_lines, copy_percent
    )
    removals = materialize_step(docs.sparkSession, "removals", build_removals)
    rows = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    removed = coalesce("removed", array())
    text = _remove_lines(col("row.text"), removed["line_no"])
    text = when(col("is_copy"), "").otherwise(text)
    row = col("row").withField("text", text).withField(f"`{into}`", removed)
    return join(rows, removals, "doc", "left").select(row.alias("row")).select("row.*")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    # Wrap in a single-element array so the text is split once instead of once per line.
    filtered_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(size(line_numbers) > 0, filtered_text).otherwise(text)


def _find_lines_to_remove(
    docs: DataFrame, reach: EditThreshold, block_lines: int, copy_percent: int | None
) -> DataFrame:
    """Return the `removed` lines and the `is_copy` flag for each `doc` that has duplicate lines."""
    exact_matches, candidates, texts, max_range_chars = _prefilter_lines(docs, reach)
    turn_chars = max(max_range_chars, TURN_CHARS)
    find_matches = partial(
        _find_earlier_matches, candidates, texts, reach, block_lines, turn_chars
    )
    near_matches = materialize_step(docs.sparkSession, "partners", find_matches)
    near_matches = join(
        near_matches, candidates.select("rank", "place", "length"), "rank"
    )
    near_matches = join(
        near_matches,
        candidates.selectExpr("rank AS partner", "place AS first"),
        "partner",
    )
    matches = exact_matches.union(near_matches.select(exact_matches.columns)).where(
        "place <> first"
    )
    matches = matches.withColumn("doc", col("place.doc"))
    removal = struct(
        "place.line_no",
        col("first.doc.doc_id").alias("like_doc_id"),
        col("first.line_no").alias("like_line_no"),
        "distance",
    )
    removals = matches.groupBy("doc").agg(
        sort_array(collect_set(removal)).alias("removed")
    )
    if copy_percent is None:
        return removals.withColumn("is_copy", lit(False))
    cross_doc_matches = (
        matches.withColumn("origin", col("first.doc")).where("doc <> origin").distinct()
    )
    overlap = expr(
        "100 * sum(length) / max(greatest(place.doc_chars, first.doc_chars)) AS share"
    )
    duplicate_docs = (
        cross_doc_matches.groupBy("doc", "origin")
        .agg(overlap)
        .where(col("share") > copy_percent)
    )
    return flag_key_exists(removals, duplicate_docs, "doc", into="is_copy")


def _prefilter_lines(
    docs: DataFrame, reach: EditThreshold
) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Find exact duplicate lines and near-duplicate candidates.

    Returns the exact duplicates, the candidates from `build_key_groups` ranked in corpus order,
    their texts, and the character count of the largest length range. Only these three tables are
    retained, which frees the scratch space used by the full set of corpus lines.
    """
    spark = docs.sparkSession
    paths = [scratch_path(spark, name) for name in ("equal", "suspects", "texts")]
    with scratch_scope(spark):
        options = _SMALL_PAGE_OPTIONS | _COMPRESSION_OPTIONS
        lines = store(
            _mark_exact_duplicates(docs), scratch_path(spark, "lines"), **options
        )
        exact_matches = lines.where("id IS NULL").selectExpr(
            "place", "first", "0 AS distance", "length"
        )
        lines = lines.where("id IS NOT NULL")
        length_ranges = list(_iter_length_ranges(lines, reach))
        key_fn = partial(line_keys, reach=reach)
        groups = materialize(
            build_key_groups(length_ranges, key_fn, reach.edits), "groups"
        )
        texts = store(apply_bloom_filter(lines, groups, "id").drop("first"), paths[2])
        sorted_lines = texts.drop("line").orderBy("place.doc.doc_id", "place")
        ranked = materialize(
            sorted_lines.withColumn("rank", monotonically_increasing_id()), "ranks"
        )
        candidates = join_without_broadcast(ranked, groups, "id")
        max_range_chars = max(chars for _, chars in length_ranges)
        return (
            store(exact_matches, paths[0]),
            store(candidates, paths[1]),
            texts,
            max_range_chars,
        )


def _mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return all lines, setting `first` on exact duplicates and `id` and `line` on the rest.

    `first` is the location of the first occurrence. To avoid skew, hot lines detected by sampling
    are deduplicated only within each input partition. The edit-distance join finds their remaining
    duplicates.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    counts = (
        _explode_lines(docs.sample(_SAMPLE_SHARE, seed=0).coalesce(parallelism))
        .groupBy("digest")
        .count()
    )
    hot_keys = counts.where(col("count") >= HOT_COPIES * _SAMPLE_SHARE)
    hot_keys = materialize(
        hot_keys.orderBy(desc("count"), "digest").limit(_MAX_HOT_LINES), "hot_lines"
    )
    lines = _explode_lines(docs).withColumn("partition", spark_partition_id())
    lines = lines.join(broadcast(hot_keys), "digest", "left")
    # This key has few ties, so it sorts quickly. It also orders every file by line length, so
    # scanning one length range reads few lines outside it.
    sort_key = "shiftleft(bigint(length), 32) + hash(digest) AS number"
    lines = lines.selectExpr(
        "*", sort_key, "IF(count IS NULL, NULL, partition) AS salt"
    )
    window = "OVER (PARTITION BY number, digest, salt ORDER BY place ROWS UNBOUNDED PRECEDING)"
    first_occurrence = expr(
        f"IF(row_number() {window} > 1, first(place) {window}, NULL)"
    )
    return lines.withColumn("first", first_occurrence).selectExpr(
        "IF(first IS NULL, monotonically_increasing_id(), NULL) AS id",
        "place",
        "first",
        "length",
        "IF(first IS NULL, line, NULL) AS line",
    )


def _iter_length_ranges(
    lines: DataFrame, reach: EditThreshold
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the lines and the total character count of each length range.

    Ranges overlap so that every matching pair falls within at least one range.
    """
    histogram = sorted(lines.groupBy("length").agg(F.sum("length")).collect())
    lengths, chars = np.array(histogram or [(0, 0)]).T
    chars_per_range = max(WAVE_CHARS, chars.sum() // _MAX_LENGTH_RANGES + 1)
    for start, stop in iter_runs(np.cumsum(chars) // chars_per_range):
        max_length = reach.longest_partner(int(lengths[stop - 1]))
        range_lines = lines.where(
            col("length").between(int(lengths[start]), max_length)
        )
        stop = lengths.searchsorted(max_length, "right")
        yield range_lines.selectExpr("id", "line AS text"), int(chars[start:stop].sum())


def _find_earlier_matches(
    lines: DataFrame,
    texts: DataFrame,
    reach: EditThreshold,
    block_lines: int,
    turn_chars: int,
) -> DataFrame:
    """Return `(rank, partner, distance)` for each distinct line that matches an earlier one.

    Lines in a large bucket (`home`) are first compared within a single block of it, which resolves
    a cluster of near duplicates at almost linear cost. Unresolved lines then probe all their groups.
    `is_visitor` marks these probes, and `is_host` marks the targets they are compared against.
    """
    clustered_lines = lines.where(
        col("home_size") > min(_SMALL_GROUP_SIZE, block_lines)
    )
    assignments = join(
        clustered_lines, _count_blocks(clustered_lines, block_lines, "blocks"), "home"
    ).selectExpr(
        "xxhash64(home, pmod(xxhash64(rank), blocks)) AS tile",
        "id",
        "rank",
        "true AS is_visitor",
        "true AS is_host",
    )
    chars = clustered_lines.agg(F.sum("length")).first()[0] or 0
    matches = materialize(
        _compare(
            assignments, apply_bloom_filter(texts, clustered_lines, "id"), reach, chars
        ),
        "found",
    )
    members = flag_key_exists(lines, matches, "rank", into="is_settled")
    members = members.selectExpr(
        *_MEMBER_COLUMNS, "size(groups) AS keys", "inline(groups)"
    )
    groups = materialize(_find_unresolved_groups(members), "open")
    skewed_groups = groups.where(col("size") > block_lines)
    if not skewed_groups.isEmpty():
        rekey = partial(_rekey_skewed_groups, members, skewed_groups, texts, reach)
        members = materialize_step(lines.sparkSession, "entries", rekey)
        groups = materialize(_find_unresolved_groups(members), "narrowed")

    # Shuffle each line once per bucket, even if several of its groups share that bucket.
    bucket_lines = join_without_broadcast(members.drop("home"), groups, "key").where(
        "rank <= latest"
    )
    bucket_lines = bucket_lines.groupBy("home", "id", "rank", "length").agg(
        expr("any(NOT is_settled AND rank > earliest) AS is_visitor"),
        expr("any(rank < latest) AS is_host"),
    )
    bucket_lines = materialize(bucket_lines, "guests")
    assignments, chars = _assign_tiles(
        bucket_lines.where("is_visitor"), bucket_lines.where("is_host"), block_lines
    )
    num_passes = chars // turn_chars + 1

    def compare_pass(pass_index: int) -> DataFrame:
        pass_assignments = assignments.where(
            pmod("tile", lit(num_passes)) == pass_index
        )
        return _compare(pass_assignments, texts, reach, chars // num_passes)

    pass_results = [materialize(compare_pass(i), "turn") for i in range(1, num_passes)]
    matches = union_by_name(matches, compare_pass(0), *pass_results).groupBy("rank")
    distance = min_by("distance", "partner").alias("distance")
    return matches.agg(F.min("partner").alias("partner"), distance)


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the groups with an unresolved line ranked after `earliest`, up to `latest`.

    Each group is assigned to one bucket (`home`), so its members are not replicated for every probe.
    Using the most common bucket of its unresolved lines co-locates the hundreds of groups in a
    near-duplicate cluster. Lines with few `keys` gain little from this, so more of them must share
    a bucket; otherwise the group gets a bucket of its own.
    """
    bucket_stats = members.groupBy(
        "key", expr("IF(is_settled, NULL, home) AS home")
    ).agg(
        expr("count(*) AS size"),
        expr("count_if(NOT is_settled) AS unsettled"),
        expr("sum(IF(is_settled, 0, keys)) AS votes"),
        expr("min(rank) AS earliest"),
        expr("max(IF(is_settled, NULL, rank)) AS latest"),
        expr("any(is_segment) AS has_segment"),
    )
    groups = bucket_stats.groupBy("key").agg(
        expr("sum(size) AS size"),
        expr("IF(max(votes) > sum(unsettled), max_by(home, votes), key) AS home"),
        expr("min(earliest) AS earliest"),
        expr("max(latest) AS latest"),
        expr("any(has_segment) AS has_segment"),
    )
    return groups.where("has_segment AND latest > earliest").drop("has_segment")


def _rekey_skewed_groups(
    members: DataFrame, crowded: DataFrame, texts: DataFrame, reach: EditThreshold
) -> DataFrame:
    """Return `members` with the probes of skewed groups (`crowded`) rekeyed by `rarest_grams`.

    Lines generated from one template share its segments, but their rarest n-grams come from the
    variable parts. Keying on those avoids an all-pairs comparison without missing any matches. A
    probe whose n-grams are too common to help keeps its original keys. Each line is emitted once
    per n-gram, regardless of how many skewed groups it belongs to.
    """

    def extract_rarest_grams(lines: list[str], count_lookup: CountLookup) -> tuple:
        edits = reach.edits(
            np.array([reach.longest_partner(len(line)) for line in lines])
        )
        line_indices, grams = rarest_grams(lines, count_lookup, edits)
        return line_indices, {"gram": grams.view(np.int64)}

    members = join(members, crowded.select("key", "size", "earliest"), "key", "left")
    max_probed_size = expr(
        "max(IF(NOT is_settled AND rank > earliest, size, NULL)) AS size"
    )
    skew_stats = members.groupBy("id", "rank", "length").agg(
        max_probed_size, count("size").alias("crowds")
    )
    skew_stats = materialize(skew_stats.where("crowds > 0"), "crowd")
    lines = join(texts.select("id", "line"), skew_stats, "id").select("rank", "line")
    lines = materialize(lines, "crowded")
    grams = map_with_corpus_counts(
        lines.toDF("doc_id", "text"),
        lambda texts: distinct_grams(texts)[1],
        extract_rarest_grams,
        "gram long",
    )
    grams = materialize(
        grams.selectExpr("doc.doc_id AS rank", "xxhash64(gram) AS key"), "grams"
    )
    candidate_counts = join(grams, grams.groupBy("key").count(), "key").groupBy("rank")
    candidate_counts = candidate_counts.agg(expr("sum(count - 1) AS sharers"))
    lines_to_rekey = materialize(
        join(skew_stats, candidate_counts, "rank").where("sharers < size"), "helped"
    )

    original_members = flag_key_exists(
        members, lines_to_rekey, "rank", into="is_helped"
    ).withColumns(
        {
            "is_settled": expr("is_settled OR is_helped AND size IS NOT NULL"),
            "home": expr("IF(is_helped, key, home)"),
        }
    )
    grams = semi_join(grams, semi_join(grams, lines_to_rekey, "rank"), "key")
    rekeyed_members = join(
        grams,
        flag_key_exists(skew_stats, lines_to_rekey, "rank", into="is_helped"),
        "rank",
    ).selectExpr(
        "*",
        "NOT is_helped AS is_settled",
        "key AS home",
        "1 AS keys",
        "true AS is_segment",
    )
    columns = *_MEMBER_COLUMNS, "keys", "key", "is_segment"
    return original_members.select(*columns).union(rekeyed_members.select(*columns))


def _count_blocks(lines: DataFrame, block_lines: int, into: str) -> DataFrame:
    """Count the blocks and characters, including row overhead, in each bucket (`home`)."""
    weighted_count = F.sum(greatest(col("length") / _LONG_LINE_CHARS, lit(1)))
    chars = F.sum(col("length") + _TILE_ROW_OVERHEAD_CHARS).alias(f"{into}_chars")
    return lines.groupBy("home").agg(
        ceil(weighted_count / block_lines).alias(into), chars
    )


def _assign_tiles(
    probes: DataFrame, targets: DataFrame, block_lines: int
) -> tuple[DataFrame, int]:
    """Assign lines to tiles, with one `tile` per pair of probe and target blocks in a bucket.

    Returns the tile assignments and the estimated number of characters to shuffle.
    """
    rows = _count_blocks(probes, block_lines, "row")
    columns = _count_blocks(targets, block_lines, "column")
    grids = materialize(rows.join(columns, "home"), "grids")
    (chars,) = grids.selectExpr(
        "sum(row_chars * `column` + column_chars * `row`)"
    ).first()
    grids = grids.select("home", "row", "column")

    def replicate_to_tiles(
        side: DataFrame, hash_axis: str, explode_axis: str
    ) -> DataFrame:
        side = join(side, grids, "home").withColumn(
            hash_axis, pmod(xxhash64("rank"), hash_axis) + 1
        )
        side = side.withColumn(explode_axis, explode(sequence(lit(1), explode_axis)))
        role_flags = lit(hash_axis == "row").alias("is_visitor"), lit(
            hash_axis == "column"
        ).alias("is_host")
        return side.select(
            xxhash64(*grids.columns).alias("tile"), "id", "rank", *role_flags
        )

    return (
        replicate_to_tiles(probes, "row", "column").union(
            replicate_to_tiles(targets, "column", "row")
        ),
        chars or 0,
    )


def _compare(
    seats: DataFrame, texts: DataFrame, reach: EditThreshold, chars: int
) -> DataFrame:
    """Run `find_first_matches` within each tile.

    Line text is not joined to the tile assignments (`seats`) until this step. `chars` is the
    estimated size of that text and determines the partition count.
    """

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            lines = Lines(batch["line"].to_numpy(zero_copy_only=False))
            columns = (batch[name] for name in ("tile", "is_visitor", "is_host"))
            tile_arrays = (column.to_numpy(zero_copy_only=False) for column in columns)
            probes, targets, distances = find_first_matches(
                lines, reach.edits(lines.lengths), *tile_arrays
            )
            pairs = {
                "rank": batch["rank"].take(probes),
                "partner": batch["rank"].take(targets),
            }
            yield pa.record_batch(pairs | {"distance": distances.astype(np.int32)})

    # Set the partition count explicitly: near duplicates compress so well that Spark would
    # otherwise coalesce a whole cluster of them into one task.
    num_partitions = max(
        chars // _TASK_CHARS + 1, seats.sparkSession.sparkContext.defaultParallelism
    )
    tiles = join_without_broadcast(seats, texts.select("id", "line"), "id").drop("id")
    sorted_tiles = tiles.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", "rank", "is_host"
    )
    return sorted_tiles.mapInArrow(
        match_batches, "rank long, partner long, distance int"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of bounded size that end on tile boundaries."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        tile_starts = find_run_boundaries(rows["tile"].to_numpy())[:-1]
        byte_offsets = offsets(pc.binary_length(rows["line"]).to_numpy())[
            tile_starts[:-1]
        ]
        for start, stop in iter_runs(byte_offsets // _COMPARED_BYTES):
            yield rows[tile_starts[start] : tile_starts[stop]]
        pending = [rows[tile_starts[-1] :]]
    yield from pending


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per stripped, non-blank line, with its `place`, `digest` and `length`."""

    def split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                lines_by_doc = [text.split("\n") for text in texts]
                stripped = list(map(str.strip, chain.from_iterable(lines_by_doc)))
                doc_indices, line_numbers = counted(
                    np.fromiter(map(len, lines_by_doc), np.int64)
                )
                lengths = np.fromiter(map(len, stripped), np.int32)
                lines = [line.encode() for line in stripped if line]
                non_blank = np.flatnonzero(lengths)
                columns = {
                    "doc": batch["doc"][rows].take(doc_indices[non_blank]),
                    "line_no": line_numbers[non_blank].astype(np.int32),
                    "doc_chars": np.bincount(doc_indices, lengths).astype(np.int64)[
                        doc_indices[non_blank]
                    ],
                    "digest": pa.array(map(xxh3_128_digest, lines), pa.binary()),
                    "length": lengths[non_blank],
                    "line": pa.array(lines, pa.binary()).view(pa.string()),
                }
                yield pa.record_batch(columns)

    location_schema = (
        "doc struct<doc_id: long, hash: long>, line_no int, doc_chars long"
    )
    texts = docs.select(document_key().alias("doc"), encode_utf8().alias("text"))
    lines = texts.mapInArrow(
        split_lines, f"{location_schema}, digest binary, length int, line string"
    )
    return lines.selectExpr(
        "struct(doc, line_no, doc_chars) AS place", "digest", "length", "line"
    )
