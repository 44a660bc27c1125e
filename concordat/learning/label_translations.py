"""Train a German-to-English lexicon on the graph's bilingual role labels.

Words on both sides of a label pair, such as place names, are treated as copied. Every other
English word is aligned to the German word in its pair that best predicts it across all pairs. A
German word then translates to the words aligned to it in most of its occurrences, which may be
none. Out-of-vocabulary words are copied, and the words of a draft translation are sorted by their
mean position in English labels.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    inline,
    isnotnull,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from concordat.extracts.graph import filter_instance_triples, is_label
from concordat.learning.evaluation import data_split, compute_holdout_score
from concordat.operators.joins import join
from concordat.sinks.delivery import Delivery
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import Item

# Word positions are integer thousandths of the label length, so that sums are deterministic.
_POSITION_SCALE = 1_000

# Position of a copied word: late in the label, but before a trailing word such as "Abbey".
_COPIED_WORD_POSITION = 650


def _split_words(label_col: str) -> Column:
    return array_remove(split(label_col, " "), "")


def word_overlap(prediction_col: str, reference_col: str) -> Column:
    """Return the Dice coefficient of the two labels' word sets."""
    words = [
        array_distinct(_split_words(label_col))
        for label_col in (prediction_col, reference_col)
    ]
    return try_divide(
        2 * size(array_intersect(*words)), size(words[0]) + size(words[1])
    )


def _with_positions(words: Column) -> Column:
    """Annotate each word with its position and its occurrence number (counted from the end)."""

    def annotate_word(word: Column, index: Column) -> Column:
        remaining = F.slice(words, index + 1, size(words))
        occurrence = size(remaining) - size(array_remove(remaining, word))
        position = floor((index + 0.5) * _POSITION_SCALE / size(words))
        return struct(word, occurrence, position).cast(
            "struct<word: string, repeat: int, place: long>"
        )

    return transform(words, annotate_word)


def train_lexicon(pairs: DataFrame) -> DataFrame:
    """Train a lexicon mapping each `german` word to its `english` words and their positions.

    `pairs` has the columns `(graph_id, label_de, label_en)`.
    """
    pairs = pairs.withColumns(
        {"words_de": _split_words("label_de"), "words_en": _split_words("label_en")}
    )
    german = col("words_de")
    english = col("words_en")
    english_only = F.filter(
        _with_positions(english), lambda token: ~array_contains(german, token.word)
    )
    translated_words = pairs.select(
        "graph_id",
        english_only.alias("english"),
        explode(array_except(german, english)).alias("german"),
    )
    word_counts = translated_words.groupBy("german").agg(count("*").alias("uses"))
    cooccurrences = materialize(
        translated_words.select("graph_id", "german", inline("english")), "meetings"
    )

    alignment_keys = ["german", "word", "repeat"]
    scores = join(cooccurrences.groupBy(*alignment_keys).count(), word_counts, "german")
    scores = scores.selectExpr(*alignment_keys, "count / (uses + 1) AS strength")
    alignments = (
        join(cooccurrences, scores, alignment_keys)
        .groupBy("graph_id", "word", "repeat", "place")
        .agg(F.max(struct("strength", "german"))["german"].alias("german"))
        .groupBy(*alignment_keys)
        .agg(
            count("*").alias("credits"), expr("sum(place) DIV count(*)").alias("place")
        )
    )
    majority_translation = when(expr("2 * credits > uses"), struct("place", "word"))
    entries = join(word_counts, alignments, "german", "left").groupBy("german")
    return entries.agg(sort_array(collect_list(majority_translation)).alias("english"))


def draft_translations(labels: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Generate a `draft_en` translation for each distinct `label_de`."""
    words = labels.select("label_de").distinct()
    words = words.select(
        "*", posexplode_outer(_split_words("label_de")).alias("index", "german")
    )
    copied_word = expr(
        f"array(struct(bigint({_COPIED_WORD_POSITION} + index) AS place, german AS word))"
    )
    positioned_words = flatten(collect_list(coalesce("english", copied_word)))
    return (
        join(words, lexicon, "german", "left")
        .groupBy("label_de")
        .agg(array_join(sort_array(positioned_words)["word"], " ").alias("draft_en"))
    )


def learn_label_translations(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Draft an English label for every role and role item, without an external service.

    The output includes the `model` and its word overlap score on a 10% holdout of the items. Pass
    a saved model as `model_dir` to skip training.
    """
    triples = Snapshot.of(spark, inputs).graph_triples
    label_aggs = [
        F.min(when(is_label(language), col("obj"))).alias(f"label_{language}")
        for language in ("de", "en")
    ]
    items = (
        filter_instance_triples(triples, Item.ROLE, Item.INSTITUTION_ROLE)
        .where(is_label("de", "en"))
        .groupBy(col("subj").alias("graph_id"))
        .agg(*label_aggs)
        .where("label_de IS NOT NULL")
        .select("*", data_split(isnotnull("label_en"), col("graph_id").endswith("0")))
    )
    with Delivery(spark, "learn_label_translations", output_dir, run_date) as publisher:
        items = materialize(items, "role_labels")
        train_items = items.where("data_split = 'train'")
        lexicon = (
            spark.read.parquet(model_dir) if model_dir else train_lexicon(train_items)
        )
        predictions = join(
            items,
            draft_translations(items, publisher.table("model", lexicon)),
            "label_de",
        )
        predictions = publisher.result(
            predictions.select("graph_id", "label_de", "data_split", "draft_en")
        )
        predictions_with_labels = predictions.join(
            items.select("graph_id", "label_en"), "graph_id"
        )
        publisher.report(
            **compute_holdout_score(
                predictions_with_labels, word_overlap("draft_en", "label_en")
            )
        )
    return publisher.rows
