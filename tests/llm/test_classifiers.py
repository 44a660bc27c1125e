import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from concordat.llm import features, language, quality, toxicity
from concordat.llm.language import identify_languages, train_language_model
from concordat.llm.quality import score_quality, train_quality
from concordat.llm.toxicity import score_toxicity, train_toxicity
from concordat.llm.training import count_features_by_class, sample_labelled_docs
from tests.llm.corpora import (
    DOC_SCHEMA,
    make_docs_df,
    make_edge_case_docs_df,
    prose,
    words,
)

LABEL_SCHEMA = "doc_id long, toxic int, quality int"

# Nonsense words used as placeholders for insults.
INSULTS = ["grobwitz", "fyxhag", "blaghurk"]

ALPHABETS = {
    "aa": ["ka", "lo", "mi", "ne"],
    "bb": ["ka", "lo", "um", "ter"],
    "cc": ["ша", "ло"],
}


def insulting(rng, length):
    tokens = words(rng, length) + rng.choices(INSULTS, k=2)
    rng.shuffle(tokens)
    return " ".join(tokens)


def make_corrupted_text(rng):
    """Generate deliberately corrupted synthetic text."""
    repeated_words = " ".join(word for word in words(rng, 3) for _ in range(15))
    return rng.choice(
        [repeated_words, "!! ".join(words(rng, 30)).upper(), " | ".join(words(rng, 30))]
    )


def make_labels_df(spark, labels):
    return spark.createDataFrame(
        [(i, label, label) for i, label in enumerate(labels)], LABEL_SCHEMA
    )


def count_hashed_ngrams(text, orders, bits):
    """Count a text's hashed character n-grams (unvectorized reference implementation)."""
    counts, padded = Counter(), f" {text} "
    for ngram in (
        padded[i : i + n] for n in orders for i in range(len(padded) - n + 1)
    ):
        state = 0x811C9DC5
        for character in ngram:
            state = (state ^ ord(character)) * 0x9E3779B1 % 2**32
            state ^= state >> 15
        counts[state * 0x85EBCA6B % 2**32 >> 32 - bits] += 1
    return counts


def test_ngram_counts_are_independent_of_window_size_and_batching(monkeypatch):
    texts = ["", "a", prose(random.Random(0), 40), "\U0001f9ec" * 30, "ab"]
    per_text = [features.count_char_ngrams([text], (1, 3, 5), 31) for text in texts]
    monkeypatch.setattr(features, "WINDOW_CHARS", 7)
    batched = features.count_char_ngrams(texts, (1, 3, 5), 31)
    assert batched.features.tolist() == [
        bucket for row in per_text for bucket in row.features
    ]
    for text, start, stop in zip(texts, batched.starts, batched.starts[1:]):
        padded = f" {text} "
        ngrams = Counter(
            padded[i : i + n] for n in (1, 3, 5) for i in range(len(padded) - n + 1)
        )
        assert sorted(batched.counts[start:stop]) == sorted(ngrams.values())


def test_labelled_sample_respects_limits_and_ignores_invalid_labels(spark):
    docs = make_docs_df(spark, ["ten bytes."] * 50).union(
        make_docs_df(spark, ["again"])
    )
    labels_df = make_labels_df(spark, [1, None, 7] + [0] * 97).union(
        make_labels_df(spark, [0])
    )
    assert (
        sample_labelled_docs(docs, labels_df, "toxic", 30, 10**6, seed=0).count() == 30
    )
    assert sample_labelled_docs(docs, labels_df, "toxic", 30, 125, seed=0).count() == 12
    full_sample_df = sample_labelled_docs(docs, labels_df, "toxic", 100, 10**6, seed=0)
    sample_counts = Counter(row[1:] for row in full_sample_df.collect())
    assert sample_counts == {(0, b"ten bytes."): 47, (1, b"ten bytes."): 1}


def test_detects_toxicity_in_held_out_texts_of_any_length(spark):
    rng = random.Random(0)
    labels = [int(rng.random() < 0.2) for _ in range(500)]
    texts = [
        (insulting if label else prose)(rng, rng.randint(5, 150)) for label in labels
    ]
    texts += [prose(rng, 60_000), prose(rng, 60_000) + " Grobwitz, FYXHAG!"]
    docs = make_docs_df(spark, texts)
    model = train_toxicity(docs, make_labels_df(spark, labels[:350]))
    scores = [row.toxicity for row in sorted(score_toxicity(docs, model).collect())]
    assert [int(score >= 0.7) for score in scores[350:]] == [*labels[350:], 0, 1]

    edge_case_rows = score_toxicity(
        make_edge_case_docs_df(spark, toxicity="old", label="x"), model
    ).collect()
    assert len(edge_case_rows) == 11 and all(
        0 <= row.toxicity < 0.1 and row.label == "x" for row in edge_case_rows
    )


def test_quality_model_generalizes_and_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    labels = [int(rng.random() < 0.7) for _ in range(400)]
    docs = make_docs_df(
        spark,
        [
            prose(rng, rng.randint(20, 90)) if label else make_corrupted_text(rng)
            for label in labels
        ],
    )
    labels_df = make_labels_df(spark, labels[:250])
    model = train_quality(docs, labels_df, updates=5_000)
    scores = np.array(
        [row.quality for row in sorted(score_quality(docs, model).collect())]
    )
    assert np.mean((scores >= 0.3)[250:] == labels[250:]) >= 0.97
    retrained_model = train_quality(docs.repartition(5), labels_df, updates=5_000)
    assert np.array_equal(retrained_model.vectors, model.vectors)


@pytest.mark.parametrize(
    "train, score", [(train_toxicity, score_toxicity), (train_quality, score_quality)]
)
def test_training_handles_edge_cases_single_class_and_empty_input(spark, train, score):
    docs = make_edge_case_docs_df(spark, score="old", draw="x")
    empty_df = spark.createDataFrame([], DOC_SCHEMA)
    model = train(docs, make_labels_df(spark, [1] * 30))
    scores = {row.text: row.score for row in score(docs, model, into="score").collect()}
    assert scores[None] == scores[""] and all(
        0.9 < value <= 1 for value in scores.values()
    )

    untrained_model = train(empty_df, make_labels_df(spark, []))
    assert [
        row.score for row in score(docs, untrained_model, into="score").collect()
    ] == [0.5] * 11
    assert score(empty_df, untrained_model).collect() == []


def test_identifies_languages_in_held_out_texts(spark):
    rng = random.Random(0)
    languages = rng.choices(list(ALPHABETS), [6, 2, 1], k=300)
    rows = [
        (i, prose(rng, 12, ALPHABETS[lang]), lang) for i, lang in enumerate(languages)
    ]
    invalid_rows = [(-1, None, "dd"), (-2, "ka lo", None)]
    docs = spark.createDataFrame(rows + invalid_rows, f"{DOC_SCHEMA}, lang string")
    model = train_language_model(docs.where("doc_id < 200"))
    assert model.languages == ["aa", "bb", "cc"]
    for row in identify_languages(docs.where("doc_id >= 200"), model).collect():
        assert row.language.code == row.lang and 0.5 < row.language.probability <= 1

    edge_case_rows = identify_languages(
        make_edge_case_docs_df(spark, language="old"), model
    ).collect()
    undetermined = {row.text for row in edge_case_rows if row.language == ("und", 0)}
    assert len(edge_case_rows) == 11 and undetermined == {None, "", " \t\n ", "1234 !?"}


def test_language_identification_handles_ties_and_empty_input(spark):
    docs = spark.createDataFrame(
        [("zz", "same"), ("aa", "same")], "lang string, text string"
    )
    empty_df = docs.where(lit(False))
    assert identify_languages(docs, train_language_model(docs)).first().language == (
        "aa",
        0.5,
    )
    assert identify_languages(
        docs, train_language_model(empty_df)
    ).first().language == ("und", 0)
    assert identify_languages(empty_df, train_language_model(empty_df)).collect() == []


def test_all_discriminative_ngrams_get_log_count_ratios_and_affect_score(spark):
    # Use a long random string as the toxic text to produce more than 50,000 n-grams.
    rng = random.Random(0)
    toxic_text = "".join(rng.choices("0123456789abcdefghijklmnopqrstuvwxyz", k=11_000))
    texts = [toxic_text] * 8 + [
        "".join(rng.choices("абвгдежзиклмнопрстуф", k=40_000))
    ] * 14
    buckets_by_text = {
        text: set(count_hashed_ngrams(text, toxicity.NGRAM_ORDERS, toxicity.BITS))
        for text in set(texts)
    }
    toxic_fraction = (
        8
        * len(buckets_by_text[toxic_text])
        / sum(len(buckets_by_text[text]) for text in texts)
    )
    sample_df = make_docs_df(spark, texts).selectExpr(
        "int(doc_id < 8) AS label", "binary(text) AS text"
    )
    counts = count_features_by_class(
        sample_df, toxicity._extract_binary_ngrams, toxicity.BITS
    )
    selected_buckets, ratios = toxicity._log_count_ratios(counts)
    assert (
        set(selected_buckets)
        == buckets_by_text[toxic_text] - buckets_by_text[texts[-1]]
        and len(selected_buckets) > 50_000
    )
    assert np.allclose(ratios, math.log(8 / toxic_fraction + 1))

    weights = {bucket: rng.uniform(-0.1, 0.1) for bucket in selected_buckets}
    model = toxicity.ToxicityModel(
        selected_buckets, np.array(list(weights.values())), -0.5
    )
    for row in score_toxicity(
        make_docs_df(spark, ["", toxic_text[:40] * 2, toxic_text[:900]]), model
    ).collect():
        margin = sum(
            weights.get(b, 0)
            for b in count_hashed_ngrams(row.text, toxicity.NGRAM_ORDERS, toxicity.BITS)
        )
        assert row.toxicity == pytest.approx(1 / (1 + math.exp(0.5 - margin)))


def test_quality_score_matches_softmax_of_mean_embedding(spark):
    sample_normal = np.random.default_rng(0).normal
    num_buckets = 1 << quality.BITS
    model = quality.QualityModel(
        sample_normal(size=(2 * num_buckets + 1, 3)),
        sample_normal(size=(3, 2)),
        sample_normal(size=2),
    )
    docs = make_docs_df(spark, ["", "so so so good", prose(random.Random(0), 50)])
    for row in score_quality(docs, model).collect():
        feature_ids = list(
            count_hashed_ngrams(row.text, quality.CHAR_ORDERS, quality.BITS).elements()
        )
        tokens = row.text.split()
        for ngram in (
            tokens[i : i + n] for n in (1, 2) for i in range(len(tokens) - n + 1)
        ):
            (ngram_hash,) = features.hash_word_ngrams(
                features.hash_words(" ".join(ngram).encode()), len(ngram)
            )
            feature_ids += [num_buckets + (int(ngram_hash) >> 64 - quality.BITS)] + [
                2 * num_buckets
            ] * (ngram[1:] == ngram[:1])
        bad, good = np.exp(
            model.vectors[feature_ids].mean(axis=0) @ model.output + model.bias
        )
        assert row.quality == pytest.approx(good / (good + bad))


def test_posteriors_match_reference_naive_bayes_for_300_languages(spark):
    def count_ngrams(text):
        return count_hashed_ngrams(text, language.ORDERS, language.BITS)

    def log_likelihood(text, counts):
        total = counts.total() + 0.1 * (1 << language.BITS)
        return sum(
            math.log((counts[bucket] + 0.1) / total)
            for bucket in count_ngrams(text).elements()
        )

    rng = random.Random(0)
    samples = {f"l{i:03d}": prose(rng, 2) for i in range(300)}
    model = train_language_model(
        spark.createDataFrame(samples.items(), ["lang", "text"]).coalesce(1)
    )
    texts = [samples["l007"], samples["l299"], "ka", "zz", "ren tus"]
    for row in identify_languages(make_docs_df(spark, texts), model).collect():
        log_likelihoods = {
            code: log_likelihood(row.text, count_ngrams(sample))
            for code, sample in samples.items()
        }
        best_score = max(log_likelihoods.values())
        assert log_likelihoods[row.language.code] == pytest.approx(best_score)
        normalizer = sum(
            math.exp(value - best_score) for value in log_likelihoods.values()
        )
        assert row.language.probability == pytest.approx(1 / normalizer, rel=1e-4)
