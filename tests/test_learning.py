"""Tests for held-out accuracy, reproducibility, model reuse and absence of test-set leakage."""

from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from concordat.learning.label_translations import learn_label_translations
from concordat.learning.person_matches import learn_person_matches
from concordat.learning.role_groups import learn_role_groups
from concordat.sources.snapshot import Snapshot
from tests.support import (
    RUN_DATE,
    assert_rows,
    row_multiset,
    latest_output_dir,
    load_duckdb,
    manifest,
    make_triple,
    write_tables,
)


def word_overlap(draft, truth):
    draft_words = set(draft.split())
    truth_words = set(truth.split())
    return 2 * len(draft_words & truth_words) / (len(draft_words) + len(truth_words))


def is_equal(prediction, truth):
    return float(prediction == truth)


@pytest.mark.parametrize(
    ("job", "column", "truth", "score", "required"),
    [
        (
            learn_person_matches,
            "predicted_id",
            "SELECT register_id, catalogue_id FROM register_persons",
            is_equal,
            0.9,
        ),
        (
            learn_role_groups,
            "predicted_group",
            "SELECT office_id, role_group FROM office_export",
            is_equal,
            0.95,
        ),
        (
            learn_label_translations,
            "draft_en",
            "SELECT subj, min(obj) FROM graph_triples"
            " WHERE pred = 'label' AND lang = 'en' GROUP BY 1",
            word_overlap,
            0.85,
        ),
    ],
    ids=["persons", "role_groups", "labels"],
)
def test_held_out_score_and_saved_model(
    spark, data_dir, tmp_path, job, column, truth, score, required
):
    input_dir = data_dir / "sf0.01"
    ground_truth = dict(load_duckdb(input_dir).sql(truth).fetchall())
    predictions_df = job(spark, input_dir, tmp_path, RUN_DATE)
    test_rows = predictions_df.where("data_split = 'test'").collect()
    test_score = mean(score(row[column], ground_truth[row[0]]) for row in test_rows)
    assert test_score >= required
    assert manifest(tmp_path, job.__name__)["test_score"] == pytest.approx(test_score)
    model_dir = str(latest_output_dir(tmp_path, job.__name__) / "model")
    assert row_multiset(job(spark, input_dir, model_dir=model_dir)) == row_multiset(
        predictions_df
    )


def test_person_matches_do_not_leak_test_labels(spark, world):
    snapshot = Snapshot(spark, world)
    arbitrary_id = snapshot.person_export.first().catalogue_id
    corrupted_id = when(col("register_id") % 5 == 0, arbitrary_id).otherwise(
        col("catalogue_id")
    )
    mislabelled_df = snapshot.register_persons.withColumn(
        "catalogue_id", corrupted_id
    ).repartition(3)
    columns = ["register_id", "predicted_id", "score"]
    baseline = row_multiset(learn_person_matches(spark, snapshot), columns)
    rerun_df = learn_person_matches(
        spark, snapshot.having(register_persons=mislabelled_df)
    )
    assert baseline == row_multiset(rerun_df, columns)
    assert all(
        (predicted_id is None) == (score is None) for _, predicted_id, score in baseline
    )
    assert (
        baseline.total()
        == snapshot.register_persons.where("full_name IS NOT NULL").count()
    )


def test_role_group_model_uses_only_training_labels_and_tolerates_typos(
    spark, tmp_path
):
    offices = [
        (1, "Domherr", "Stift"),
        (2, "Bischof", "Diözese"),
        (5, "Domhher", "only seen in a test row"),
        (6, "Bishof", None),
    ]
    records = [
        dict(zip(("office_id", "role_name", "role_group"), office))
        for office in offices
    ]
    predictions_df = learn_role_groups(
        spark, write_tables(tmp_path / "all", {"office_export": records})
    )
    assert_rows(
        predictions_df.drop("confidence"),
        [
            (1, "train", "Stift"),
            (2, "train", "Diözese"),
            (5, "test", "Stift"),
            (6, "unlabelled", "Diözese"),
        ],
    )
    no_train_dir = write_tables(tmp_path / "few", {"office_export": records[2:]})
    untrained_df = learn_role_groups(spark, no_train_dir)
    assert_rows(untrained_df, [(5, "test", None, None), (6, "unlabelled", None, None)])


def test_known_words_are_translated_and_unknown_ones_copied(spark, tmp_path):
    labels = {
        "Q1": ("Abt Kloster Aa", "Abbot of Aa Abbey"),
        "Q2": ("Prior Kloster Bb", "Prior of Bb Abbey"),
        "Q3": ("Abt", "Abbot"),
        "Q4": ("Abt Kloster Neu", None),
        "Q5": ("", None),
        "Q10": ("Mönch", "Monk"),
    }
    triples = [make_triple(item, "P2", "Q257052") for item in labels] + [
        make_triple(item, "label", text, language)
        for item, texts in labels.items()
        for language, text in zip(("de", "en"), texts)
        if text is not None
    ]
    drafts_df = learn_label_translations(
        spark, write_tables(tmp_path, {"graph_triples": triples})
    )
    assert_rows(
        drafts_df.where("data_split <> 'train'").select("graph_id", "draft_en"),
        [("Q4", "Abbot of Neu Abbey"), ("Q5", ""), ("Q10", "Mönch")],
    )
