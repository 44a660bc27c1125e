import json
import re
import time
from dataclasses import replace
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pytest

from concordat import cli
from concordat.plans.offices import create_missing_roles, export_offices
from concordat.sources.snapshot import Snapshot
from concordat.storage.tables import StoredTable
from concordat.translation.labels import (
    english_labels,
    look_up_glossary,
    store_drafts,
    with_drafts,
)
from concordat.translation.service import Translator, keep_german, show_settings
from tests.support import assert_rows, make_triple, write_tables, written_plans


def make_logging_translator(log_path):
    """Return a stub translator that logs each call and maps `leer` to an empty string."""

    def translate(labels):
        with open(log_path, "a") as file:
            file.write(json.dumps(labels) + "\n")
        return ["" if label == "leer" else label.upper() for label in labels]

    return translate


def read_logged_calls(log_path):
    return [json.loads(line) for line in log_path.read_text().splitlines()]


def draft(translator, labels):
    batches = translator.draft_batches(iter([pa.record_batch({"label_de": labels})]))
    return [text for batch in batches for text in batch["draft_en"].to_pylist()]


def test_translates_only_unknown_labels_and_retries_only_failures(spark, tmp_path):
    glossary_triples = [
        make_triple("Q1", "label", "Abt", "de"),
        make_triple("Q1", "label", "Abbot", "en"),
    ]
    triples_df = Snapshot(
        spark, write_tables(tmp_path, {"graph_triples": glossary_triples})
    ).graph_triples
    labels_df = spark.createDataFrame(
        [("Abt",), ("neu",), ("neu",), ("leer",), (None,)], ["label_de"]
    )
    translator = Translator(make_logging_translator(tmp_path / "log"))
    english_labels(labels_df, triples_df, drafts_dir=f"{tmp_path}/drafts")
    for _ in range(2):
        assert_rows(
            english_labels(labels_df, triples_df, translator, f"{tmp_path}/drafts"),
            [
                ("Abt", "Abbot", "Abbot", "glossary", "role"),
                ("neu", None, "NEU", "draft", "role"),
                ("leer", None, None, "failed", "role"),
            ],
        )
    assert sorted(sum(read_logged_calls(tmp_path / "log"), [])) == [
        "leer",
        "leer",
        "neu",
    ]


def test_rate_limited_run_commits_drafts_incrementally(spark, tmp_path):
    labels_df = spark.range(900).selectExpr("concat('amt ', id) AS label_de")
    translator = Translator(
        make_logging_translator(tmp_path / "log"), 6_000, connections=2
    )
    drafts_table = StoredTable(spark, f"{tmp_path}/drafts")
    with written_plans() as plans:
        store_drafts(labels_df, translator, drafts_table, minutes_per_wave=0.0005)
    expected = [(f"amt {n}", f"AMT {n}", "role", None, None) for n in range(900)]
    assert_rows(drafts_table.read().drop("drafted_at"), expected)
    assert re.findall(
        r"PartitionFilters: \[[^]]*wave#\w+ = (\d)", "".join(plans)
    ) == list("012")
    assert len(list((tmp_path / "drafts/data").iterdir())) == 3
    assert max(map(len, read_logged_calls(tmp_path / "log"))) == 100


@pytest.mark.parametrize(
    ("failures", "expected"), [(9, ["A", "B"]), (10, [None, None])]
)
def test_batch_gets_ten_attempts_and_incomplete_responses_are_discarded(
    failures, expected
):
    responses = iter([["B"]] * failures + [["A", "B"]])
    assert draft(Translator(lambda _: next(responses)), ["a", "b"]) == expected


def test_rate_limit_is_shared_across_tasks(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr("time.sleep", sleep_durations.append)
    translator = Translator(calls_per_minute=15, connections=4, batch_size=2)
    assert draft(translator, list("abcde")) == list("abcde")
    assert len(sleep_durations) == 3
    assert translator.tasks * 60 / min(sleep_durations) <= 15


def test_unthrottled_run_keeps_committed_drafts_after_failure(spark, tmp_path):
    labels_df = spark.range(900).selectExpr("concat('amt ', id) AS label_de")
    translator = Translator(make_logging_translator(tmp_path / "log"))
    drafts_table = StoredTable(spark, f"{tmp_path}/drafts")

    def append_then_fail(table, df, original_append=StoredTable.append):
        original_append(table, df)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(StoredTable, "append", append_then_fail)
        store_drafts(labels_df, translator, drafts_table, minutes_per_wave=0.01)
    assert 0 < drafts_table.read().count() < 900
    store_drafts(labels_df, translator, drafts_table)
    assert sorted(sum(read_logged_calls(tmp_path / "log"), [])) == sorted(
        f"amt {n}" for n in range(900)
    )


def test_jobs_share_rate_limit_and_draft_cache(spark, tmp_path):
    log_path = tmp_path / "log"
    output_dir = f"{tmp_path}/out"

    def translate(labels, kind):
        with open(log_path, "a") as file:
            file.write(json.dumps([time.time(), kind, labels]) + "\n")
        return labels

    abbot = {
        "role_name": "Abt",
        "institution": "Aa",
        "institution_id": 5,
        "graph_id": "Q1",
    }
    cook = {"role_name": "Koch", "role_group_qid": "Q9"}
    tables = {
        "catalogue_roles": [
            {"role_id": 1, "role_name": "Abt", "graph_id": "Q2"},
            {"role_id": 2, "role_name": "Koch"},
        ],
        "office_export": [
            {"office_id": n, "chapter": chapter, **office}
            for n, (chapter, office) in enumerate(
                [("A", abbot), ("A", cook), ("B", cook)]
            )
        ],
    }
    input_dir = write_tables(tmp_path / "in", tables)
    translator = Translator(translate, 30, 1)
    export_offices(spark, input_dir, output_dir, chapter="A", translator=translator)
    assert (
        create_missing_roles(
            spark, input_dir, output_dir, chapter="B", translator=translator
        ).count()
        == 1
    )
    args = cli.build_parser().parse_args(
        ["translate_labels", "--input", input_dir, "--output", output_dir]
    )
    args.translator = translate
    for _ in range(2):
        cli.run(spark, args)

    expected_calls = [
        ["role", ["Koch"]],
        ["institution_role", ["Abt Aa"]],
        ["role", ["Abt"]],
    ]
    assert [call[1:] for call in read_logged_calls(log_path)] == expected_calls
    assert all(
        later[0] - earlier[0] >= 2
        for earlier, later in pairwise(read_logged_calls(log_path)[:2])
    )


def test_glossary_lookup_shuffles_only_items_with_requested_labels(spark, monkeypatch):
    def count_shuffle_records(node):
        """Sum the shuffle records written by an executed plan node and its descendants."""
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return count_shuffle_records(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            count_shuffle_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    labels_expr = (
        "explode(map('de', 'Amt ' || id, 'en', 'Office ' || id)) AS (lang, obj)"
    )
    triples_df = spark.range(50_000).selectExpr(
        "'Q' || id AS subj", "'label' AS pred", labels_expr
    )
    monkeypatch.setattr("concordat.translation.labels.materialize", lambda df, name: df)
    result_df = look_up_glossary(
        spark.createDataFrame([("Amt 7",), ("neu",)], ["label_de"]), triples_df
    )
    assert_rows(result_df, [("Amt 7", "role", "Office 7"), ("neu", "role", None)])
    assert (
        0 < count_shuffle_records(result_df._jdf.queryExecution().executedPlan()) < 50
    )


def test_translators_without_importable_names_have_distinct_identities():
    functions = [
        partial(show_settings, model=model, prompt="p") for model in ("a", "b")
    ]
    functions += [lambda labels: labels, lambda labels: labels[::-1], keep_german]
    functions += [make_logging_translator("one"), make_logging_translator("other")]
    identities = [Translator(function).identity for function in functions]
    assert len(set(identities)) == len(functions)
    assert (
        Translator(partial(show_settings, model="a", prompt="p")).identity
        == identities[0]
    )
    assert (
        len({Translator(function, name="a/b").identity for function in functions}) == 1
    )
    assert (
        len({Translator(name=name).identity for name in ("a/b", "a-b", "a+2Fb")}) == 3
    )


def test_cached_draft_is_reused_only_for_same_model_and_prompt(spark, tmp_path):
    def run_translation(translator):
        rows = (
            with_drafts(labels_df, translator, str(tmp_path))
            .orderBy("label_de")
            .collect()
        )
        return [(row.label_en, row.origin) for row in rows]

    label_rows = [("Abt", "role", None), ("Abt Aa", "institution_role", None)]
    schema = "label_de string, label_kind string, glossary_en string"
    labels_df = spark.createDataFrame(label_rows, schema)
    base_translator = Translator(
        show_settings, model="m", prompts={"role": "p", "institution_role": "p"}
    )
    modified_translator = replace(
        base_translator, prompts={"role": "P ", "institution_role": "p"}
    )
    assert run_translation(base_translator) == [
        ("Abt m p", "drafted"),
        ("Abt Aa m p", "drafted"),
    ]
    assert run_translation(modified_translator) == [
        ("Abt m P ", "drafted"),
        ("Abt Aa m p", "kept"),
    ]
    assert run_translation(base_translator) == [
        ("Abt m p", "kept"),
        ("Abt Aa m p", "kept"),
    ]

    draft_without_metadata_df = spark.sql(
        "SELECT 'Abt' AS label_de, 'Abbot' AS draft_en, 'role' AS label_kind"
    )
    StoredTable(spark, f"{tmp_path}/{Translator().identity}").append(
        draft_without_metadata_df
    )
    assert run_translation(Translator()) == [("Abbot", "kept"), ("Abt Aa", "drafted")]
    assert run_translation(Translator(model="m")) == [
        ("Abt", "drafted"),
        ("Abt Aa", "drafted"),
    ]
