"""Test the full-table queries against the sample tables."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from concordat.llm import expected, queries
from tests.support import row_multiset, get_executed_plan, written_plans


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def read_rows_by_id(folder, table):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    }


def hash_bucket(doc_id, num_buckets):
    return zlib.crc32(str(doc_id).encode()) % num_buckets


@pytest.mark.parametrize(
    ("query", "table", "statement"),
    [
        (
            queries.near_duplicate_classes,
            "documents",
            expected.NEAR_DUPLICATE_CLASSES_SQL,
        ),
        (queries.best_inner_products, "embeddings", expected.BEST_INNER_PRODUCTS_SQL),
        (
            queries.benchmark_contamination,
            "documents",
            expected.BENCHMARK_CONTAMINATION_SQL,
        ),
        (
            queries.best_matching_documents,
            "documents",
            expected.BEST_MATCHING_DOCUMENTS_SQL,
        ),
    ],
    ids=["classes", "products", "contamination", "ranking"],
)
def test_result_matches_reference_sql(spark, folder, query, table, statement):
    connection = duckdb.connect()
    for name in (table, "benchmark"):
        connection.read_parquet(f"{folder}/{name}.parquet").create(name)
    with written_plans() as plans:
        assert row_multiset(query(spark, folder).drop("n_near")) == row_multiset(
            connection.sql(statement)
        )
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", "".join(plans))


def test_cosine_neighbours_meet_recall_target(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    embeddings = np.array(table["embedding"].to_pylist())
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    ground_truth = {
        (ids[query_index], ids[neighbour_index])
        for query_index in np.flatnonzero(ids % 50 == 0)
        for neighbour_index in np.argsort(-unit_vectors @ unit_vectors[query_index])[
            1:6
        ]
    }
    actual = row_multiset(
        queries.cosine_neighbours(spark, folder), ["query_id", "vec_id"]
    )
    assert actual.total() == len(ground_truth) and len(
        ground_truth & set(actual)
    ) >= 0.9 * len(ground_truth)


def test_source_mix_meets_targets_without_python_udfs(spark, folder):
    with written_plans() as plans:
        rows = queries.source_mix(spark, folder).collect()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
    word_counts = {
        i: len(doc["text"].encode().split())
        for i, doc in read_rows_by_id(folder, "documents").items()
    }
    assert {row.doc_id: row.size for row in rows} == word_counts
    targets = {row.source: row.target for row in rows}
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source] += row.taken
    assert sum(targets.values()) == pytest.approx(sum(word_counts.values()))
    assert sampled_words == pytest.approx(targets, abs=32)


def test_removes_duplicate_lines_and_keeps_unique_lines(spark, folder):
    def count_lines(texts):
        return Counter(
            line.strip() for text in texts for line in text.split("\n") if line.strip()
        )

    rows = queries.deduplicated_lines(spark, folder).collect()
    before = count_lines(
        doc["text"] for doc in read_rows_by_id(folder, "documents").values()
    )
    after = count_lines(row.text for row in rows)
    near_duplicate_count = sum(
        removal.distance > 0 for row in rows for removal in row.removed_lines
    )
    assert (
        set(after.values()) == {1} and len(after) == len(before) - near_duplicate_count
    )


def test_piece_digests_match_sentencepiece(spark, folder):
    tokenizer = SentencePieceProcessor(model_file=queries.get_default_tokenizer_path())

    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        hash_inputs = np.array(ids, "<u4"), tokenizer.decode(ids).encode()
        return doc_id, len(ids), *(sha256(data).hexdigest() for data in hash_inputs)

    result = queries.piece_digests(spark, folder)
    docs = read_rows_by_id(folder, "documents")
    assert row_multiset(result) == Counter(
        build_expected_row(i, doc["text"]) for i, doc in docs.items()
    )
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)


def test_license_findings_flag_exactly_the_documents_with_license_text(spark, folder):
    docs = read_rows_by_id(folder, "documents")
    rows = queries.license_findings(spark, folder).collect()
    has_license = {row.doc_id: bool(row.licenses) for row in rows}
    assert has_license == {
        i: bool(re.search("icense|rights", doc["text"])) for i, doc in docs.items()
    }


@pytest.mark.parametrize(
    ("query", "label", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", (3, 1), 0.7),
        (queries.quality_scores, "quality", (5, 0), 0.3),
    ],
)
def test_classifier_meets_held_out_accuracy_without_label_leakage(
    spark, folder, tmp_path, query, label, fold, threshold
):
    labels = read_rows_by_id(folder, "labels")
    rows = sorted(query(spark, folder).collect())
    assert [row.doc_id for row in rows] == sorted(read_rows_by_id(folder, "documents"))
    for row in rows:
        assert row.held_out == (hash_bucket(row.doc_id, fold[0]) == fold[1])
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id][label] for row in held_out_rows])
        >= 0.93
    )

    for row in held_out_rows:
        labels[row.doc_id][label] ^= 1
    pq.write_table(
        pa.Table.from_pylist(list(labels.values())), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert sorted(query(spark, str(tmp_path)).collect()) == rows


def test_language_predictions_meet_held_out_accuracy(spark, folder):
    docs = read_rows_by_id(folder, "documents")
    rows = queries.language_predictions(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: hash_bucket(i, 4) == 2 for i in docs
    }
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) >= 0.97
