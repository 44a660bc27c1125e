"""The pipeline on a made-up corpus, in which `grobwitz fyxhag` stands in for an insult."""

import random
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from concordat.llm import lines as line_dedup
from concordat.llm.queries import get_default_tokenizer_path, read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, prose

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN = range(100)
TOXIC = range(100, 130)
ODD = range(200, 200 + len(EDGE_CASE_TEXTS))
COPY, EDITED_COPY, WITH_FOOTER, REWRAPPED, PATCHY_COPY = range(150, 155)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(0)
    texts = {doc_id: prose(rng, 150) for doc_id in CLEAN}
    texts |= {
        doc_id: f"{prose(rng, 70)} grobwitz fyxhag {prose(rng, 70)}" for doc_id in TOXIC
    }
    texts[2] += "\nSubscribe to our newsletter today"
    texts[COPY], texts[EDITED_COPY] = texts[0], texts[1] + " and a few more words"
    texts[REWRAPPED] = textwrap.fill(texts[3] + " and a few more words", 200)
    texts[4] = textwrap.fill(texts[4], 100)
    texts[PATCHY_COPY] = texts[4].replace("\n", " with quite another ending\n", 2)
    texts[WITH_FOOTER] = "Its own line\nSubscribe to our newsletter, today!"
    texts |= dict(zip(ODD, EDGE_CASE_TEXTS))
    sources = ["a", "b", None]
    rows = [
        (i, text, None, sources[i % 3], len(text or "")) for i, text in texts.items()
    ]
    colliding_columns = {
        name: lit(1) for name in ("toxicity", "removed_lines", "pieces", "size", "doc")
    }
    docs = spark.createDataFrame([*rows, rows[5]], DOC_SCHEMA).withColumns(
        colliding_columns
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in (*CLEAN, *TOXIC)]

    path = tmp_path_factory.mktemp("corpus")
    docs.coalesce(2).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, folder, monkeypatch
):
    stage_inputs = []

    def make_stage_spy(stage):
        def stage_spy(spark, docs, sf_dir):
            assert docs.dtypes == read_table(spark, folder, "documents").dtypes
            stage_inputs.append(sorted(docs.collect(), key=lambda row: row.doc_id))
            return stage(spark, docs, sf_dir)

        return stage_spy

    stages = [(name, make_stage_spy(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokenized = corpus_pipeline.run(spark, folder).collect()
    raw, non_toxic, line_deduped, doc_deduped, mixed = stage_inputs

    def count_dropped_ids(before, after):
        return Counter(row.doc_id for row in before) - Counter(
            row.doc_id for row in after
        )

    assert count_dropped_ids(raw, non_toxic) == Counter(TOXIC)
    assert count_dropped_ids(non_toxic, line_deduped) == {
        COPY: 1,
        EDITED_COPY: 1,
        PATCHY_COPY: 1,
    }
    changed = [
        (row.doc_id, row.text, row.n_chars)
        for row in set(line_deduped) - set(non_toxic)
    ]
    assert changed == [(WITH_FOOTER, "Its own line", 12)]
    assert count_dropped_ids(line_deduped, doc_deduped) == {REWRAPPED: 1, 5: 1}
    assert set(mixed) < set(doc_deduped) and max(Counter(mixed).values()) == 3

    tokenizer = SentencePieceProcessor(model_file=get_default_tokenizer_path())
    for row, doc in zip(
        sorted(tokenized, key=lambda row: row.doc_id), mixed, strict=True
    ):
        ids = tokenizer.encode(doc.text, add_bos=True, add_eos=True)
        assert np.frombuffer(row.packed_ids, "<u4").tolist() == ids
        assert (row.doc_id, row.n_tokens) == (doc.doc_id, len(ids))
        assert row.is_lossless == ("▁" not in doc.text)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, folder, name, stage):
    assert stage(spark, spark.createDataFrame([], DOC_SCHEMA), folder).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, folder, name, stage):
    docs = read_table(spark, folder, "documents")
    all_null_df = spark.createDataFrame([(None,) * len(docs.columns)], docs.schema)
    docs = docs.where(col("doc_id").isin(5, *ODD)).union(all_null_df)
    input_ids = Counter(row.doc_id for row in docs.collect())
    result = stage(spark, docs, folder)
    output_ids = Counter(row.doc_id for row in result.collect())
    if name == "source_mix":
        assert output_ids and set(output_ids) <= set(input_ids) - {None, *ODD[:3]}
    else:
        assert output_ids == (
            Counter(set(input_ids)) if name == "jaccard_join" else input_ids
        )
    assert name == "sentencepiece" or result.dtypes == docs.dtypes


def test_lines_sharing_only_boilerplate_are_not_shuffled_for_comparison(
    spark, monkeypatch
):
    rng = random.Random(0)
    suffixes = [f"{rng.getrandbits(400):0100x}" for _ in range(600)]
    texts = [f"As has been said before in this place, {suffix}" for suffix in suffixes]
    texts += [f"{text}?" for text in texts[:5]]
    docs = spark.createDataFrame(
        [(n, t, None, "a", len(t)) for n, t in enumerate(texts)], DOC_SCHEMA
    )
    original_compare = line_dedup._compare
    assignment_counts = []

    def compare_spy(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_compare(assignments_df, *args)

    monkeypatch.setattr(line_dedup, "_compare", compare_spy)
    retained_rows = corpus_pipeline.drop_repeated_lines(spark, docs, "").collect()
    assert sorted(row.doc_id for row in retained_rows) == list(range(600))
    assert 0 < sum(assignment_counts) < 100
