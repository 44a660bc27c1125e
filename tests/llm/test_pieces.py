import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from concordat.llm.pieces import decode_ids, encode_texts, merge_symbols, round_trip
from concordat.llm.queries import get_default_tokenizer_path
from tests.llm.corpora import DOC_SCHEMA, make_docs_df, make_edge_case_docs_df

FRAGMENTS = [
    " ",
    "  ",
    " " * 19,
    "▁",
    "\n",
    "\r",
    "\t",
    "\x00",
    "the",
    "ing",
    "tion",
    "A",
    "aaaa",
]
FRAGMENTS += [
    "é",
    "é",
    "ß",
    "漢字",
    "мир",
    "\U0001f9ec",
    "12",
    "...",
    "==",
    "<s>",
    "�",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_default_tokenizer_path())


def test_bpe_merges_by_rank_then_leftmost_position():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"bc": 1, "ab": 2, "abc": 3, "cd": 4}) == ["abc", "d"]
    assert merge_symbols("", {}) == []


def test_encoding_and_decoding_match_sentencepiece(spark, library):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(1500)]
    docs = make_edge_case_docs_df(spark, ids="old", decoded="old", pieces="old")
    docs = docs.unionByName(
        make_docs_df(spark, [*texts, "ab" * 20_000], 100), allowMissingColumns=True
    )
    model_path = get_default_tokenizer_path()
    decoded_df = decode_ids(encode_texts(docs, model_path), model_path)
    rows = round_trip(decoded_df, model_path, check_texts=True).collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.ids == ids == np.frombuffer(row.pieces.packed, "<u4").tolist()
        assert row.decoded == library.decode(ids) == row.pieces.decoded


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(0)
    pieces = [
        "<unk>",
        "<s>",
        "</s>",
        "▁",
        "▁▁",
        "▁a",
        "x",
        "<0x20>",
        "<0xE2>",
        "<0x96>",
        "<0x81>",
    ]
    piece_ids = library.piece_to_id(pieces)
    valid_sequences = [rng.choices(piece_ids, k=rng.randint(1, 7)) for _ in range(3000)]
    expected = [(ids, library.decode(ids)) for ids in valid_sequences]
    expected += [(None, ""), ([], ""), ([None, -1, 10**6], library.decode([0, 0, 0]))]
    df = spark.createDataFrame(expected, "ids array<int>, expected string")
    assert (
        decode_ids(df, get_default_tokenizer_path())
        .where("NOT decoded <=> expected")
        .collect()
        == []
    )


def test_rejects_model_that_collapses_whitespace(spark, library, tmp_path):
    # Append the normaliser setting `remove_extra_whitespaces = true` to the serialised model.
    (tmp_path / "other.model").write_bytes(
        library.serialized_model_proto() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="differently"):
        encode_texts(make_docs_df(spark, ["a"]), str(tmp_path / "other.model"))


def test_empty_input_returns_no_rows(spark):
    assert (
        round_trip(
            spark.createDataFrame([], DOC_SCHEMA), get_default_tokenizer_path()
        ).collect()
        == []
    )
