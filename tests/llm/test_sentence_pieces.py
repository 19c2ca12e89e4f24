import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from dayshelf.llm import queries
from dayshelf.llm.sentence_pieces import decode_ids, encode_texts
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_edge_case_rows,
    get_tokenizer_path,
    add_conflicting_columns,
    write_tables,
)


@pytest.fixture(scope="module")
def model():
    return queries.load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(queries.PIECE_MODEL))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text(" ▁\r\n=-.aeinrst", max_size=200), min_size=1, max_size=8
    )
)
def test_encode_and_decode_match_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts, num_threads=1)
    assert model.decode(ids).to_pylist() == [
        library.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.integers(0, 270) | st.sampled_from([0, 1, 35, 198, 172, 28705]),
            max_size=6,
        ),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, id_lists):
    assert model.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


@pytest.mark.parametrize(
    "repeated",
    [
        "日本語のテキストには、空白がありません。ABCdef+/09",
        "x",
        " ",
        "-=",
        "international",
    ],
)
def test_encodes_very_long_word(model, library, repeated):
    text = f"one {repeated * (200_001 // len(repeated))}word and others"
    assert model.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_edge_case_rows(spark, library, tmp_path):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "")
        digest_inputs = ",".join(map(str, ids)), library.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs),
        )

    rows = generate_edge_case_rows()
    digests_df = queries.sentence_piece_digests(
        spark, write_tables(tmp_path, documents=rows)
    )
    assert [dtype for _, dtype in digests_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    assert to_multiset(digests_df.collect()) == to_multiset(
        build_expected_row(*row) for row in rows
    )


def test_separate_encode_and_decode_preserve_extra_columns(spark, model):
    docs_df = add_conflicting_columns(
        create_df(spark, [(1, " Hello  wörld 🙂"), (2, None)]), "ids", "decoded"
    )
    rows = decode_ids(encode_texts(docs_df, model), model).collect()
    assert sorted((row.decoded, row.c0) for row in rows) == [
        ("", "mine"),
        (" Hello  wörld 🙂", "mine"),
    ]
    assert (
        decode_ids(spark.sql("SELECT CAST(NULL AS array<int>) AS ids"), model)
        .first()
        .decoded
        == ""
    )


def test_empty_table(spark, model):
    assert encode_texts(create_df(spark, []), model).collect() == []
