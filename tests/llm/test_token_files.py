import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dayshelf.llm import queries, stream_vbyte, text_encoder
from dayshelf.llm.arrays import flatten_bytes
from dayshelf.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_df,
    generate_edge_case_rows,
    get_tokenizer_path,
    add_conflicting_columns,
    write_tables,
)


@cache
def library(name, specials_as_text=False):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = specials_as_text
    return tokenizer


def reference_token_ids(name, texts, eos_id, specials_as_text=False):
    tokenizer = library(name, specials_as_text)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id]
        for text in texts
    ]


@pytest.fixture(scope="module")
def encoder():
    return text_encoder.TextEncoder(library(queries.WORD_TOKENIZER).to_str(), 2)


def assert_matches_reference_tokenizer(encoder, texts):
    packed_ids = [
        ids for _, batch in encoder.encode(pa.array(texts)) for ids in batch.to_pylist()
    ]
    actual = [np.frombuffer(ids, encoder.dtype).tolist() for ids in packed_ids]
    assert actual == reference_token_ids(queries.WORD_TOKENIZER, texts, 2)


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aSstİΣé\u0301'.,!_<|$1 \n\xa0"), min_size=1))
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    assert_matches_reference_tokenizer(encoder, texts)


def test_full_stem_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(text_encoder, "_REMEMBERED_STEMS", 4)
    small_cache_encoder = text_encoder.TextEncoder(
        library(queries.WORD_TOKENIZER).to_str(), 2
    )
    for text in ("two words", "Two further, different words", "further two"):
        assert_matches_reference_tokenizer(small_cache_encoder, [text])
    assert len(small_cache_encoder._stems) == 4


def test_encodes_any_word_final_character_before_punctuation(encoder):
    assert_matches_reference_tokenizer(
        encoder, [f"A{char}, {char * 2}?! I{char}" for char in map(chr, range(0x3100))]
    )


@given(
    st.lists(
        st.lists(
            st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
        )
    )
)
def test_stream_vbyte_round_trip(sequences):
    values = np.array(
        [value for sequence in sequences for value in sequence], np.uint32
    )
    lengths = np.array(list(map(len, sequences)), np.int64)
    control, data = (
        flatten_bytes(stream)[0] for stream in stream_vbyte.encode(values, lengths)
    )
    assert stream_vbyte.decode(control, data, lengths).tolist() == values.tolist()


def test_stream_vbyte_separates_control_and_data_bytes():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([5])
    )
    assert control.to_pylist() == [bytes([0b11100100, 0])]
    assert data.to_pylist() == [bytes([*range(1, 12), 0, 0, 0])]


def test_edge_case_rows_are_ordered_and_match_reference_token_ids(spark, tmp_path):
    rows = generate_edge_case_rows()
    index_df = queries.token_shards(spark, write_tables(tmp_path, documents=rows[::-1]))
    assert index_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    actual = sorted(index_df.collect(), key=lambda row: row.start)
    id_lists = reference_token_ids(
        queries.WORD_TOKENIZER, [text for _, text in rows], 2
    )
    expected = [
        (row[0], len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for row, token_ids in zip(rows, id_lists)
    ]
    assert to_multiset(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == to_multiset(expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]


def test_multiple_shards_with_whitespace_preserving_tokenizer(spark, tmp_path):
    docs_df = add_conflicting_columns(
        create_df(spark, list(enumerate(EDGE_CASE_TEXTS))), "ids", "start"
    )
    write_token_files(
        docs_df,
        tmp_path / "a b",
        get_tokenizer_path("byte_bpe_50k.json"),
        70_000,
        True,
        tokens_per_shard=200,
    )
    assert len(list((tmp_path / "a b").glob("*.tokens"))) > 3
    expected = reference_token_ids(
        "byte_bpe_50k.json", EDGE_CASE_TEXTS, 70_000, specials_as_text=True
    )
    assert [
        row.ids
        for row in read_token_files(spark, tmp_path / "a b").orderBy("start").collect()
    ] == expected

    token_counts = Counter(token for ids in expected for token in ids)
    ranks = (
        spark.read.parquet(str(tmp_path / "a b" / "ranks"))
        .filter("occurrences > 0")
        .collect()
    )
    assert [row[1:] for row in sorted(ranks)] == sorted(
        token_counts.items(), key=lambda item: (-item[1], item[0])
    )


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    output_dir = tmp_path / "tokens"
    docs_df = create_df(spark, [(1, "some words")])
    write_token_files(
        docs_df, output_dir, get_tokenizer_path(queries.WORD_TOKENIZER), 2
    )
    (shard,) = output_dir.glob("*.tokens")
    (output_dir / "shard-00000000-lost.tokens").write_bytes(shard.read_bytes()[:9])
    assert read_token_files(spark, output_dir).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(
            docs_df, output_dir, get_tokenizer_path(queries.WORD_TOKENIZER), 2
        )

    # Deliberately corrupt the last byte.
    shard.write_bytes(shard.read_bytes()[:-1] + b"\xff")
    with pytest.raises(Exception, match="damaged block"):
        read_token_files(spark, output_dir).count()


def test_empty_table(spark, tmp_path):
    assert (
        queries.token_shards(spark, write_tables(tmp_path, documents=[])).collect()
        == []
    )
