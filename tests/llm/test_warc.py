import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from dayshelf.llm import queries, warc
from dayshelf.llm.warc_format import (
    GZIP_MAGIC,
    WarcReader,
    InvalidRecordError,
    pack_record,
)
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_edge_case_rows,
    add_conflicting_columns,
    write_tables,
)


def read_in_ranges(data, split_size):
    return [
        record.block
        for start in range(0, len(data), split_size)
        for record in WarcReader(pa.BufferReader(data)).records(
            start, start + split_size
        )
    ]


def make_archive(blocks, compression_level):
    return b"".join(
        pack_record({"WARC-Type": "resource"}, block, compression_level)
        for block in blocks
    )


@pytest.mark.parametrize("size", [1, 2, 7, 100, 10_000])
def test_reads_each_record_once_for_any_split_size(size):
    # Uncompressed gzip members store payloads verbatim, exposing false magic bytes, a plain gzip file and a nested archive.
    blocks = [
        b"",
        GZIP_MAGIC * 5,
        gzip.compress(b"no record"),
        make_archive([b"inner", b"records"], 6),
        b"\r\n\r\n",
    ]
    assert read_in_ranges(make_archive(blocks, 0), size) == blocks


def test_nested_archive_spanning_multiple_splits_is_one_record():
    rng = random.Random(1)
    blocks = [
        b"first",
        make_archive([rng.randbytes(900) for _ in range(300)], 6),
        b"last",
    ]
    assert read_in_ranges(make_archive(blocks, 0), 20_000) == blocks


@pytest.mark.parametrize("size", [1, 30, 10_000])
def test_corrupt_archive_raises_for_any_split_size(size):
    members = [make_archive([block], 6) for block in (b"one", b"two", b"three")]
    # Deliberately corrupt the middle member or truncate the file.
    for corrupt_data in (
        members[0] + b"\0" + members[1][1:] + members[2],
        b"".join(members)[:-4],
    ):
        with pytest.raises(InvalidRecordError):
            read_in_ranges(corrupt_data, size)


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path):
    large_html, small_html = "é" * 500, "s" * 999
    pages = [
        (page_id, "http://example.org/", html)
        for page_id, html in generate_edge_case_rows()
    ]
    pages += [
        (100, None, large_html),
        (102, "/\r\nPage-ID: 7", large_html),
        (101, "", large_html),
        (None, "", large_html),
    ]
    pages += [
        (102, "", large_html),
        (110, "", small_html),
        (111, "", small_html),
        (112, "", "\r\n\r\nWARC/1.1\r\n"),
    ]
    index_df = queries.web_archives(
        spark, write_tables(tmp_path, pages=pages), str(tmp_path / "out")
    )
    assert [dtype for _, dtype in index_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
        "bigint",
    ]

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 102
        type_and_reference = ("revisit", 102) if is_revisit else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    assert to_multiset(index_df.collect()) == to_multiset(
        build_expected_row(*page) for page in pages
    )

    content = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "out").glob("*.warc.gz")
    )
    assert content.count(large_html.encode()) == 2
    records = warc.read_archives(
        warc.find_archives(spark, tmp_path / "out"), split_bytes=5000
    ).collect()
    assert (
        len({record.headers["warc-record-id"] for record in records})
        == len(records)
        == len(pages)
    )


def test_extra_columns_are_ignored(spark, tmp_path):
    pages_df = create_df(
        spark, [(1, "u", "<p>")], "page_id long, url string, html string"
    )
    warc.write_archives(
        add_conflicting_columns(pages_df, "payload", "identity", "refers_to"),
        tmp_path / "out",
    )
    (record,) = warc.read_archives(
        warc.list_committed_archives(spark, tmp_path / "out")
    ).collect()
    assert (record.payload, record.headers["warc-type"]) == (b"<p>", "response")


def test_empty_table(spark, tmp_path):
    assert queries.web_archives(spark, write_tables(tmp_path, pages=[])).collect() == []
