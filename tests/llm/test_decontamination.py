import hashlib
import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dayshelf.llm import queries
from dayshelf.llm.decontamination import BenchmarkIndex, find_contamination
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_words,
    lower_ascii,
    generate_edge_case_rows,
    add_conflicting_columns,
    write_tables,
)


def reference_search(text, items, window=10):
    def tokenize(value):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(value)))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(window, len(item_words))
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if item_words
        }
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


TEXTS = st.lists(
    st.sampled_from(["a", "A", "b", "é", "É", "long_word9", "-"]), max_size=200
).map(" ".join)


@settings(deadline=None)
@given(
    st.lists(TEXTS, min_size=1, max_size=20),
    st.lists(TEXTS, max_size=4),
    st.integers(1, 6),
)
def test_index_scan_finds_all_occurrences(texts, items, window):
    index = BenchmarkIndex(
        pa.array(range(len(items)), pa.int64()), pa.array(items, pa.string()), window
    )
    word_counts, hit_counts, spans, item_ids = index.scan(pa.array(texts))
    for i, text in enumerate(texts):
        hit_positions = [
            pos
            for span in spans[i].as_py()
            for pos in range(span["start"], span["end"])
        ]
        assert (word_counts[i], hit_positions, item_ids[i]) == reference_search(
            text, enumerate(items), window
        )
        assert hit_counts[i] == len(hit_positions)


def make_contaminated_corpus():
    rng = random.Random(3)
    passages = [generate_words(rng, 30) for _ in range(3)]
    items = [
        (item_id, " ".join(words)) for item_id, words in zip((2, 10, None), passages)
    ]
    items += [
        items[0],
        (2, "two WORDS"),
        (30, items[1][1]),
        (4, None),
        (5, "?!"),
        (6, "again " * 12),
    ]
    rows = generate_edge_case_rows() + [
        (100, "Before: " + ", ".join(passages[0][5:15]).title() + " after"),
        (101, " ".join(passages[0][:9])),
        (102, " ".join(passages[0][9:18])),
        (103, " ".join(passages[1] + generate_words(rng, 300) + passages[0][:12])),
        (104, " ".join(passages[2])),
    ]
    return rows, items


def test_edge_case_rows_and_injected_benchmark_passages(spark, tmp_path):
    rows, items = make_contaminated_corpus()
    report_df = queries.benchmark_overlap(
        spark, write_tables(tmp_path, documents=rows, benchmark=items)
    )
    assert [dtype for _, dtype in report_df.dtypes] == ["bigint"] * 4 + [
        "string",
        "boolean",
    ]

    def build_expected_row(doc_id, text):
        word_count, hit_positions, matched_ids = reference_search(text, items)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        return (
            doc_id,
            word_count,
            len(hit_positions),
            len(matched_ids),
            digest,
            bool(hit_positions),
        )

    assert to_multiset(report_df.collect()) == to_multiset(
        build_expected_row(*row) for row in rows
    )


def test_result_is_independent_of_block_size_and_preserves_extra_columns(spark):
    rows, items = make_contaminated_corpus()
    docs_df = add_conflicting_columns(create_df(spark, rows[-6:]), "n_hit", "item_ids")
    benchmark_df = create_df(spark, items, "item_id long, text string")
    single_block_df, multi_block_df = (
        find_contamination(docs_df, benchmark_df, block_bytes=size)
        for size in (10**6, 400)
    )
    assert single_block_df.columns == [
        "doc_id",
        "text",
        "c0",
        "row",
        "a.b`c",
        "n_words",
        "n_hit",
        "hit_spans",
        "item_ids",
    ]
    assert to_multiset(multi_block_df.collect()) == to_multiset(
        single_block_df.collect()
    )


def test_empty_tables(spark):
    non_empty_df = create_df(spark, [(1, "a b")])
    empty_df = create_df(spark, [])
    assert (
        find_contamination(empty_df, non_empty_df.toDF("item_id", "text")).collect()
        == []
    )
    assert find_contamination(
        non_empty_df, empty_df.toDF("item_id", "text")
    ).collect() == [(1, "a b", 2, 0, [], [])]
