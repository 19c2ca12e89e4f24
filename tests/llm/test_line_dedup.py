import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dayshelf.llm import queries
from dayshelf.llm.arrays import mix64
from dayshelf.llm.edit_variants import (
    deletion_variants,
    segment_keys,
    is_within_edit_distance,
)
from dayshelf.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_words,
    generate_edge_case_rows,
    plain_words,
    add_conflicting_columns,
    write_tables,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_token != right_token),
                )
            )
    return row[-1]


def reference_dedup(rows, max_edits, min_words):
    def is_duplicate(left, right):
        can_fuzzy_match = (
            min(len(left), len(right)) >= min_words
            and abs(len(left) - len(right)) <= max_edits
        )
        return (
            left == right or can_fuzzy_match and edit_distance(left, right) <= max_edits
        )

    seen, result = [], []
    for doc_id, text in sorted(rows):
        lines, removed_lines = text.split("\n"), []
        for line_no, words in enumerate(map(plain_words, lines)):
            if words and any(is_duplicate(words, seen_words) for seen_words in seen):
                removed_lines.append(line_no)
            seen.append(words)
        result.append(
            (
                doc_id,
                "\n".join(
                    line
                    for line_no, line in enumerate(lines)
                    if line_no not in removed_lines
                ),
                removed_lines,
            )
        )
    return to_multiset(result)


SEQUENCES = st.lists(st.integers(1, 2), min_size=4, max_size=9)


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(0, 3))
def test_sequences_within_edit_distance_share_segment_and_deletion_variant(
    left, right, max_edits
):
    hashed_pair = [mix64(np.array(values, np.uint64)) for values in (left, right)]
    is_match = edit_distance(left, right) <= max_edits
    assert is_within_edit_distance(*hashed_pair, max_edits) == is_match
    if is_match:
        segments = [
            set(
                segment_keys(hashes, np.array([0]), np.array([len(hashes)]), max_edits)[
                    0
                ]
            )
            for hashes in hashed_pair
        ]
        variants = [
            {key for keys, _ in deletion_variants(hashes, max_edits) for key in keys}
            for hashes in hashed_pair
        ]
        assert set.intersection(*segments) and set.intersection(*variants)


def test_emits_all_deletion_variants():
    keys, positions = map(
        np.concatenate,
        zip(*deletion_variants(mix64(np.arange(1, 7, dtype=np.uint64)), 2)),
    )
    assert len(keys) == len(set(keys)) == len(set(positions)) == 1 + 6 + 15


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_matches_brute_force_reference(spark, max_edits):
    rng = random.Random(max_edits)
    lines = [generate_words(rng, count) for count in (0, 1, 4, 5, 6, 9, 12)]
    while len(lines) < 300:
        words = list(rng.choice(lines))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "xyz", k=rng.randint(0, 1)
            )
        lines.append(words)
    rng.shuffle(lines)
    texts = [
        "\n".join(
            rng.choice([" ", " \t"]).join(words) for words in lines[pos : pos + 6]
        )
        for pos in range(0, 300, 6)
    ]
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    assert to_multiset(
        dedup_lines(create_df(spark, rows), max_edits).collect()
    ) == reference_dedup(rows, max_edits, 5)


def test_rejects_false_positive_variant_match_without_missing_true_match(spark):
    rows = [(1, "b a c d e f"), (2, "a b c d e f"), (3, "a x c d e f")]
    rows += [
        (doc_id, f"Posted by user{doc_id} on a Monday") for doc_id in range(10, 400)
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, rows), "removed_lines", "document", "split"
    )
    deduped_df = dedup_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect() if row.text) == [1, 2, 10]


def test_edge_case_rows(spark, tmp_path):
    rows = generate_edge_case_rows()
    null_id_text = dict(rows)[None]
    longest_text = max((text or "" for _, text in rows), key=len)
    extra_rows = [
        (100, f"new\n\n{null_id_text}\nTwo words\r\nnew\n"),
        (101, longest_text),
        (102, "x\ny"),
        (102, "x\nz"),
    ]
    deduped_rows = queries.deduplicated_lines(
        spark, write_tables(tmp_path, documents=rows + extra_rows)
    ).collect()
    texts_by_id = {
        doc_id: sorted(row.text for row in deduped_rows if row.doc_id == doc_id)
        for doc_id, _ in extra_rows
    }
    assert to_multiset(
        row for row in deduped_rows if row.doc_id not in texts_by_id
    ) == to_multiset((*row, []) for row in rows)
    assert texts_by_id[100] == ["new\n\n"] and texts_by_id[101] == [""]
    assert texts_by_id[102] in (["x\ny", "z"], ["x\nz", "y"])


def test_empty_table(spark):
    assert dedup_lines(create_df(spark, [])).collect() == []
