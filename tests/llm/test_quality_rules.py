import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from dayshelf.llm import queries
from dayshelf.llm.line_crf import UNKNOWN_LABEL, ChainCrf
from dayshelf.llm.quality_rules import apply_quality_rules
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_low_quality_text,
    generate_prose,
    generate_edge_case_rows,
    plain_words,
    add_conflicting_columns,
    write_tables,
)


def score_path(crf, features, path):
    return (features @ crf.weights) @ path + sum(
        crf.transitions[transition] for transition in pairwise(path)
    )


def reference_metrics(doc_id, text):
    words = plain_words(text)
    lines = [line for line in (text or "").split("\n") if plain_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_and_expected_counts_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(12, 3))
    offsets = np.array([0, 7, 7, 8, 12])
    labels = rng.choice([UNKNOWN_LABEL, UNKNOWN_LABEL, 0, 1], 12)
    best_path = []
    feature_counts = np.zeros(3)
    transition_counts = np.zeros((2, 2))
    for start, end in pairwise(offsets):
        seq_features, paths = features[start:end], list(
            product((0, 1), repeat=end - start)
        )
        best_path += max(paths, key=lambda path: score_path(crf, seq_features, path))
        paths = [
            path
            for path in paths
            if all(
                label in (UNKNOWN_LABEL, state)
                for label, state in zip(labels[start:], path)
            )
        ]
        potentials = np.exp([score_path(crf, seq_features, path) for path in paths])
        for path, probability in zip(paths, potentials / potentials.sum()):
            feature_counts += probability * (np.array(path) @ seq_features)
            for transition in pairwise(path):
                transition_counts[transition] += probability
    assert crf.viterbi(features, offsets).tolist() == best_path
    for actual, expected in zip(
        crf.expected_counts(features, offsets, labels),
        (feature_counts, transition_counts),
    ):
        assert actual == pytest.approx(expected)


def test_training_overrides_incorrect_prior():
    features = np.random.default_rng(0).normal(size=(600, 1))
    labels = (features[:, 0] > 0).astype(int)
    offsets = np.arange(0, 301, 10)
    fitted_crf = ChainCrf(np.array([-1.0]), np.zeros((2, 2))).fit(
        features[:300], offsets, labels[:300]
    )
    assert np.mean(fitted_crf.viterbi(features[300:], offsets) == labels[300:]) > 0.9


def test_edge_case_metrics_and_verdicts_for_prose_and_low_quality_text(spark, tmp_path):
    rng = random.Random(10)
    prose_rows = [(doc_id, generate_prose(rng, 8)) for doc_id in range(100, 160)]
    low_quality_rows = [
        (doc_id, generate_prose(rng, 1) + "\n" + generate_low_quality_text(rng, 90))
        for doc_id in range(200, 230)
    ]
    unique_words = [f"w{i}" for i in range(50)]
    boundary_texts = [
        " ".join(words)
        for words in (
            unique_words,
            unique_words[1:],
            unique_words[:30] + ["a"] * 30,
            unique_words[:30] + ["a"] * 31,
        )
    ]
    paragraph = generate_prose(rng, 6).replace("\n", " ")
    text_with_boilerplate = (
        f"Home | News | About\n\n{paragraph}\nCopyright 2024. All rights reserved."
    )
    rows = [
        *generate_edge_case_rows(),
        *prose_rows,
        *low_quality_rows,
        *enumerate(
            [*boundary_texts, "a\n \na\na \n \na\nb <c> a b", text_with_boilerplate],
            300,
        ),
    ]
    verdicts_df = queries.quality_verdicts(
        spark, write_tables(tmp_path, documents=rows)
    )
    assert [dtype for _, dtype in verdicts_df.dtypes[:8]] == ["bigint"] * 6 + [
        "boolean"
    ] * 2
    actual = verdicts_df.collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        reference_metrics(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)
    rows_by_id = {row.doc_id: row for row in actual}
    assert all(rows_by_id[doc_id].kept for doc_id, _ in prose_rows) and not any(
        rows_by_id[doc_id].kept for doc_id, _ in low_quality_rows
    )
    assert rows_by_id[305].kept and rows_by_id[305].boilerplate_lines == [0, 3]


def test_labels_ambiguous_line_from_context_and_preserves_extra_columns(spark):
    sentence = "This is a whole sentence of ordinary words, number {}."
    menu = "Home | News | About | Page {}"
    texts = [
        f"{context.format('one')}\nOpening hours today\n{context.format('two')}"
        for context in (sentence, menu)
    ]
    rows = apply_quality_rules(
        add_conflicting_columns(create_df(spark, list(enumerate(texts))), "kept")
    ).collect()
    assert sorted(
        (row.doc_id, row.boilerplate_lines, row.kept, row.c0) for row in rows
    ) == [
        (0, [], False, "mine"),
        (1, [0, 1, 2], False, "mine"),
    ]


def test_empty_table(spark, tmp_path):
    assert (
        queries.quality_verdicts(spark, write_tables(tmp_path, documents=[])).collect()
        == []
    )
