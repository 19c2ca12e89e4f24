import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dayshelf.llm import jaccard_join, queries, signature_tree
from dayshelf.llm.arrays import mix64
from dayshelf.llm.components import connected_components
from dayshelf.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from dayshelf.llm.work_tables import TempTables
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_words,
    lower_ascii,
    generate_edge_case_rows,
    plain_words,
    add_conflicting_columns,
    write_tables,
)


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        labels = (
            labels
            if low == high
            else {
                node: low if label == high else label for node, label in labels.items()
            }
        )
    return labels


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def reference_clusters(rows, width=5, percent=80):
    def build_shingles(text):
        words = tuple(plain_words(lower_ascii(text)))
        return {
            words[start : start + width]
            for start in range(max(1, len(words) - width + 1))
            if words
        }

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if None not in (a, b) and is_similar(x, y, percent)
    ]
    labels = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return to_multiset(
        (doc_id, len(shingles), labels[doc_id]) for doc_id, shingles in shingle_sets
    )


def as_tokens(values):
    return np.sort(mix64(np.array(list(values), np.uint64)))


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice("xyz")
    return words


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 14), min_size=1), st.booleans()),
        min_size=1,
        max_size=80,
    ),
    st.integers(1, 100),
)
def test_signature_trees_never_prune_similar_pairs(members, percent):
    sets, sides = zip(*members)
    pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if len(set(sides)) == 1 or sides[a] != sides[b]
    ]
    expected = find_connected_components(
        range(len(sets)),
        [(a, b) for a, b in pairs if is_similar(sets[a], sets[b], percent)],
    )
    labels = signature_tree.merge_similar_clusters(
        list(map(as_tokens, sets)), np.arange(len(sets)), np.array(sides), percent
    )
    assert labels.tolist() == list(expected.values())


def test_prefix_overlap_of_similar_sets_exceeds_slack():
    sizes = np.arange(1, 400)
    for percent in range(1, 101):
        prefix_lengths, slack = jaccard_join.compute_prefix_lengths(sizes, percent)
        min_overlap = -(-percent * np.add.outer(sizes, sizes) // (100 + percent))
        min_prefix_overlap = min_overlap - np.maximum.outer(
            sizes - prefix_lengths, sizes - prefix_lengths
        )
        assert (min_prefix_overlap > slack)[
            min_overlap <= np.minimum.outer(sizes, sizes)
        ].all()


def test_pruning_limits_exact_comparisons(monkeypatch):
    compared_pairs = []
    original_overlap = signature_tree._overlap
    monkeypatch.setattr(
        signature_tree,
        "_overlap",
        lambda *pair: compared_pairs.append(pair) or original_overlap(*pair),
    )
    similar_sets = [as_tokens([*range(100), 1000 + i]) for i in range(300)]
    dissimilar_sets = [
        as_tokens([*range(30), *range(100 * i, 100 * i + 70)]) for i in range(100, 400)
    ]
    labels = signature_tree.merge_similar_clusters(
        similar_sets + dissimilar_sets, np.arange(600), np.zeros(600, bool), 80
    )
    assert labels.tolist() == [0] * 300 + list(range(300, 600))
    assert len(compared_pairs) == 299


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 130)),
        (300, 300),
        (301, None),
        (100, 200),
    ]
    with TempTables(spark) as tables:
        actual = dict(
            connected_components(
                create_df(spark, edges, "a long, b long"), tables
            ).collect()
        )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [200, *range(101, 130)], 100
    )


def test_edge_case_rows_and_threshold_boundary(spark, tmp_path):
    rng = random.Random(4)
    words, rows = generate_words(rng, 104), generate_edge_case_rows()
    longest_text = max((text or "" for _, text in rows), key=len)
    # A document with 100 shingles, plus excerpts that contain exactly 80 and 79 of them.
    rows += [
        (100, " ".join(words)),
        (101, "\n".join(words[:84]).replace("a", "A")),
        (102, " ".join(words[-83:])),
    ]
    rows += [
        (103, "two  WORDS"),
        (104, ""),
        (None, "Two words"),
        (105, "again " * 9),
        (106, longest_text[2000:]),
    ]
    clusters_df = queries.near_duplicates(spark, write_tables(tmp_path, documents=rows))
    assert clusters_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
    ]
    actual = to_multiset(clusters_df.collect())
    assert actual == reference_clusters(rows)
    assert {(101, 80, 100), (102, 79, 102), (103, 1, 5), (104, 0, 104)} <= set(actual)


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 60)])
def test_multi_block_groups_match_reference_clusters(spark, width, percent):
    rng = random.Random(width)
    texts = [generate_words(rng, 90) for _ in range(3)]
    while len(texts) < 220:
        texts.append(
            apply_random_edits(
                rng,
                rng.choice(texts),
                rng.choice([0, 1, 2, 3] if width == 5 else [0, 5, 12, 20]),
            )
        )
    rows = list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))
    actual = to_multiset(
        cluster_near_duplicates(
            create_df(spark, rows), width, percent, block_docs=6
        ).collect()
    )
    assert actual == reference_clusters(rows, width, percent)
    assert 10 < len({component_id for _, _, component_id in actual}) < 150


def test_templated_pages_avoid_candidate_pair_explosion(spark, monkeypatch):
    row_counts = []
    original_links = jaccard_join._links
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda cells_df, *args: row_counts.append(cells_df.count())
        or original_links(cells_df, *args),
    )
    rng = random.Random(6)
    template, shared_prefix, *suffixes = (
        generate_words(rng, count) for count in (104, 104, 18, 18)
    )
    # Two templated pages match if they have at most 25 unique words combined. The two groups built on
    # shared_prefix fall just below the similarity threshold.
    texts = [
        template + generate_words(rng, num_unique)
        for num_unique in [9, *rng.choices(range(13, 25), k=200)]
    ]
    texts += [
        template[:60],
        *(shared_prefix + rng.choice(suffixes) + [f"copy{i}"] for i in range(200)),
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))
    assert to_multiset(
        cluster_near_duplicates(create_df(spark, rows), block_docs=6).collect()
    ) == reference_clusters(rows)
    assert sum(row_counts) < 2 * len(rows)


@pytest.mark.parametrize("percent", [50, 80])
def test_varied_set_sizes_and_duplicate_ids_match_reference_clusters(spark, percent):
    rng, rows = random.Random(percent), []
    for topic in range(150):
        vocabulary = [f"{topic}-{i}" for i in range(rng.randint(2, 30))]
        for _ in range(4):
            words = rng.sample(
                vocabulary,
                rng.randint(len(vocabulary) * percent // 110, len(vocabulary)),
            )
            rows.append(
                (
                    rng.randrange(2000),
                    " ".join(
                        words + generate_words(rng, rng.randint(0, 200 // percent))
                    ),
                )
            )
    actual = cluster_near_duplicates(
        create_df(spark, rows), 1, percent, block_docs=2
    ).collect()
    assert to_multiset(actual) == reference_clusters(rows, 1, percent)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "a b c"),
        (1, "A b c"),
        (1, "A b c"),
        (3, "other"),
        (4, None),
        (4, None),
        (None, "a b c"),
        (3, "x"),
    ]
    docs_df = add_conflicting_columns(create_df(spark, rows), "component_id", "count")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(row[:2] for row in deduped_df.collect()) == to_multiset(
        [rows[1], rows[3], rows[4], *rows[6:]]
    )


def test_empty_table(spark):
    assert cluster_near_duplicates(create_df(spark, [])).collect() == []
