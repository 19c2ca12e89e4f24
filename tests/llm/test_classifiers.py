import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from dayshelf.llm import queries
from dayshelf.llm.boosting import BoostedTrees, IsotonicCalibration
from dayshelf.llm.quality_classifier import (
    ByteNetwork,
    score_quality,
    train_quality_model,
)
from dayshelf.llm.toxicity import score_toxicity, train_toxicity_model
from dayshelf.llm.training import sample_labelled_docs, limit_by_bytes
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_low_quality_text,
    generate_prose,
    generate_words,
    generate_edge_case_rows,
    add_conflicting_columns,
    write_tables,
)

# Synthetic abuse for the tests: two known insults, plus invented words that can only be learned from the labels.
ABUSIVE_WORDS = ["idiot", "moron", "grobnak", "zlurg", "fnordwit", "plonkus"]


def inject_abusive_words(rng, text):
    words = text.split(" ")
    for word in rng.sample(ABUSIVE_WORDS, 3):
        words.insert(rng.randint(0, len(words)), word)
    return " ".join(words)


def generate_labelled_corpus(num_docs=700):
    rng, documents, labels = random.Random(5), [], []
    for doc_id in range(1000, 1000 + num_docs):
        is_good = rng.random() < 0.75
        is_toxic = rng.random() < 0.2
        text = (
            generate_prose(rng, rng.randint(3, 12))
            if is_good
            else generate_low_quality_text(rng, rng.randint(60, 140))
        )
        documents.append(
            (doc_id, inject_abusive_words(rng, text) if is_toxic else text)
        )
        labels.append((doc_id, int(is_good), int(is_toxic)))
    return documents, labels


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    trees = BoostedTrees.fit(features[:2000], labels[:2000])
    assert np.mean((trees.margins(features[2000:]) > 0) == labels[2000:]) > 0.95


def test_calibration_pools_adjacent_violators_and_ties():
    calibration = IsotonicCalibration.fit(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibration(np.array([-9, 1, 2, 3, 3.5, 9])) == pytest.approx(
        [0, 0, 1 / 3, 1 / 3, 2 / 3, 1]
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork()
    vars(network).update(
        {
            name: param + rng.normal(0, 0.1, param.shape)
            for name, param in vars(network).items()
        }
    )
    texts = pa.array([generate_prose(random.Random(1), 4), "short", ""])
    labels = np.array([1, 0, 1])

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.score(texts))).sum()

    for param, gradient in zip(network.parameters, network.gradients(texts, labels)):
        loss_before = compute_loss()
        delta = rng.normal(0, 1e-8, param.shape)
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_every_input_byte_affects_network_score():
    network = ByteNetwork()
    network.output += 0.01
    texts = ["a" * 400] + ["a" * pos + "#" + "a" * (399 - pos) for pos in range(400)]
    baseline_score, *perturbed_scores = network.score(pa.array(texts))
    assert baseline_score not in perturbed_scores


@pytest.mark.parametrize(
    "query, column, folds, remainder",
    [(queries.quality_scores, 1, 3, 1), (queries.toxicity_scores, 2, 5, 0)],
)
def test_held_out_accuracy_with_edge_case_rows(
    spark, tmp_path, query, column, folds, remainder
):
    def is_held_out(doc_id):
        return (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == remainder
        )

    documents, labels = generate_labelled_corpus()
    # Invert the held-out labels so that label leakage would lower accuracy instead of raising it.
    input_labels = [
        (i, 1 - is_good, 1 - is_toxic) if is_held_out(i) else (i, is_good, is_toxic)
        for i, is_good, is_toxic in labels
    ]
    input_labels += [
        input_labels[0],
        (None, 1, 1),
        (2, None, None),
        (3, 7, 7),
        (0, 1, 0),
        (99_999, 1, 1),
    ]
    documents += generate_edge_case_rows()
    result_df = query(
        spark, write_tables(tmp_path, documents=documents, labels=input_labels)
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    rows = result_df.collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, is_held_out(doc_id)) for doc_id, _ in documents
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    rows_by_id = {row.doc_id: row for row in rows}
    assert rows_by_id[0].score == rows_by_id[1].score
    assert (
        np.mean(
            [
                rows_by_id[label[0]].predicted == label[column]
                for label in labels
                if is_held_out(label[0])
            ]
        )
        > 0.97
    )


def test_detects_obfuscated_abuse_at_end_of_long_text(spark):
    documents, labels = generate_labelled_corpus()
    labels_df = create_df(
        spark,
        [(doc_id, is_toxic) for doc_id, _, is_toxic in labels],
        "doc_id long, label int",
    )
    model = train_toxicity_model(create_df(spark, documents), labels_df)
    clean_text = generate_prose(random.Random(9), 400)
    toxic_suffixes = ["You 1d10t, GR0BN@K, m0r0n!", "**zlurg** plonkus$$$ fnordwit***"]
    scores = model.score(
        pa.array([clean_text, *(f"{clean_text} {suffix}" for suffix in toxic_suffixes)])
    )
    assert scores[0] < 0.5 < min(scores[1:])


def test_learns_stem_repeated_in_few_toxic_documents(spark):
    rng = random.Random(2)

    def generate_toxic_text():
        return " ".join(
            f"{generate_prose(rng, 2)} grobnak{word}" for word in generate_words(rng, 4)
        )

    texts = [
        *(generate_toxic_text() for _ in range(8)),
        *(generate_prose(rng, rng.randint(3, 12)) for _ in range(200)),
    ]
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id < 8)) for doc_id in range(len(texts))],
        "doc_id long, label int",
    )
    model = train_toxicity_model(create_df(spark, list(enumerate(texts))), labels_df)
    assert (
        np.mean(
            model.score(pa.array([generate_toxic_text() for _ in range(50)])) >= 0.5
        )
        >= 0.9
    )
    assert (
        np.mean(
            model.score(pa.array([generate_prose(rng, 8) for _ in range(200)])) >= 0.5
        )
        <= 0.01
    )


def test_single_document_adds_no_lexicon_terms(spark):
    docs_df = create_df(spark, [(1, "harbour " * 50), (2, "a quiet day")])
    model = train_toxicity_model(
        docs_df, create_df(spark, [(1, 1), (2, 0)], "doc_id long, label int")
    )
    assert len(model.lexicon.terms) == 0


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    docs_df = spark.range(3000).selectExpr("id AS doc_id", "'ten bytes.' AS text")
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 2 AS label")
    sample_df = sample_labelled_docs(docs_df, labels_df, 40)
    assert sample_df.count() == 40
    assert to_multiset(sample_df.collect()) == to_multiset(
        sample_labelled_docs(docs_df, labels_df.repartition(5), 40).collect()
    )
    assert limit_by_bytes(sample_df, 255).count() == 25


@pytest.mark.parametrize(
    "train, score, name, untrained",
    [
        (train_quality_model, score_quality, "quality", 0.5),
        (train_toxicity_model, score_toxicity, "toxicity", 0.0),
    ],
)
def test_empty_tables_and_conflicting_columns(spark, train, score, name, untrained):
    model = train(
        add_conflicting_columns(create_df(spark, []), "label", "fold"),
        create_df(spark, [], "doc_id long, label int"),
    )
    assert score(create_df(spark, []), model).collect() == []
    (row,) = score(
        add_conflicting_columns(create_df(spark, [(1, "text")]), name), model
    ).collect()
    assert row[name] == pytest.approx(untrained, abs=0.01) and row["a.b`c"] == "mine"
