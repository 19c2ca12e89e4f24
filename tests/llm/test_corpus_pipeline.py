import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from dayshelf.llm import queries
from dayshelf.llm.work_tables import TempTables
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_words,
    generate_edge_case_rows,
    get_tokenizer_path,
    add_conflicting_columns,
    write_tables,
)
from tests.llm.test_classifiers import generate_labelled_corpus


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write input tables with a test case per stage; return their directory and the expected (doc_id, text) rows."""
    rng = random.Random(11)
    documents, labels = generate_labelled_corpus(300)
    non_toxic_rows = [
        row for row, (_, _, is_toxic) in zip(documents, labels) if not is_toxic
    ]
    duplicate_line, unique_line, benchmark_text = (
        " ".join(generate_words(rng, count)) for count in (200, 30, 25)
    )
    stage_cases = list(
        enumerate(
            [
                duplicate_line,
                duplicate_line,
                f"{duplicate_line} more\n{unique_line}",
                f"{duplicate_line} three further words",
                benchmark_text,
            ],
            100,
        )
    )
    edge_case_rows = generate_edge_case_rows()
    tables = {
        "documents": documents + stage_cases + edge_case_rows,
        "labels": labels,
        "benchmark": [(1, benchmark_text)],
    }
    return write_tables(tmp_path_factory.mktemp("corpus"), **tables), [
        *non_toxic_rows,
        (100, duplicate_line),
        (102, unique_line),
        *set(edge_case_rows),
    ]


def test_each_stage_removes_only_targeted_content(spark, planted):
    data_dir, expected = planted
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL)
    )
    actual = corpus_pipeline.run(spark, data_dir).select("doc_id", "ids").collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, reference_tokenizer.encode(text or "")) for doc_id, text in expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a\nb", 3), (2, "b\ncc", 4), (3, None, None)]]
)
def test_stages_preserve_input_columns(spark, planted, rows):
    input_df = create_df(spark, rows, "doc_id long, text string, n_chars long")
    docs_df = input_df = add_conflicting_columns(
        input_df, "toxicity", "removed_lines", "component_id", "n_hit", "ids"
    )
    with TempTables(spark) as tables:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs_df = tables.store(stage(spark, docs_df, planted[0]))
            assert docs_df.dtypes == input_df.dtypes
        expected = [(1, "a\nb", 3), (2, "cc", 2), (3, None, None)] if rows else []
        assert sorted(docs_df.collect()) == [(*row, *["mine"] * 8) for row in expected]
        assert corpus_pipeline.encode_pieces(spark, docs_df, planted[0]).count() == len(
            rows
        )
