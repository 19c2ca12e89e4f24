"""Small synthetic corpora for tests."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ba ko ri mu te sha lon vi der pö ñu ext ama qui".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "Two words",
    "  padded   with\tall\vkinds\fof\r\nspace  ",
    "no break and\u0085other\x1cspaces",
    "nul\x00inside and nul\x00 after nul",
    "ÄÖÜ äöü İı ſ K ΣΑΣ é ́x",
    "日本語のテキスト 🙂🙂 \U000e0100 �",
    "▁marks▁▁in ▁ the text▁",
    "<|endoftext|> <s> </s> <0x41> it's they'RE 12345",
    "x" * 3000,
    " " * 70 + "indented" + " " * 33,
    "again " * 400,
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_words(rng: random.Random, num_words):
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_sentences):
    sentences = [
        " ".join(generate_words(rng, rng.randint(8, 16))).capitalize() + "."
        for _ in range(num_sentences)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def generate_low_quality_text(rng: random.Random, num_words):
    words = generate_words(rng, num_words)
    return rng.choice(
        [
            " | ".join(words),
            " ".join(word + rng.choice("#$%&*") * 3 for word in words),
            " ".join(word.upper() + "!!" for word in words),
            " ".join(word for word in words[:6] for _ in range(num_words // 6)),
        ]
    )


def generate_edge_case_rows(seed=0):
    """Generate edge-case texts, a text longer than a task's slice, a duplicate row, and duplicate, null and extreme IDs."""
    rng = random.Random(seed)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(rng, 12_000),
                *(generate_prose(rng, 6) for _ in range(8)),
            ]
        )
    )
    id_edge_cases = [
        (rows[-2][0], generate_prose(rng, 2)),
        (None, generate_prose(rng, 2)),
        (-(2**63), "low"),
        (2**63 - 1, "high"),
    ]
    return [*rows, rows[-1], *id_edge_cases]


def create_df(spark, rows, schema="doc_id long, text string"):
    names = [field.split()[0] for field in schema.split(", ")]
    columns = [pa.array(column) for column in zip(*rows)] or [pa.nulls(0)] * len(names)
    return spark.createDataFrame(pa.table(columns, names), schema).coalesce(3)


def add_conflicting_columns(docs, *names):
    """Add the named columns, plus some likely to cause name collisions or quoting errors in any operator."""
    for name in (*names, "c0", "row", "a.b`c"):
        docs = docs.selectExpr("*", f"'mine' AS `{name.replace('`', '``')}`")
    return docs


def write_tables(output_dir: Path, **tables):
    schemas = {
        "documents": {"doc_id": pa.int64(), "text": pa.string()},
        "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        "benchmark": {"item_id": pa.int64(), "text": pa.string()},
        "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    }
    for name, rows in tables.items():
        records = [dict(zip(schemas[name], row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schemas[name])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def to_multiset(rows):
    """Count rows for order-independent comparison, converting lists to hashable tuples."""
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
