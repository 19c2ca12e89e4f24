"""Preprocess raw documents into token ids: filter toxicity, deduplicate lines and documents, decontaminate, tokenize.

Each stage takes the Spark session, the previous stage's output, and the table directory (see
:mod:`dayshelf.llm.queries`). All stages except the last preserve the input columns, regardless of their names. Null
and empty texts pass every filter and produce no token ids, long texts are not truncated, and empty input gives empty
output. Nulls in other columns pass through, and null ids sort first. Duplicate rows are reduced to one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from dayshelf.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    queries,
    sentence_pieces,
    toxicity,
)
from dayshelf.llm.work_tables import TempTables, materialise_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with null or empty text or a toxicity score below 0.5, including duplicates.

    The model is trained on the labelled documents.
    """
    scored_df = toxicity.score_toxicity(
        _pack_columns(docs), queries.build_toxicity_model(spark, sf_dir)
    )
    return _unpack_columns(
        scored_df.filter((col("toxicity") < 0.5) | (coalesce("text", lit("")) == ""))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, update ``n_chars``, and drop documents that become blank.

    Rows with the same id and text get the same result; the next stage deduplicates them.
    """
    deduped_df = line_dedup.dedup_lines(_pack_columns(docs))
    is_unchanged = size("removed_lines") == 0
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text").cast(docs.schema["n_chars"].dataType)
        )
        deduped_df = deduped_df.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unpack_columns(
        deduped_df.filter(is_unchanged | col("text").rlike(r"[^\x20\x09-\x0D]"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with a null id are always kept."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    contamination_df = decontamination.find_contamination(
        _pack_columns(docs), queries.read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(contamination_df.filter(col("n_hit") == 0))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, the piece count, digests of the ids and decoded text, and ``ids``."""
    encoded_df = sentence_pieces.encode_and_decode(
        docs, queries.load_piece_model(), keep=["doc_id"]
    )
    return encoded_df.select("doc_id", *queries.piece_digest_columns(), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialised under ``spark.checkpoint.dir``; only the final output is retained.
    """
    *filter_stages, encode_stage = (stage for _, stage in STAGES)
    docs = queries.read_table(spark, sf_dir, "documents")
    with TempTables(spark) as temp_tables:
        for stage in filter_stages:
            docs = temp_tables.store(stage(spark, docs, sf_dir))
        return materialise_table(encode_stage(spark, docs, sf_dir))


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, and pack the other columns into a ``row`` struct so operators can't overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_columns(df: DataFrame) -> DataFrame:
    return df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
