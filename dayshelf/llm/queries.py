"""Predefined corpus jobs. Each takes a session and a directory of Parquet tables and returns a row per document or page.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``), ``benchmark``
(``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``). Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable. Output files are written to
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
)

from dayshelf.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    quality_classifier,
    quality_rules,
    secret_scan,
    sentence_pieces,
    token_files,
    toxicity,
    warc,
)
from dayshelf.llm.training import in_fold
from dayshelf.storage.scratch import new_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
# Documents where crc32(doc_id) % folds == remainder are held out of training for model evaluation.
HOLDOUT_FOLDS = {
    "toxic": {"folds": 5, "remainder": 0},
    "quality": {"folds": 3, "remainder": 1},
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back to build an index of positions, lengths and checksums."""
    output_path = out_dir or new_scratch_path(spark)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs,
        output_path,
        _resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return token_files.read_token_files(spark, output_path, with_ids=False)


def web_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read them back to build a page index."""
    output_path = out_dir or new_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), output_path)
    return warc.build_page_index(
        warc.read_archives(warc.list_committed_archives(spark, output_path))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, with a count and digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, table_name)
        for table_name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark, keep=["doc_id"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking those whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join.cluster_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = build_toxicity_model(spark, data_dir)
    return _select_predictions(
        toxicity.score_toxicity(docs, model, keep=["doc_id"]), "toxicity", "toxic"
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenized_df = sentence_pieces.encode_and_decode(
        docs, load_piece_model(tokenizer_dir), keep=["doc_id"]
    )
    return tokenized_df.select("doc_id", *piece_digest_columns())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.train_quality_model(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return _select_predictions(
        quality_classifier.score_quality(docs, model, keep=["doc_id"]),
        "quality",
        "quality",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the kinds and positions of credentials in each document. Secret values are never included."""
    scanned_df = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        _list_digest(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS))).alias(
            "base_sha256"
        ),
        array_join(format_spans(col("secrets")), ",").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one word, and report the removed line numbers."""
    return line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the line model and apply the quality rules to every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.apply_quality_rules(
        docs, quality_rules.train_line_model(docs), keep=["doc_id"]
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the ``labels`` table, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(**HOLDOUT_FOLDS[label_col])
    )
    return labels.select("doc_id", col(label_col).alias("label"))


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout fold."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.train_toxicity_model(
        docs, read_training_labels(spark, data_dir, "toxic")
    )


def load_piece_model(tokenizer_dir: str | None = None) -> sentence_pieces.PieceModel:
    """Load the SentencePiece model used by these jobs."""
    return sentence_pieces.PieceModel(
        _resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )


def piece_digest_columns() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` (comma-separated decimals) and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        _list_digest(col("ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _list_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


def _select_predictions(
    scored_df: DataFrame, score_col: str, label_col: str
) -> DataFrame:
    predicted = (col(score_col) >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        in_fold(**HOLDOUT_FOLDS[label_col]).alias("held_out"),
        col(score_col).alias("score"),
        predicted,
    )
