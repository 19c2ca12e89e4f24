"""Removes every line that duplicates an earlier line of the corpus, exactly or within a few word edits.

1. Lines are fingerprinted, and exact duplicates are reduced to their first occurrence.
2. A line that shares no long segment with a different line can't be a near duplicate. This lossless filter prunes most
   lines.
3. The remaining candidates emit all their deletion variants as hashed join keys. For each pattern of deleted positions,
   a line is joined only to the earliest line with the same variant. That is sufficient, so even a template used by a
   third of the corpus produces no more pairs than it has lines.
4. The edit distance of each pair is verified.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dayshelf.llm.arrays import to_list_array, lengths_to_offsets, parent_indices
from dayshelf.llm.batches import with_arrow_columns, split_batches
from dayshelf.llm.edit_variants import (
    deletion_variants,
    segment_keys,
    is_within_edit_distance,
)
from dayshelf.llm.words import Words, split_lines
from dayshelf.llm.work_tables import TempTables, materialise_table

# The columns that identify a line, in sort order. The text hash distinguishes rows that share an id.
_LINE_KEY = "doc_id", "text_hash", "line_no"
_LINES_SCHEMA = "doc_id long, text_hash long, line_no int, high long, low long, segments array<long>"
_VARIANTS_PER_BATCH = 1 << 16


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_words: int = 5) -> DataFrame:
    """Remove from ``text`` each line within ``max_edits`` word edits of an earlier line, and add ``removed_lines``.

    Lines end at line feeds and are numbered from 0. They are compared case-sensitively as sequences of words separated
    by ASCII whitespace. An edit inserts, deletes or replaces a word. Lines with fewer than ``min_words`` words must
    match exactly, and blank lines are always kept. Lines are ordered by ``doc_id`` (nulls first) and then by line
    number, and an earlier line counts even if it is itself removed. A line of n words that has a near neighbour
    generates about n ** max_edits keys.

    Texts and lines may have any length. Every row is returned, with null and empty texts unchanged. Different texts
    with the same id are ordered by their hash; rows with the same id and text are one document and get the same result.
    Other columns pass through, but an existing ``removed_lines`` is overwritten. Empty input gives an empty result.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    texts = docs.select(_document_key().alias("document"), "text")
    with TempTables(docs.sparkSession) as tables:
        lines = tables.store(_lines(texts, max_edits, min_words))
        occurrences = lines.select("high", "low", struct(*_LINE_KEY).alias("place"))
        duplicates = occurrences.groupBy("high", "low").agg(
            F.min("place").alias("first"), count("*").alias("n")
        )
        duplicates = tables.store(duplicates.filter(col("n") > 1).drop("n"))
        is_duplicate = coalesce(struct(*_LINE_KEY) > col("first"), lit(False))
        flagged = lines.join(duplicates, ["high", "low"], "left").select(
            *_LINE_KEY, "segments", is_duplicate.alias("is_copy")
        )
        flagged = tables.store(flagged)

        candidates = tables.store(
            _with_line_text(
                _find_candidate_lines(flagged.filter(~col("is_copy")), tables), texts
            )
        )
        removed = (
            flagged.filter("is_copy")
            .select(*_LINE_KEY)
            .union(_find_near_duplicate_lines(candidates, max_edits, tables))
        )
        removals = materialise_table(
            _aggregate_by_document(
                removed, sort_array(collect_set("line_no")).alias("removed_lines")
            )
        )

    rows = docs.select(_document_key().alias("document"), struct("*").alias("row"))
    joined = rows.join(removals.hint("shuffle_hash"), "document", "left")
    removed_line_nos = col("removed_lines")
    text_lines = col("split")
    joined = joined.withColumn(
        "split",
        explode(array(when(removed_line_nos.isNotNull(), split("row.text", "\n")))),
    )
    retained_line_nos = array_except(
        sequence(lit(0), size(text_lines) - 1), removed_line_nos
    )
    text = coalesce(
        array_join(
            transform(retained_line_nos, lambda line_no: text_lines[line_no]), "\n"
        ),
        "row.text",
    )
    row = (
        col("row")
        .withField("text", text)
        .withField("removed_lines", coalesce(removed_line_nos, array()))
    )
    return joined.select(row.alias("row")).select("row.*")


def _document_key() -> Column:
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def _aggregate_by_document(line_keys: DataFrame, aggregate: Column) -> DataFrame:
    return line_keys.groupBy(struct("doc_id", "text_hash").alias("document")).agg(
        aggregate
    )


def _lines(texts: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Return the line key, 128-bit fingerprint and segment keys of every non-blank line."""

    def fingerprint_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            lines, bounds = split_lines(batch["text"])
            words = Words(lines)
            word_hashes, non_blank = words.hashes(), np.flatnonzero(words.counts)
            starts, counts, row_indices = (
                words.bounds[non_blank],
                words.counts[non_blank],
                parent_indices(np.diff(bounds))[non_blank],
            )
            digests = (
                xxhash.xxh3_128_digest(word_hashes[a:b])
                for a, b in pairwise([*starts.tolist(), len(word_hashes)])
            )
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            fuzzy_mask = (counts >= min_words) & (max_edits > 0)
            keys = segment_keys(
                word_hashes, starts[fuzzy_mask], counts[fuzzy_mask], max_edits
            ).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "text_hash": batch["text_hash"].take(row_indices),
                    "line_no": (non_blank - bounds[row_indices]).astype(np.int32),
                    "high": high,
                    "low": low,
                    "segments": to_list_array(
                        keys.ravel(), lengths_to_offsets(fuzzy_mask) * keys.shape[1]
                    ),
                }
            )

    return texts.select("document.*", "text").mapInArrow(
        fingerprint_lines, _LINES_SCHEMA
    )


def _find_candidate_lines(lines: DataFrame, tables: TempTables) -> DataFrame:
    """Return the keys of lines that share a segment key with another line, with an order-preserving ``line_id``."""
    keys = lines.select(*_LINE_KEY, explode("segments").alias("key"))
    shared_keys = tables.store(
        keys.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    line_keys = (
        keys.join(shared_keys.hint("shuffle_hash"), "key", "semi")
        .select(*_LINE_KEY)
        .distinct()
    )
    return tables.store(
        line_keys.orderBy(*_LINE_KEY).withColumn(
            "line_id", monotonically_increasing_id()
        )
    )


def _with_line_text(line_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``line`` column with the text of each line."""
    keys_by_document = _aggregate_by_document(
        line_keys, collect_list(struct("line_no", "line_id")).alias("wanted")
    )
    joined = texts.join(keys_by_document.hint("shuffle_hash"), "document")
    # The explode makes Spark split each text once instead of once per requested line.
    split_texts = joined.select(
        "document.*", "wanted", explode(array(split("text", "\n"))).alias("split")
    )
    lines = transform(
        "wanted",
        lambda line_ref: line_ref.withField("line", col("split")[line_ref["line_no"]]),
    )
    return split_texts.select("doc_id", "text_hash", inline(lines)).dropDuplicates(
        ["line_id"]
    )


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, tables: TempTables
) -> DataFrame:
    """Return the keys of lines within ``max_edits`` of a line with a smaller ``line_id``."""
    variants = tables.store(_explode_deletion_variants(lines, max_edits))
    shared_keys = variants.groupBy("key").agg(
        (F.min("line_id") < F.max("line_id")).alias("is_shared")
    )
    shared_keys = tables.store(shared_keys.filter("is_shared").select("key"))
    variants = tables.store(
        variants.join(shared_keys.hint("shuffle_hash"), "key", "semi")
    )
    earliest = variants.groupBy("key", "deleted").agg(
        F.min("line_id").alias("earlier_id")
    )
    earliest = tables.store(earliest.select("key", "earlier_id").distinct())
    matches = variants.join(earliest, "key").filter(col("earlier_id") < col("line_id"))
    earlier_lines = lines.select(
        col("line_id").alias("earlier_id"), col("line").alias("earlier_line")
    )
    pairs = (
        matches.select("line_id", "earlier_id")
        .distinct()
        .join(earlier_lines, "earlier_id")
        .join(lines, "line_id")
    )

    def verify_pairs(left_lines: pa.Array, right_lines: pa.Array) -> list[list[bool]]:
        return [
            [
                is_within_edit_distance(left, right, max_edits)
                for left, right in zip(
                    _to_word_sequences(left_lines), _to_word_sequences(right_lines)
                )
            ]
        ]

    verified = with_arrow_columns(
        pairs,
        verify_pairs,
        "is_near boolean",
        inputs=["line", "earlier_line"],
        keep=_LINE_KEY,
    )
    return verified.filter("is_near").select(*_LINE_KEY)


def _explode_deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per deletion variant of each line, with its ``key`` and its deleted-position hash, ``deleted``."""

    column_names = ["line_id", "key", "deleted"]

    def to_record_batch(chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(arrays).view(np.int64) for arrays in zip(*chunks)],
            column_names,
        )

    def generate_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks, n_buffered = [], 0
        for batch in split_batches(batches, "line"):
            for line_id, word_hashes in zip(
                batch["line_id"].to_pylist(), _to_word_sequences(batch["line"])
            ):
                for keys, position_hashes in deletion_variants(word_hashes, max_edits):
                    chunks.append((np.full(len(keys), line_id), keys, position_hashes))
                    n_buffered += len(keys)
                    if n_buffered >= _VARIANTS_PER_BATCH:
                        yield to_record_batch(chunks)
                        chunks, n_buffered = [], 0
        if chunks:
            yield to_record_batch(chunks)

    return lines.select("line_id", "line").mapInArrow(
        generate_variants, "line_id long, key long, deleted long"
    )


def _to_word_sequences(lines: pa.Array) -> list[np.ndarray]:
    words = Words(lines)
    word_hashes = words.hashes()
    return [word_hashes[start:end] for start, end in pairwise(words.bounds.tolist())]
