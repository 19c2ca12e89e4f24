"""Detects benchmark passages in documents, so that evaluation data doesn't leak into training data."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, xxhash64

from dayshelf.llm.arrays import to_list_array, count_true, distinct, concat_ranges
from dayshelf.llm.batches import with_arrow_columns
from dayshelf.llm.words import Words, make_translation_table
from dayshelf.llm.work_tables import materialise_table
from dayshelf.llm.wu_manber import PatternSet

_TRANSLATION_TABLE = make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)


class BenchmarkIndex:
    """An index of benchmark n-grams, with one pattern set per length so that short items don't slow other searches."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int) -> None:
        words = Words(texts, _TRANSLATION_TABLE)
        word_hashes = words.hashes()
        lengths = np.minimum(words.counts, window)
        self._item_ids = item_ids
        self._item_bounds = words.bounds
        self._pattern_sets = []
        for length in distinct(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            starts = concat_ranges(
                words.bounds[item_indices], words.counts[item_indices] - length + 1
            )
            self._pattern_sets.append(PatternSet(words, word_hashes, starts, length))

    def scan(
        self,
        texts: pa.Array,
        prior_spans: pa.Array | None = None,
        prior_ids: pa.Array | None = None,
    ) -> tuple:
        """Return each text's word count, hit count, hit spans and item ids, merged with any earlier scan's results."""
        words = Words(texts, _TRANSLATION_TABLE)
        word_hashes = words.hashes()
        is_hit = np.zeros(len(words), bool)
        matched_ids = (
            [set() for _ in range(len(texts))]
            if prior_ids is None
            else list(map(set, prior_ids.to_pylist()))
        )
        if prior_spans is not None:
            start, end = (field.to_numpy() for field in prior_spans.flatten().flatten())
            is_hit[
                concat_ranges(
                    np.repeat(words.bounds[:-1], prior_spans.value_lengths().to_numpy())
                    + start,
                    end - start,
                )
            ] = True
        for patterns in self._pattern_sets:
            for match_starts, pattern_ids in patterns.search(words, word_hashes):
                is_hit[match_starts[:, None] + np.arange(patterns.length)] = True
                order = np.argsort(match_starts)
                bounds = np.searchsorted(match_starts[order], words.bounds)
                for row in np.flatnonzero(np.diff(bounds)):
                    source_positions = patterns.origins(
                        distinct(pattern_ids[order[bounds[row] : bounds[row + 1]]])
                    )
                    item_indices = distinct(
                        np.searchsorted(self._item_bounds, source_positions, "right")
                        - 1
                    )
                    matched_ids[row].update(
                        self._item_ids.take(item_indices).drop_null().to_pylist()
                    )
        return (
            words.counts,
            count_true(is_hit, words.bounds),
            _find_flagged_runs(is_hit, words.bounds),
            list(map(sorted, matched_ids)),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 8 << 20,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Search each document for word n-grams from ``benchmark``, which has the columns ``item_id`` and ``text``.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram is ``window``
    consecutive words of an item, or all words of a shorter item. Adds ``n_words``, ``n_hit`` (words covered by any
    match), ``hit_spans`` (runs of those words, as end-exclusive word offsets) and the sorted ``item_ids``.

    The documents are never shuffled. The benchmark is measured and sent to the tasks in blocks of about
    ``block_bytes`` of text, each of which costs one pass over the documents.

    Null and empty texts have no words in either input, and long texts are never truncated. An item with a null id
    produces hits but isn't listed, duplicate item ids are listed once, and an n-gram shared by several items lists them
    all. Rows are processed independently, so duplicate rows and null ids are preserved. An empty benchmark produces no
    hits, and empty ``docs`` gives an empty result. The columns in ``keep`` (default: all) pass through unless an output
    column has the same name.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"n_words long, n_hit long, hit_spans array<struct<start: long, end: long>>, item_ids array<{id_type}>"
    input_cols = ["text"]
    for items, is_last in _collect_blocks(
        benchmark.select("item_id", "text").distinct(), block_bytes
    ):
        index = BenchmarkIndex(
            items["item_id"].combine_chunks(), items["text"].combine_chunks(), window
        )
        docs = with_arrow_columns(
            docs, index.scan, schema, inputs=input_cols, keep=keep if is_last else None
        )
        if not is_last:
            docs = materialise_table(docs)
            input_cols = ["text", "hit_spans", "item_ids"]
    return docs


def _collect_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[tuple[pa.Table, bool]]:
    items = items.filter(col("text") != "")
    n_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    for block in range(n_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block
        ).toArrow(), block == n_blocks - 1


def _find_flagged_runs(flags: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Return the ``start`` and ``end`` of each run of true flags within each sequence."""
    positions = np.flatnonzero(flags)
    sequence_ids = np.searchsorted(bounds, positions, "right") - 1
    run_offsets = np.flatnonzero(np.diff(positions + sequence_ids, prepend=-2) != 1)
    starts = positions[run_offsets] - bounds[sequence_ids[run_offsets]]
    runs = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_offsets, append=len(positions))], ["start", "end"]
    )
    return to_list_array(runs, np.searchsorted(positions[run_offsets], bounds))
