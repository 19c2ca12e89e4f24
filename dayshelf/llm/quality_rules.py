"""Document quality rules for minimum length, repetition and content-to-boilerplate ratio.

A CRF (:mod:`~dayshelf.llm.line_crf`) labels each line as content or boilerplate, so ambiguous lines tend to take their
neighbours' label. It needs no manual labels: it is weakly supervised on sampled lines that simple heuristics can label
with confidence.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dayshelf.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    count_true,
    distinct,
    parent_indices,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from dayshelf.llm.batches import with_arrow_columns
from dayshelf.llm.line_crf import UNKNOWN_LABEL, ChainCrf
from dayshelf.llm.training import sample_by_id, limit_by_bytes
from dayshelf.llm.words import Words, split_lines
from dayshelf.llm.work_tables import TempTables

# Line features and their weights before training. Positive weights favour the content label.
_PRIOR_WEIGHTS = {
    "bias": -1.0,
    "log_words": 1.0,
    "ends_sentence": 2.0,
    "symbols_per_word": -10.0,
    "shouts_per_word": -4.0,
    "capitals_per_byte": -8.0,
    "digits_per_byte": -4.0,
    "stutters_per_word": -10.0,
    "repeats_a_line": -3.0,
    "is_notice": -6.0,
}
PRIOR_MODEL = ChainCrf(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([[1.0, 0.0], [0.0, 1.0]])
)

# Phrases typical of legal notices, banners and site navigation.
_BOILERPLATE_PATTERN = (
    r"all rights reserved|copyright|©|licensed under|privacy policy|terms of (use|service)|use[sd]? cookies"
    r"|enable javascript|sign (in|up)|log ?in|subscribe|read more|click here"
)
_MAX_BOILERPLATE_WORDS = 30
_IS_SYMBOL = bytes(code in b"#*$%&|<>" for code in range(256))
# Final UTF-8 bytes of . ! ? " ), the closing quotes, the ellipsis and the ideographic full stop.
_SENTENCE_ENDS = [mark.encode()[-1] for mark in '.!?")”»…。']
_TRAINING_CHAIN_LINES = 64
_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, content_share double, boilerplate_lines array<int>"
)


class LineMetrics:
    """Metrics for lines with at least one word. The lines of text ``t`` are ``bounds[t]:bounds[t + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        all_lines, text_bounds = split_lines(texts)
        self.words = Words(all_lines)
        self.hashes = self.words.hashes()
        self.word_bounds = self.words.bounds[text_bounds]
        self._filled = np.flatnonzero(self.words.counts)
        self._lines = all_lines.take(self._filled)
        self.bounds = np.searchsorted(self._filled, text_bounds)
        text_indices = parent_indices(np.diff(self.bounds))
        self.numbers = self._filled - text_bounds[text_indices]

        data = self.words.data
        self._word_counts = self.words.counts[self._filled]
        self._bytes = segment_sums(self.words.lengths, self.words.bounds)[self._filled]
        self.characters = self._bytes - self._count(data & 0xC0 == 0x80)
        self.symbols = self._count(
            np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool)
        )
        line_keys = (
            self._lines.dictionary_encode().indices.to_numpy()
            + text_indices * len(self._lines)
        )
        self.is_repeat = np.ones(len(self._lines), bool)
        self.is_repeat[np.unique(line_keys, return_index=True)[1]] = False

    def features(self) -> dict[str, np.ndarray]:
        """Compute per-line feature values, keyed by feature name."""
        data = self.words.data
        word_bounds = self.words.bounds
        repeats_prev_word = np.append(self.hashes == np.roll(self.hashes, 1), False)
        repeats_prev_word[word_bounds] = False
        is_short = self._word_counts <= _MAX_BOILERPLATE_WORDS
        is_notice = np.zeros(len(self._lines), bool)
        is_notice[is_short] = pc.match_substring_regex(
            self._lines.filter(is_short).view(pa.large_string()),
            rf"\b({_BOILERPLATE_PATTERN})\b",
            ignore_case=True,
        )
        return {
            "bias": np.ones(len(self._lines)),
            "log_words": np.log(self._word_counts.clip(max=50)),
            "ends_sentence": np.isin(
                data[self.words.ends[word_bounds[self._filled + 1] - 1] - 1],
                _SENTENCE_ENDS,
            ),
            "symbols_per_word": (self.symbols / self._word_counts).clip(max=1),
            "shouts_per_word": (self._count(data == ord("!")) / self._word_counts).clip(
                max=1
            ),
            "capitals_per_byte": self._count(data - np.uint8(ord("A")) < 26)
            / (self._bytes + 8),
            "digits_per_byte": self._count(data - np.uint8(ord("0")) < 10)
            / self._bytes,
            "stutters_per_word": count_true(repeats_prev_word, word_bounds)[
                self._filled
            ]
            / self._word_counts,
            "repeats_a_line": self.is_repeat,
            "is_notice": is_notice,
        }

    def _count(self, byte_mask: np.ndarray) -> np.ndarray:
        return count_true(byte_mask, self.words.byte_bounds)[self._filled]


def train_line_model(
    docs: DataFrame,
    max_rows: int = 2000,
    max_bytes: int = 8 << 20,
    max_lines: int = 50_000,
) -> ChainCrf:
    """Fit the CRF on up to about ``max_lines`` lines from a sample capped at ``max_rows`` texts and ``max_bytes``.

    If the sample has no lines, the result is :data:`PRIOR_MODEL`.
    """
    with TempTables(docs.sparkSession) as temp_tables:
        sample_df = temp_tables.store(
            sample_by_id(docs.select("doc_id", "text"), max_rows)
        )
        texts = limit_by_bytes(sample_df, max_bytes).toArrow()["text"].combine_chunks()
    lines = LineMetrics(texts.unique().sort())
    features = lines.features()
    # Split long texts into shorter sequences to keep the forward-backward passes short.
    bounds = distinct(
        np.append(lines.bounds, np.arange(0, lines.bounds[-1], _TRAINING_CHAIN_LINES))
    )
    step = lines.bounds[-1] // max_lines + 1
    lengths = np.diff(bounds)[::step]
    train_indices = concat_ranges(bounds[:-1:step], lengths)
    return PRIOR_MODEL.fit(
        _to_feature_matrix(features)[train_indices],
        lengths_to_offsets(lengths),
        _assign_weak_labels(features)[train_indices],
    )


def apply_quality_rules(
    docs: DataFrame,
    model: ChainCrf = PRIOR_MODEL,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add quality metrics and pass/fail flags computed over the full ``text``.

    Words are split on ASCII whitespace and lines on line feeds. The added columns are:

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in those words.
    - ``n_symbols``: number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in any trigram that occurs more than once.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``boilerplate_lines``: zero-based numbers of the boilerplate lines.
    - ``content_share``: fraction of ``word_chars`` outside the boilerplate lines.
    - ``kept``: whether the text passes the base rules and has enough content.

    Null text is treated as empty: all counts and the share are 0, and ``kept`` is false. Texts may be of any length.
    A value exactly at a threshold passes, and a line with tied label scores counts as content. Rows are evaluated
    independently, so duplicate rows and null ids are preserved and empty input gives empty output. The columns in
    ``keep`` (default: all) are passed through unless an added column has the same name.
    """

    def evaluate_batch(texts: pa.Array) -> tuple:
        lines = LineMetrics(texts)
        is_content = model.viterbi(_to_feature_matrix(lines.features()), lines.bounds)
        n_words = np.diff(lines.word_bounds)
        n_repeat_words = _count_repeated_words(lines.hashes, lines.word_bounds)
        per_line_counts = (
            lines.characters,
            lines.symbols,
            lines.is_repeat,
            lines.characters * is_content,
        )
        word_chars, n_symbols, n_dup_lines, content_chars = (
            segment_sums(values, lines.bounds) for values in per_line_counts
        )
        base_failed = (n_words < min_words) | (
            100 * n_repeat_words > max_repeat_percent * n_words
        )
        content_share = content_chars / np.maximum(word_chars, 1)
        boilerplate_indices = np.flatnonzero(~is_content)
        boilerplate_lines = to_list_array(
            lines.numbers[boilerplate_indices],
            np.searchsorted(boilerplate_indices, lines.bounds),
        )
        passed = ~base_failed & (content_share >= min_content_share)
        return (
            n_words,
            word_chars,
            n_symbols,
            n_dup_lines,
            n_repeat_words,
            base_failed,
            passed,
            content_share,
            boilerplate_lines,
        )

    return with_arrow_columns(docs, evaluate_batch, _SCHEMA, keep=keep)


def _to_feature_matrix(features: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([features[name] for name in _PRIOR_WEIGHTS], axis=1)


def _assign_weak_labels(features: dict[str, np.ndarray]) -> np.ndarray:
    """Label notices and noisy lines 0, low-noise sentences of at least eight words 1, and all other lines unknown."""
    noise = np.max(
        [values for name, values in features.items() if "_per_" in name], axis=0
    )
    is_prose = (
        (features["log_words"] >= np.log(8))
        & features["ends_sentence"]
        & ~features["repeats_a_line"]
    )
    return np.select(
        [features["is_notice"] | (noise >= 0.3), is_prose & (noise < 0.1)],
        [0, 1],
        UNKNOWN_LABEL,
    )


def _count_repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    text_indices = parent_indices(np.diff(bounds))
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_keys = (
        window_hashes(hashes, 3)[starts]
        + text_indices[starts].view(np.uint64) * GOLDEN_RATIO_64
    )
    trigram_ids = pa.array(trigram_keys).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return count_true(is_repeated, bounds)
