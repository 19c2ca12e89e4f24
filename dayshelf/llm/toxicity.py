"""Toxicity scores from gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features cover lexicon term density, proximity to second-person pronouns, capitalisation, punctuation and
obfuscated spellings. Densities are the maximum over a sliding window, so surrounding non-toxic text doesn't dilute
them. The lexicon combines a short list of insults with the words and stems associated with toxic training documents,
in any language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, lit, log, min_by, pmod, when

from dayshelf.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    count_true,
    distinct,
    flatten_bytes,
    mix64,
    window_hashes,
)
from dayshelf.llm.batches import with_arrow_columns, split_batches
from dayshelf.llm.boosting import BoostedTrees, IsotonicCalibration
from dayshelf.llm.training import sample_labelled_docs, sigmoid
from dayshelf.llm.words import Words, make_translation_table
from dayshelf.llm.work_tables import TempTables

# Common insults and second-person pronouns in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch dumb fool fuck fucking idiot imbecile jerk loser moron scumbag shit stupid
    arschloch depp dummkopf trottel abruti connard crétin salaud cabrón estúpido gilipollas idiota
"""
SECOND_PERSON_PRONOUNS = """
    you your yours yourself du dich dir dein deine euch euer tu toi ton vous votre tú usted ustedes
"""

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_TRANSLATION_TABLE = make_translation_table(
    bytes(
        code
        for code in range(128)
        if not chr(code).isalnum() and chr(code) not in "@$*"
    )
)
# Symbols used for formatting rather than obfuscation.
_DECORATION_PATTERN = r"[@$*]{3,}|(^|\s)\*+|\*+(\s|$)"
_STEM_BYTES = 4, 5, 6, 7
_NUM_FOLDS = 5
_PROXIMITY_WORDS = 5
_PASSAGE_WORDS = 250
# A term's weight is the smoothed log-odds that an occurrence is in a toxic training document. These are the minimum
# weights for a term to enter the lexicon and to count as strong.
_WEAK, _STRONG = 1.0, 3.0
# Abusive terms tend to repeat within a text while incidental ones rarely do, so repeats are counted up to this cap.
_MAX_OCCURRENCES_PER_TEXT = 4


@dataclass(frozen=True)
class Lexicon:
    """Sorted word and stem hashes with their weights: one column per held-out fold, then one fitted on all folds."""

    terms: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted lexicon, trees and calibration needed for scoring. At most a few megabytes in size."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibration

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        margins = self.trees.margins(features(texts, self.lexicon))
        # Isotonic calibration has flat regions, so blend in a small fraction of the raw score to break ties.
        return 0.999 * self.calibration(margins) + 0.001 * sigmoid(margins)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_terms: int = 20_000
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Texts stay on the executors. Only the top ``max_terms`` terms and one feature vector per document are collected.
    Training features use out-of-fold lexicon weights, and calibration uses out-of-fold predictions.
    For invalid and duplicate labels, see :func:`~dayshelf.llm.training.sample_labelled_docs`. With only one class,
    the model always predicts that class. With no labels, it scores every text as non-toxic.
    """
    with TempTables(docs.sparkSession) as tables:
        sample = with_arrow_columns(
            sample_labelled_docs(docs, labels, max_rows),
            _compute_minhashes,
            "family long",
        )
        # Keep one text per near-duplicate cluster and label, or the copies would inflate all their shared terms.
        deduplicated = sample.groupBy("family", "label").agg(
            min_by("text", "doc_id").alias("text")
        )
        sample = tables.store(
            deduplicated.withColumn("fold", pmod("family", lit(_NUM_FOLDS)))
        )
        lexicon = _fit_lexicon(sample, max_terms)

        def extract_features(
            texts: pa.Array, folds: pa.Array
        ) -> list[list[np.ndarray]]:
            return [list(features(texts, lexicon, folds.to_numpy()))]

        keep_cols = ["family", "label", "fold"]
        table = with_arrow_columns(
            sample,
            extract_features,
            "row array<double>",
            inputs=["text", "fold"],
            keep=keep_cols,
        ).toArrow()

    table = table.sort_by([("family", "ascending"), ("label", "ascending")])
    # Add the empty text as a non-toxic example that is never held out, so every training set has at least one row.
    feature_matrix = np.vstack(
        [features(pa.array([""]), lexicon), *table["row"].to_numpy()]
    )
    targets = np.append(0, table["label"].to_numpy())
    folds = np.append(-1, table["fold"].to_numpy())
    trees = BoostedTrees.fit(feature_matrix, targets)
    margins = trees.margins(feature_matrix)
    for fold in range(_NUM_FOLDS):
        held_out = folds == fold
        margins[held_out] = BoostedTrees.fit(
            feature_matrix[~held_out], targets[~held_out]
        ).margins(feature_matrix[held_out])
    return ToxicityModel(lexicon, trees, IsotonicCalibration.fit(margins, targets))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed only from the full ``text``. Null text is treated as empty.

    Texts may be of any length. Rows are scored independently, so identical texts get the same score, duplicate rows
    and null ids are preserved, and empty input gives empty output. The columns in ``keep`` (all by default) pass
    through, but an existing ``toxicity`` column is overwritten.
    """
    return with_arrow_columns(
        docs, lambda texts: [model.score(texts)], "toxicity double", keep=keep
    )


def features(
    texts: pa.Array, lexicon: Lexicon, folds: np.ndarray | None = None
) -> np.ndarray:
    """Return one feature vector per text, using out-of-fold lexicon weights if ``folds`` is given."""
    texts = texts.fill_null("")
    words, raw_bytes = _tokenise_and_normalise(texts)
    agg = _WordAggregator(words)
    insults, pronouns = (
        _lookup_hashes(agg.hashes, _hash_word_list(word_list))[0]
        for word_list in (INSULTS, SECOND_PERSON_PRONOUNS)
    )
    columns = [
        agg.passage_words,
        agg.total(insults),
        agg.peak(insults) / agg.passage_words,
    ]

    weights = np.zeros(len(words))
    for term_type, (positions, terms) in enumerate(
        _iter_term_hashes(words, agg.hashes)
    ):
        matches, lexicon_indices = _lookup_hashes(terms, lexicon.terms)
        weight_col = -1 if folds is None else folds[agg.text_of[positions[matches]]]
        np.maximum.at(
            weights, positions[matches], lexicon.weights[lexicon_indices, weight_col]
        )
        # Compute lexicon features twice: for whole words only, then for whole words and all stems.
        if term_type in (0, len(_STEM_BYTES)):
            columns += _lexicon_features(agg, weights)
    offensive = np.union1d(insults, np.flatnonzero(weights >= _STRONG))
    columns += _second_person_features(
        agg, offensive, pronouns
    ) + _obfuscation_features(agg, offensive, raw_bytes)
    return np.stack(columns + _style_features(texts), axis=1).astype(np.float64)


class _WordAggregator:
    """Computes per-text aggregates over a subset of words, given as sorted word positions."""

    def __init__(self, words: Words) -> None:
        self.words = words
        self.hashes = words.hashes()
        self.text_of = words.text_numbers()
        self.passage_words = words.counts.clip(1, _PASSAGE_WORDS)

    def total(self, positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, self.words.bounds))

    def share(self, positions: np.ndarray) -> np.ndarray:
        return self.total(positions) / np.maximum(self.words.counts, 1)

    def greatest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        max_values = np.zeros(len(self.passage_words))
        np.maximum.at(max_values, self.text_of[positions], values)
        return max_values

    def peak(self, positions: np.ndarray, weights: np.ndarray | int = 1) -> np.ndarray:
        """Return each text's maximum sliding-window sum of the integer ``weights``."""
        ends = np.minimum(
            positions + _PASSAGE_WORDS, self.words.bounds[self.text_of[positions] + 1]
        )
        prefix_sums = lengths_to_offsets(np.broadcast_to(weights, positions.shape))
        return self.greatest(
            positions, prefix_sums[np.searchsorted(positions, ends)] - prefix_sums[:-1]
        )


def _lexicon_features(agg: _WordAggregator, weights: np.ndarray) -> list[np.ndarray]:
    """Compute lexicon match features. All but the last count only a word's first occurrence in each text."""
    hits = np.flatnonzero(weights)
    first_hits = np.sort(
        hits[
            np.unique(
                agg.hashes[hits] + agg.text_of[hits].view(np.uint64), return_index=True
            )[1]
        ]
    )
    strong_hits = first_hits[weights[first_hits] >= _STRONG]
    peak_weight = agg.peak(
        first_hits, np.rint(weights[first_hits] ** 3).astype(np.int64)
    )
    densities = [
        peak / agg.passage_words
        for peak in (peak_weight, agg.peak(strong_hits), agg.peak(hits))
    ]
    return [
        agg.greatest(first_hits, weights[first_hits]),
        agg.total(strong_hits),
        peak_weight,
        *densities,
    ]


def _second_person_features(
    agg: _WordAggregator, offensive: np.ndarray, pronouns: np.ndarray
) -> list[np.ndarray]:
    offsets = agg.words.bounds
    text_indices = agg.text_of[offensive]
    starts = np.maximum(offensive - _PROXIMITY_WORDS, offsets[text_indices])
    ends = np.minimum(offensive + _PROXIMITY_WORDS + 1, offsets[text_indices + 1])
    n_targeted = agg.total(
        offensive[np.searchsorted(pronouns, starts) < np.searchsorted(pronouns, ends)]
    )
    return [
        agg.share(pronouns),
        n_targeted,
        n_targeted / np.maximum(agg.total(offensive), 1),
    ]


def _obfuscation_features(
    agg: _WordAggregator, offensive: np.ndarray, raw_bytes: np.ndarray
) -> list[np.ndarray]:
    """Compute features for obfuscated words, where at least one and at most about half of the bytes are substituted."""
    words = agg.words
    substitutions = np.flatnonzero((raw_bytes != words.data) | (raw_bytes == ord("*")))
    candidates, counts = np.unique(
        np.searchsorted(words.ends, substitutions, "right"), return_counts=True
    )
    obfuscated = candidates[2 * counts <= words.lengths[candidates] + 1]
    return [agg.share(obfuscated), agg.total(np.intersect1d(obfuscated, offensive))]


def _style_features(texts: pa.Array) -> list[np.ndarray]:
    """Return the per-byte rates of uppercase letters, exclamation and question marks, and all punctuation."""
    data, offsets = flatten_bytes(texts)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_emphasis = (data == ord("!")) | (data == ord("?"))
    is_punct = (
        (data - np.uint8(ord("!")) < 94) & ~is_letter & (data - np.uint8(ord("0")) > 9)
    )
    sizes = np.maximum(np.diff(offsets), 1)
    return [
        count_true(mask, offsets) / sizes
        for mask in (is_letter & (data < ord("a")), is_emphasis, is_punct)
    ]


def _tokenise_and_normalise(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the lowercased words with leetspeak normalised, and their bytes before leetspeak normalisation."""
    words = Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _DECORATION_PATTERN, " "),
        _TRANSLATION_TABLE,
    )
    raw_bytes, words.data = words.data, np.frombuffer(
        words.data.tobytes().translate(_LEETSPEAK_TABLE), np.uint8
    )
    return words, raw_bytes


def _hash_word_list(word_list: str) -> np.ndarray:
    return distinct(Words(pa.array([word_list])).hashes())


def _iter_term_hashes(
    words: Words, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word positions and term hashes, first for whole words and then for each stem length."""
    yield np.arange(len(words)), hashes
    positions = np.flatnonzero(words.lengths > _STEM_BYTES[0])
    lengths = words.lengths[positions]
    prefixes = words.heads(positions)
    for stem_length in _STEM_BYTES:
        is_longer = lengths > stem_length
        positions = positions[is_longer]
        lengths = lengths[is_longer]
        prefixes = prefixes[is_longer]
        yield positions, (
            prefixes & np.uint64((1 << 8 * stem_length) - 1)
        ) * GOLDEN_RATIO_64


def _lookup_hashes(
    hashes: np.ndarray, sorted_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matches in both arrays. A prefilter on the high bits avoids most binary searches."""
    shift = np.uint64(64 - 19)
    prefilter = np.zeros(1 << 19, bool)
    prefilter[sorted_hashes >> shift] = True
    candidates = np.flatnonzero(prefilter.take((hashes >> shift).view(np.int64)))
    indices = np.searchsorted(sorted_hashes, hashes[candidates]).clip(
        max=len(sorted_hashes) - 1
    )
    is_match = sorted_hashes[indices] == hashes[candidates]
    return candidates[is_match], indices[is_match]


def _compute_minhashes(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's MinHash over five-word shingles. Near-duplicates usually share the same value."""
    words = Words(texts)
    sequences = np.split(words.hashes(), words.bounds[1:-1])
    minhashes = [
        window_hashes(seq, min(5, len(seq))).min() if len(seq) else 0
        for seq in sequences
    ]
    return [mix64(np.array(minhashes, np.uint64)).view(np.int64)]


def _fit_lexicon(sample: DataFrame, max_terms: int) -> Lexicon:
    """Count term occurrences by label and fold, and keep the top-weighted terms found in at least two toxic texts."""
    count_cols = [
        f"{metric}_{fold}"
        for metric in ("harmless", "toxic", "texts")
        for fold in range(_NUM_FOLDS)
    ]

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 2 << 20):
            words = _tokenise_and_normalise(batch["text"])[0]
            positions, terms = map(
                np.concatenate, zip(*_iter_term_hashes(words, words.hashes()))
            )
            terms = pa.array(terms.view(np.int64)).dictionary_encode()
            pair_keys, term_freqs = np.unique(
                terms.indices.to_numpy() * np.int64(len(batch))
                + words.text_numbers()[positions],
                return_counts=True,
            )
            term_indices, text_indices = np.divmod(pair_keys, len(batch))
            term_freqs = term_freqs.clip(max=_MAX_OCCURRENCES_PER_TEXT)
            toxic = batch["label"].to_numpy()[text_indices]
            counts = np.zeros((3, _NUM_FOLDS, len(terms.dictionary)), np.int64)
            for table, increments in zip(
                counts,
                (term_freqs * (1 - toxic), term_freqs * toxic, toxic.astype(np.int64)),
            ):
                np.add.at(
                    table,
                    (batch["fold"].to_numpy()[text_indices], term_indices),
                    increments,
                )
            yield pa.record_batch(
                [terms.dictionary, *chain.from_iterable(counts)], ["term", *count_cols]
            )

    def compute_weight(folds: list[int]) -> Column:
        def sum_folds(metric: str) -> Column:
            return sum(col(f"{metric}_{fold}") for fold in folds)

        log_odds = log((sum_folds("toxic") + 0.05) / (sum_folds("harmless") + 0.9))
        return when((log_odds >= _WEAK) & (sum_folds("texts") > 1), log_odds).otherwise(
            0.0
        )

    partial_counts = sample.mapInArrow(
        count_terms, ", ".join(f"{name} long" for name in ["term", *count_cols])
    )
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    weights = [
        compute_weight([fold for fold in range(_NUM_FOLDS) if fold != held_out])
        for held_out in range(_NUM_FOLDS + 1)
    ]
    weighted_terms = totals.select("term", array(*weights).alias("weights")).filter(
        array_max("weights") > 0
    )
    top_terms = (
        weighted_terms.orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = top_terms["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return Lexicon(
        terms[order],
        pc.list_flatten(top_terms["weights"])
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)[order],
    )
