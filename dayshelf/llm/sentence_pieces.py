"""SentencePiece BPE encoding and decoding in NumPy, with the same results as the sentencepiece library.

The library merges one pair of one text at a time. Since no piece crosses a word boundary, this module vectorises the
merges across all words in a batch: each round merges every word's best-ranked pair, taking the leftmost on ties.
Each merge in a word costs a round, so rare unsplittable runs of hundreds of characters use a heap-based merge instead.
The library is used only to load the model file on the driver.
"""

import heapq
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from dayshelf.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from dayshelf.llm.batches import with_arrow_columns

_WORD_START_MARKER = "▁"
_SPACE = ord(" ")
_NO_MERGE = np.iinfo(np.int32).max
_SLICE_BYTES = 6 << 20
_WORDS_PER_MERGE = 1 << 13
_LONG_WORD_THRESHOLD = 24
_MAX_MERGE_ROUNDS = 256


class PieceModel:
    """A SentencePiece BPE tokenizer backed by vocabulary lookup tables.

    The model must use byte fallback, prefix each text with a word-start marker and apply no other normalisation,
    like the tokenizers of most current language models. Other models are rejected.
    """

    def __init__(self, model_file: str) -> None:
        processor = SentencePieceProcessor(model_file=str(model_file))
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        vocab = {
            processor.id_to_piece(i).replace(_WORD_START_MARKER, " "): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        self._characters = np.array(
            [(ord(piece), i) for piece, i in vocab.items() if len(piece) == 1]
        ).T
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        merge_rules = [
            (vocab[piece[:split_pos]], vocab[piece[split_pos:]], merged_id)
            for piece, merged_id in vocab.items()
            for split_pos in range(1, len(piece))
            if piece[:split_pos] in vocab and piece[split_pos:] in vocab
        ]
        left, right, self._merged = np.array(merge_rules, np.int32).T.copy()
        self._pairs = pd.Index(_pair_keys(left, right))
        char_bigrams = [
            (vocab.get(a, -1), vocab.get(b, -1))
            for piece in vocab
            for a, b in pairwise(piece)
        ]
        self._neighbours = pd.Index(_pair_keys(*np.array(char_bigrams).T)).unique()
        # Pieces with equal scores share a rank. The appended sentinel handles pairs missing from the index (-1).
        piece_ranks = np.unique(
            [-processor.get_score(i) for i in ids], return_inverse=True
        )[1]
        self._ranks = np.append(piece_ranks[self._merged], _NO_MERGE).astype(np.int32)

        id_to_bytes = {i: piece.encode() for piece, i in vocab.items()}
        id_to_bytes |= {
            i: bytes([byte]) for byte, i in enumerate(self._byte_ids.tolist())
        }
        self._surfaces = pa.array(
            [id_to_bytes.get(i) or processor.decode([i]).encode() for i in ids],
            pa.large_binary(),
        )
        self._is_control = np.array([processor.is_control(i) for i in ids])
        self._opens_word = np.array(
            [processor.id_to_piece(i).startswith(_WORD_START_MARKER) for i in ids]
        )
        self._require_support(processor, vocab)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens. Null text is treated as empty."""
        texts = pc.replace_substring(texts.fill_null(""), _WORD_START_MARKER, " ").cast(
            pa.large_binary()
        )
        prefixed_texts = pc.if_else(
            pc.equal(pc.binary_length(texts), 0),
            texts,
            pc.binary_replace_slice(texts, 0, 0, b" "),
        )
        data, text_bounds = flatten_bytes(prefixed_texts)
        # A word consists of its leading spaces and everything up to the next space.
        is_word_start = np.append(data == _SPACE, True)
        is_word_start[1:-1] &= data[:-1] != _SPACE
        is_word_start[text_bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_bounds).dictionary_encode()
        char_to_symbol = -1 - np.arange(0x110000, dtype=np.int32)
        char_to_symbol[self._characters[0]] = self._characters[1]
        batch_starts = range(0, max(1, len(words.dictionary)), _WORDS_PER_MERGE)
        encoded_batches = [
            self._encode_words(
                words.dictionary.slice(start, _WORDS_PER_MERGE), char_to_symbol
            )
            for start in batch_starts
        ]
        ids = pa.concat_arrays(encoded_batches).take(words.indices)
        return to_list_array(
            ids.flatten(),
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)],
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids. A null list is treated as empty; a null or out-of-range id raises an error."""
        flat_ids = ids.flatten().to_numpy()
        bounds = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        data, offsets = flatten_bytes(self._surfaces.take(flat_ids))
        texts = to_binary_array(data, offsets[bounds])
        nonempty_rows = np.flatnonzero(np.diff(offsets[bounds]))
        first_piece_ids = flat_ids[
            np.searchsorted(offsets, offsets[bounds[nonempty_rows]], "right") - 1
        ]
        has_prefix = np.zeros(len(ids), bool)
        has_prefix[nonempty_rows] = self._opens_word[first_piece_ids]
        if not self._is_control[flat_ids].any():
            try:
                return pc.if_else(
                    has_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
                ).cast(pa.large_string())
            except pa.ArrowInvalid:
                pass
        id_lists = np.split(flat_ids, bounds[1:-1])
        return pa.array(
            [
                self._decode_loosely(row_ids)[prefix_len:]
                for row_ids, prefix_len in zip(id_lists, has_prefix.tolist())
            ],
            pa.string(),
        )

    def _decode_loosely(self, ids: np.ndarray) -> str:
        """Decode ids, replacing each invalid UTF-8 byte with U+FFFD. A character cannot span a control token."""
        runs = np.split(ids, np.flatnonzero(self._is_control[ids]))
        texts = (
            b"".join(self._surfaces.take(run).to_pylist()).decode(
                errors="surrogateescape"
            )
            for run in runs
        )
        return re.sub("[\udc80-\udcff]", "�", "".join(texts))

    def _encode_words(
        self, words: pa.Array, char_to_symbol: np.ndarray
    ) -> pa.ListArray:
        """Encode each word. Out-of-vocabulary characters get negative symbols, never merge and use byte fallback."""
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(words.view(pa.large_string())).to_numpy()
        symbols = char_to_symbol.take(code_points)
        word_bounds = lengths_to_offsets(lengths)
        # Split long words between characters that are not adjacent in any piece.
        is_long = lengths > _LONG_WORD_THRESHOLD
        split_candidates = concat_ranges(
            word_bounds[:-1][is_long] + 1, lengths[is_long] - 1
        )
        can_split = (
            self._neighbours.get_indexer(
                _pair_keys(symbols[split_candidates - 1], symbols[split_candidates])
            )
            < 0
        )
        segment_bounds = np.sort(
            np.append(word_bounds, split_candidates[can_split]), kind="stable"
        )
        symbols, lengths = self._merge(symbols, np.diff(segment_bounds))
        bounds = lengths_to_offsets(lengths)[
            np.searchsorted(segment_bounds, word_bounds)
        ]
        oov_positions = np.flatnonzero(symbols < 0)
        if not len(oov_positions):
            return to_list_array(symbols, bounds)
        oov_code_points = -1 - symbols[oov_positions]
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[oov_positions] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        ids = np.repeat(symbols, token_counts)
        oov_bytes = oov_code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[ids < 0] = self._byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        return to_list_array(ids, lengths_to_offsets(token_counts)[bounds])

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run merge rounds until no word has a mergeable pair, and return the words' final symbols and lengths."""
        output_starts = lengths_to_offsets(lengths)[:-1]
        final_lengths = np.zeros_like(lengths)
        final_symbols = np.empty_like(symbols)
        active_words = np.arange(len(lengths))
        bounds = lengths_to_offsets(lengths)
        # Merge rank of the pair starting at each symbol.
        ranks = self._ranks[self._find_pairs(symbols, np.roll(symbols, -1))]
        ranks[bounds[1:] - 1] = _NO_MERGE
        merged_long_words = {}
        for word_index in np.flatnonzero(lengths > _MAX_MERGE_ROUNDS):
            merged_long_words[word_index] = self._merge_run(
                symbols[bounds[word_index] : bounds[word_index + 1]].tolist()
            )
            ranks[bounds[word_index] : bounds[word_index + 1]] = _NO_MERGE
        while len(active_words):
            best_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            done = best_ranks == _NO_MERGE
            done_positions = concat_ranges(bounds[:-1][done], lengths[done])
            final_symbols[
                concat_ranges(output_starts[active_words[done]], lengths[done])
            ] = symbols[done_positions]
            final_lengths[active_words[done]] = lengths[done]

            starts = bounds[:-1][~done]
            ends = bounds[1:][~done]
            candidates = np.flatnonzero(
                ranks == np.repeat(np.where(done, -1, best_ranks), lengths)
            )
            merge_positions = (
                candidates
                if len(candidates) == len(starts)
                else candidates[np.searchsorted(candidates, starts)]
            )
            symbols[merge_positions] = self._merged[
                self._find_pairs(symbols[merge_positions], symbols[merge_positions + 1])
            ]
            ranks[merge_positions] = _NO_MERGE
            rerank_positions = merge_positions[merge_positions + 2 < ends]
            ranks[rerank_positions] = self._ranks[
                self._find_pairs(
                    symbols[rerank_positions], symbols[rerank_positions + 2]
                )
            ]
            rerank_positions = merge_positions[merge_positions > starts]
            ranks[rerank_positions - 1] = self._ranks[
                self._find_pairs(
                    symbols[rerank_positions - 1], symbols[rerank_positions]
                )
            ]

            keep_mask = np.ones(len(symbols), bool)
            keep_mask[done_positions] = keep_mask[merge_positions + 1] = False
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            active_words = active_words[~done]
            lengths = lengths[~done] - 1
            bounds = lengths_to_offsets(lengths)
        for word_index, merged in merged_long_words.items():
            (
                final_symbols[
                    output_starts[word_index] : output_starts[word_index] + len(merged)
                ],
                final_lengths[word_index],
            ) = merged, len(merged)
        return final_symbols[concat_ranges(output_starts, final_lengths)], final_lengths

    def _merge_run(self, word_symbols: list[int]) -> list[int]:
        """Apply one word's merges sequentially using a heap, in the same order as the vectorised rounds."""
        symbols, heap = [None, *word_symbols, None], []
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def push_candidate(pos: int) -> None:
            if (pair := (symbols[pos], symbols[next_pos[pos]])) in self._merges:
                heapq.heappush(heap, (self._merges[pair][0], pos, pair))

        for pos in range(1, len(word_symbols)):
            push_candidate(pos)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            if pair == (symbols[pos], symbols[next_pos[pos]]):
                symbols[pos], symbols[next_pos[pos]] = self._merges[pair][1], None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol is not None]

    @cached_property
    def _merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Mapping from each mergeable pair to its rank and merged token id."""
        pairs = (divmod(key, 1 << 32) for key in self._pairs.tolist())
        return dict(zip(pairs, zip(self._ranks.tolist(), self._merged.tolist())))

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(_pair_keys(left, right))

    def _require_support(
        self, processor: SentencePieceProcessor, vocab: dict[str, int]
    ) -> None:
        test_texts = ["  Ａﬁ  é\t\n\U000e0100 ", "".join(list(vocab)[::97])]
        crosses_word_boundary = any(" " in piece.lstrip(" ") for piece in vocab)
        if crosses_word_boundary or self.encode(
            pa.array(test_texts)
        ).to_pylist() != processor.encode(test_texts, num_threads=1):
            raise ValueError(
                "only BPE models with byte fallback and without normalisation are supported"
            )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * (1 << 32) + right


def encode_texts(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``. Null and empty texts give an empty list.

    As in :func:`decode_ids` and :func:`encode_and_decode`, texts may be of any length and rows are processed
    independently: duplicate rows and null document ids are preserved, and empty input gives empty output. The columns
    in ``keep`` (default: all) are passed through unless an added column has the same name.
    """
    return with_arrow_columns(
        docs,
        lambda texts: [model.encode(texts)],
        "ids array<int>",
        keep=keep,
        slice_bytes=_SLICE_BYTES,
    )


def decode_ids(
    df: DataFrame, model: PieceModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``. Null and empty lists give an empty string."""
    return with_arrow_columns(
        df, lambda ids: [model.decode(ids)], "decoded string", inputs=["ids"], keep=keep
    )


def encode_and_decode(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add both ``ids`` and ``decoded`` in one pass, to inspect each text as a language model would receive it."""

    def round_trip_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = model.encode(texts)
        return ids, model.decode(ids)

    return with_arrow_columns(
        docs,
        round_trip_batch,
        "ids array<int>, decoded string",
        keep=keep,
        slice_bytes=_SLICE_BYTES,
    )
