"""Batch text encoding with the tokenizers library, deduplicating words so that each is tokenised only once."""

import re
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dayshelf.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    slices_by_size,
)

# The Latin, Greek and Cyrillic Unicode blocks.
_COMMON_CHARACTERS = range(0x530)
_WORDS_PER_CALL = 512
_REMEMBERED_STEMS = 2_000_000
_MAX_CACHE_BYTES = 48 << 20
_CHUNK_SIZE = 1 << 18


class TextEncoder:
    """Encodes each text to the same token ids as the tokenizers library and appends ``end_id``.

    Special token strings are encoded as special tokens unless ``specials_as_text`` is set. Texts are encoded word by
    word if the tokenizer drops whitespace, splits on punctuation and uses an end-of-word suffix, and whole otherwise.
    Each encoder caches the token ids of up to two million stems, so it gets faster as the cache warms up.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, specials_as_text: bool = False
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._end_id = end_id
        self.id_count = max(end_id, *vocab.values()) + 1
        self.dtype = np.min_scalar_type(self.id_count - 1)
        self._ends_word = np.zeros(self.id_count, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

        letters = filter(str.isalpha, map(chr, _COMMON_CHARACTERS))
        # A plain word may only contain letters that are still letters after the tokenizer's normalisation.
        self._letters = "".join(
            letter
            for letter in letters
            if self._ends_word[self._ids(f"a{letter}a")].sum() == 1
        )
        self._by_word = bool(self._letters) and self._parts_words()
        self._ignores_case = self._ids("Some WORDS") == self._ids("some words")
        self._stems = pa.array([""])
        self._stem_ids = to_list_array(np.zeros(0, self.dtype), [0, 0])

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
        """Yield row slices with each row's token ids packed as ``dtype`` values. Nulls are treated as empty."""
        encode_fn = self._encode_words if self._by_word else self._encode_texts
        for rows, ids in encode_fn(texts.fill_null("")):
            offsets = ids.offsets.to_numpy()
            terminated = np.insert(ids.flatten().to_numpy(), offsets[1:], self._end_id)
            yield rows, to_binary_array(
                terminated.view(np.uint8),
                (offsets + np.arange(len(offsets))) * terminated.itemsize,
            )

    def _encode_texts(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        for rows in slices_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_SIZE):
            ids = list(map(self._ids, texts[rows].to_pylist()))
            yield rows, to_list_array(
                np.fromiter(chain.from_iterable(ids), self.dtype),
                lengths_to_offsets(list(map(len, ids))),
            )

    def _encode_words(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        word_lists = pc.ascii_split_whitespace(texts)
        offsets = word_lists.offsets.to_numpy()
        words = word_lists.flatten().dictionary_encode()
        del word_lists
        ids_by_word = self._encode_vocabulary(words.dictionary)
        for rows in slices_by_size(np.diff(offsets), _CHUNK_SIZE):
            row_offsets = offsets[rows.start : rows.stop + 1]
            yield rows, _concat_lists(
                ids_by_word.take(words.indices[row_offsets[0] : row_offsets[-1]]),
                row_offsets - row_offsets[0],
            )

    def _encode_vocabulary(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as an optional alphabetic stem plus a suffix. Both have far lower cardinality than words."""
        is_plain = pc.match_substring_regex(
            words, rf"\A[{self._letters}]+[[:punct:]]*\z"
        )
        stems = pc.ascii_rtrim(
            pc.if_else(is_plain, words, ""), string.punctuation
        ).cast(pa.string())
        stems = (
            pc.ascii_lower(stems) if self._ignores_case else stems
        ).dictionary_encode()
        suffixes = pc.if_else(
            is_plain, pc.utf8_ltrim(words, self._letters), words
        ).dictionary_encode()
        parts = [
            self._recall(stems.dictionary),
            *(ids for _, ids in self._encode_texts(suffixes.dictionary)),
        ]
        indices = np.stack(
            [
                stems.indices.to_numpy(),
                len(stems.dictionary) + suffixes.indices.to_numpy(),
            ],
            axis=1,
        )
        return _concat_lists(
            pa.concat_arrays(parts).take(indices.ravel()), 2 * np.arange(len(words) + 1)
        )

    def _recall(self, stems: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct stems, encoding only the cache misses."""
        positions = pc.index_in(self._stems, stems).fill_null(-1).to_numpy()
        cache_indices = np.full(len(stems), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = stems.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._stems) + np.arange(len(misses))
        ids = pa.concat_arrays([self._stem_ids, *self._encode_stems(misses)])
        if (
            len(ids) <= _REMEMBERED_STEMS
            and self._stems.nbytes + misses.nbytes <= _MAX_CACHE_BYTES
        ):
            self._stems, self._stem_ids = pa.concat_arrays([self._stems, misses]), ids
        return ids.take(cache_indices)

    def _encode_stems(self, stems: pa.Array) -> Iterator[pa.ListArray]:
        """Encode each batch of stems as one string, which halves the cost, then split on end-of-word tokens."""
        for start in range(0, len(stems), _WORDS_PER_CALL):
            batch = stems.slice(start, _WORDS_PER_CALL)
            ids = np.array(
                self._ids(
                    pc.binary_join(to_list_array(batch, [0, len(batch)]), " ")[
                        0
                    ].as_py()
                ),
                self.dtype,
            )
            word_ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(word_ends) != len(batch):
                raise ValueError(
                    "the tokenizer doesn't mark exactly one end in each plain word"
                )
            yield to_list_array(ids, np.append(0, word_ends))

    def _parts_words(self) -> bool:
        """Return whether whitespace is only a delimiter and no token spans it or a word-punctuation boundary."""
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe, spaced = (
            sep.join(["a", *(f"{punct} a" for punct in string.punctuation)])
            for sep in ("", " \t\n\v\f\r")
        )
        return self._ids(probe) == self._ids(spaced) and not any(
            re.search(r"\s|\A\w+\W*\Z", token) for token in added
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group ``lists[offsets[i]:offsets[i + 1]]`` into a single list."""
    return to_list_array(lists.flatten(), lists.offsets.to_numpy()[offsets])
