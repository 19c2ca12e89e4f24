"""Document quality scoring with a small byte-level convolutional network.

Each text is split into overlapping chunks that cover it completely. Each chunk goes through a convolution, max pooling
and a dense layer. The resulting chunk embeddings are mean- and max-pooled to predict a probability for the text.
The model needs no tokeniser, so it is language-independent.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dayshelf.llm.arrays import (
    lengths_to_offsets,
    slices_by_size,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)
from dayshelf.llm.batches import with_arrow_columns
from dayshelf.llm.training import Adam, sample_labelled_docs, sigmoid, limit_by_bytes
from dayshelf.llm.work_tables import TempTables

_FILTER_BYTES = 4
_NUM_FILTERS = 32
_HIDDEN_SIZE = 24
_STRIDE = 96
# Chunks overlap so that every window of _FILTER_BYTES bytes fits entirely within a chunk.
_CHUNK_BYTES = _STRIDE + _FILTER_BYTES - 1
# This byte never occurs in UTF-8, so it is safe for padding texts shorter than a chunk.
_PAD_BYTE = 0xFF
_CHUNKS_IN_CACHE = 32
_BYTES_PER_STEP = 1 << 16


class Chunks:
    """Overlapping byte chunks for a batch of texts. A text's last chunk aligns with its end; an empty text has one chunk."""

    def __init__(self, texts: pa.Array) -> None:
        data, byte_bounds = flatten_bytes(texts)
        self._data = np.append(data, np.uint8(_PAD_BYTE))
        max_offsets = np.maximum(np.diff(byte_bounds) - _CHUNK_BYTES, 0)
        self.counts = 1 - (-max_offsets // _STRIDE)
        self.firsts, self.text_of = lengths_to_offsets(self.counts)[
            :-1
        ], parent_indices(self.counts)
        offsets = np.minimum(
            _STRIDE * concat_ranges(np.zeros_like(self.counts), self.counts),
            max_offsets[self.text_of],
        )
        self._starts, self._ends = (
            byte_bounds[self.text_of] + offsets,
            byte_bounds[self.text_of + 1],
        )

    def read(
        self, chunk_indices: slice | np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the bytes at ``offsets`` in the selected chunks, padded past the end of the text."""
        positions = self._starts[chunk_indices] + offsets
        return self._data[
            np.where(positions < self._ends[chunk_indices], positions, -1)
        ].astype(np.intp)


class ByteNetwork:
    """Byte-level CNN classifier. Each filter is a lookup table of weights by kernel position and byte value."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.3, (_FILTER_BYTES, 256, _NUM_FILTERS)).astype(
            np.float32
        )
        # Max pooling raises every filter's output by about the same amount; offset it to centre the dense layer's input.
        self.filters -= 0.35
        self.dense = rng.normal(0, 0.3, (_NUM_FILTERS, _HIDDEN_SIZE)).astype(np.float32)
        self.dense_bias = np.zeros(_HIDDEN_SIZE, np.float32)
        self.output = np.zeros(2 * _HIDDEN_SIZE, np.float32)
        self.output_bias = np.zeros(1, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.filters,
            self.dense,
            self.dense_bias,
            self.output,
            self.output_bias,
        ]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality."""
        chunks = Chunks(texts)
        pooled = np.concatenate(
            [activations.max(axis=0) for activations in self._responses(chunks)]
        )
        return self._combine(chunks, pooled)[-1]

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the summed logistic loss with respect to each of :attr:`parameters`."""
        chunks = Chunks(texts)
        maxima = [
            (activations.max(axis=0), activations.argmax(axis=0))
            for activations in self._responses(chunks)
        ]
        pooled, argmax_offsets = map(np.concatenate, zip(*maxima))
        hidden, text_embeddings, scores = self._combine(chunks, pooled)

        errors = (scores - labels).astype(np.float32)
        is_max = hidden == text_embeddings[chunks.text_of, _HIDDEN_SIZE:]
        max_weights = (
            is_max
            / np.add.reduceat(is_max, chunks.firsts, dtype=np.float32)[chunks.text_of]
        )
        hidden_weights = (
            self.output[:_HIDDEN_SIZE] / chunks.counts[chunks.text_of, None]
            + self.output[_HIDDEN_SIZE:] * max_weights
        )
        grad_hidden = errors[chunks.text_of, None] * hidden_weights * (hidden > 0)
        grad_pooled = np.einsum("ch,fh->cf", grad_hidden, self.dense).ravel()
        grad_filters = np.empty_like(self.filters)
        for kernel_pos, grad_table in enumerate(grad_filters):
            byte_values = chunks.read(
                np.arange(len(pooled))[:, None], argmax_offsets + kernel_pos
            )
            grad_table.flat = np.bincount(
                (byte_values * _NUM_FILTERS + np.arange(_NUM_FILTERS)).ravel(),
                grad_pooled,
                grad_table.size,
            )
        grad_dense = np.einsum("cf,ch->fh", pooled, grad_hidden)
        return [
            grad_filters,
            grad_dense,
            grad_hidden.sum(axis=0),
            errors @ text_embeddings,
            errors.sum(keepdims=True),
        ]

    def _responses(self, chunks: Chunks) -> Iterator[np.ndarray]:
        """Yield convolution activations, indexed by (offset, chunk, filter), for small batches of chunks."""
        for start in range(0, len(chunks.text_of), _CHUNKS_IN_CACHE):
            byte_values = chunks.read(
                slice(start, start + _CHUNKS_IN_CACHE), np.arange(_CHUNK_BYTES)[:, None]
            )
            activations = self.filters[0].take(byte_values[:_STRIDE], axis=0)
            for kernel_pos in range(1, _FILTER_BYTES):
                activations += self.filters[kernel_pos].take(
                    byte_values[kernel_pos : kernel_pos + _STRIDE], axis=0
                )
            yield activations

    def _combine(
        self, chunks: Chunks, pooled: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Unlike a BLAS matmul, einsum gives identical results for a text regardless of which batch it is in.
        hidden = np.maximum(
            np.einsum("cf,fh->ch", pooled, self.dense) + self.dense_bias, 0
        )
        mean = (
            np.add.reduceat(hidden, chunks.firsts, dtype=np.float64)
            / chunks.counts[:, None]
        )
        text_embeddings = np.hstack([mean, np.maximum.reduceat(hidden, chunks.firsts)])
        return (
            hidden,
            text_embeddings,
            sigmoid((text_embeddings * self.output).sum(axis=1) + self.output_bias),
        )


def fit_network(
    texts: pa.Array, labels: np.ndarray, steps: int, seed: int = 0
) -> ByteNetwork:
    """Train on ``steps`` mini-batches of whole texts, about 64 kB each, with linear learning rate decay."""
    network = ByteNetwork(seed)
    rng = np.random.default_rng(seed)
    optimiser = Adam(network.parameters)
    sizes = np.diff(flatten_bytes(texts)[1]) + _CHUNK_BYTES
    batches = []
    while len(texts) and len(batches) < steps:
        order = rng.permutation(len(texts))
        batches += (
            order[batch_slice]
            for batch_slice in slices_by_size(sizes[order], _BYTES_PER_STEP)
        )
    for step, batch_indices in enumerate(batches[:steps]):
        optimiser.step(
            network.gradients(texts.take(batch_indices), labels[batch_indices]),
            0.03 * (1 - step / steps),
        )
    return network


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 32 << 20,
    steps: int = 400,
) -> ByteNetwork:
    """Fit a network on a sample of the documents that ``labels`` (``doc_id``, ``label``) marks good (1) or bad (0).

    The sample is collected to the driver and is capped at ``max_rows`` whole texts and ``max_bytes``. See
    :func:`~dayshelf.llm.training.sample_labelled_docs` for how invalid and duplicate labels are handled. If there are
    no labels, every text scores 0.5.
    """
    with TempTables(docs.sparkSession) as temp_tables:
        sample_df = limit_by_bytes(
            temp_tables.store(sample_labelled_docs(docs, labels, max_rows)), max_bytes
        )
        sample_table = sample_df.toArrow().sort_by("doc_id")
    return fit_network(
        sample_table["text"].combine_chunks(), sample_table["label"].to_numpy(), steps
    )


def score_quality(
    docs: DataFrame, model: ByteNetwork, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``quality`` score from 0 to 1, computed only from the full ``text``. Null text is treated as empty.

    Texts may be of any length. Rows are scored independently, so identical texts get the same score, duplicate rows
    and null ids are preserved, and empty input gives empty output. The columns in ``keep`` (default: all) are passed
    through, but an existing ``quality`` column is replaced.
    """
    return with_arrow_columns(
        docs, lambda texts: [model.score(texts)], "quality double", keep=keep
    )
