"""Shared model training utilities: bounded sampling, holdout splits and an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

_SAMPLE_HASH_RANGE = 1 << 53


def in_fold(folds: int, remainder: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, is ``remainder``. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        remainder
    )


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``doc_id`` hashes, regardless of partitioning."""
    id_hash = pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_RANGE))
    # Prefilter to about twice the sample size, so the final top-k merge doesn't grow with the table.
    fraction = min(1.0, (2 * max_rows + 100) / max(1, df.count()))
    return (
        df.filter(id_hash <= int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(id_hash)
        .limit(max_rows)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a sample of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored. Duplicate ids are resolved
    by taking the maximum label and the maximum text. Null text becomes an empty string.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("label").cast("int").isin(0, 1)
    )
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )
    sampled_labels = broadcast(sample_by_id(deduplicated_labels, max_rows))
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    return (
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def limit_by_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Greedily select whole rows from a bounded sample in ``doc_id`` hash order, up to ``max_bytes`` of total text."""
    sizes = sample.groupBy(xxhash64("doc_id").alias("draw")).agg(
        F.sum(octet_length("text"))
    )
    selected_hashes = []
    for id_hash, size in sorted(sizes.collect()):
        if (size or 0) <= max_bytes:
            selected_hashes.append((id_hash,))
            max_bytes -= size or 0
    hashes_df = broadcast(
        sample.sparkSession.createDataFrame(selected_hashes, "draw long")
    )
    return sample.join(hashes_df, xxhash64("doc_id") == col("draw"), "semi")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimisation step to every parameter array."""
        self._steps += 1
        for (param, exp_avg, exp_avg_sq), gradient in zip(
            self._states, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**self._steps)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._steps)) + 1e-8)
            )
