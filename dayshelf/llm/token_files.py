"""Read and write token ids as compact binary shards for training jobs.

Token ids are replaced by their corpus frequency rank, so the most common fit in one byte, and encoded with
:mod:`~dayshelf.llm.stream_vbyte`. The output folder contains:

- ``ranks/``: Parquet with ``rank``, ``token_id`` and ``occurrences``.
- ``shard-*.tokens``: blocks of whole documents sorted by ``doc_id``. A block has a header (magic, document count,
  control size, data size, CRC-32 of the body), an index entry per document, all control bytes and all data bytes.
- ``manifest/``: Parquet with one row per shard, committed last. Files from failed task attempts are not listed.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from dayshelf.functions.sql_text import to_ddl
from dayshelf.llm import stream_vbyte, task_files
from dayshelf.llm.arrays import to_list_array, lengths_to_offsets, flatten_bytes
from dayshelf.llm.batches import with_arrow_columns, split_batches
from dayshelf.llm.text_encoder import TextEncoder
from dayshelf.storage import files
from dayshelf.storage.scratch import ScratchSpace

_MAGIC = b"TOK1"
_HEADER_FORMAT = "<4sIQQI"
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"
_RANKS_SCHEMA = "rank long, token_id long, occurrences long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    specials_as_text: bool = False,
    tokens_per_shard: int = 1 << 26,
) -> None:
    """Tokenise each text once, without truncation, and write the token ids to a new ``folder`` sorted by ``doc_id``.

    Set ``specials_as_text`` to prevent document text from injecting special tokens. Each shard holds about
    ``tokens_per_shard`` tokens, or fewer if the shard count would otherwise be below the number of shuffle partitions.

    Every row is written, including duplicates. Null or empty text is encoded as just ``end_id``. Null ``doc_id``
    values sort first, and ties are broken by a hash of the tokens. Equally frequent tokens are ranked by ascending
    token id. Other columns are ignored, and empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    settings = (
        Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id,
        specials_as_text,
    )
    encoder = TextEncoder(*settings)
    broadcast_state = spark.sparkContext.broadcast({"settings": settings})
    dtype = encoder.dtype
    vocab_size = encoder.id_count
    folder = task_files.create_output_folder(spark, folder)

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Python workers reuse a broadcast value across tasks, so storing the encoder in it preserves its cache.
        if "encoder" not in (state := broadcast_state.value):
            state["encoder"] = TextEncoder(*state["settings"])
        for batch in split_batches(batches, "text", 8 << 20):
            for rows, ids in state["encoder"].encode(batch["text"]):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "ids": ids.cast(pa.binary())}
                )

    with ScratchSpace(spark) as scratch:
        texts = docs.select(col("doc_id").cast("long"), "text")
        tokens = scratch.store(
            texts.mapInArrow(tokenise_partition, "doc_id long, ids binary")
        )
        occurrences = _count_token_ids(tokens, dtype, vocab_size)
        rank_to_id = np.argsort(-occurrences, kind="stable")
        ranks = pa.table(
            {
                "rank": np.arange(vocab_size),
                "token_id": rank_to_id,
                "occurrences": occurrences[rank_to_id],
            }
        )
        spark.createDataFrame(ranks, _RANKS_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/ranks"
        )

        sort_keys = "doc_id", xxhash64("control", "data")
        n_shards = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            int(occurrences.sum()) // tokens_per_shard,
        )
        encoded = _encode_ranks(tokens, dtype, np.argsort(rank_to_id).astype(np.uint32))
        ordered = encoded.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        ordered.mapInArrow(
            lambda batches: _write_shard(batches, folder), _MANIFEST_SCHEMA
        ).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

    ``start`` is the document's global token offset, and the CRC-32 is computed over the decoded ids as little-endian
    32-bit integers. Shards are read in parallel. A truncated or corrupt shard fails the job.
    """
    folder = files.qualify_path(spark, folder)
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = ranks["token_id"].to_numpy().astype("<i4")
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shards = manifest.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    )
    columns = dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], "long")
    columns |= {"ids": "array<int>"} if with_ids else {}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            blocks = _read_shard(
                f"{folder}/{shard['file']}",
                shard["n_bytes"],
                shard["start"],
                rank_to_id,
            )
            yield from (block.select(list(columns)) for block in blocks)

    return shards.repartition(max(1, manifest.count())).mapInArrow(
        read_partition, to_ddl(columns)
    )


def _count_token_ids(tokens: DataFrame, dtype: np.dtype, vocab_size: int) -> np.ndarray:
    """Return the corpus frequency of each token id in the vocabulary."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"])[0].view(dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    occurrences = np.zeros(vocab_size, np.int64)
    occurrences[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return occurrences


def _encode_ranks(
    tokens: DataFrame, dtype: np.dtype, id_to_rank: np.ndarray
) -> DataFrame:
    """Encode each document's token ranks with Stream VByte. Runs before the sort to minimise shuffle size."""

    def encode_batch(ids: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        data, offsets = flatten_bytes(ids)
        lengths = np.diff(offsets) // dtype.itemsize
        return lengths, *stream_vbyte.encode(id_to_rank.take(data.view(dtype)), lengths)

    return with_arrow_columns(
        tokens,
        encode_batch,
        "n_tokens long, control binary, data binary",
        inputs=["ids"],
        keep=["doc_id"],
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    blocks = split_batches(batches, "data")
    if (first_block := next(blocks, None)) is None:
        return
    manifest_row = {
        "file": task_files.attempt_file_name(".tokens"),
        "n_documents": 0,
        "n_tokens": 0,
        "n_bytes": 0,
    }
    with task_files.open_for_writing(f"{folder}/{manifest_row['file']}") as shard:
        for block in chain([first_block], blocks):
            entries = np.empty(len(block), _ENTRY_DTYPE)
            entries["doc_id"] = block["doc_id"].fill_null(0).to_numpy()
            entries["id_is_null"] = (
                block["doc_id"].is_null().to_numpy(zero_copy_only=False)
            )
            entries["n_tokens"] = block["n_tokens"].to_numpy()
            control, data = (
                flatten_bytes(block["control"])[0],
                flatten_bytes(block["data"])[0],
            )
            body = b"".join([entries.tobytes(), control, data])
            header = struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                len(block),
                len(control),
                len(data),
                zlib.crc32(body),
            )
            manifest_row["n_bytes"] += shard.write(header) + shard.write(body)
            manifest_row["n_documents"] += len(block)
            manifest_row["n_tokens"] += int(entries["n_tokens"].sum())
    yield pa.RecordBatch.from_pylist([manifest_row])


def _read_shard(
    path: str, expected_size: int, token_offset: int, rank_to_id: np.ndarray
) -> Iterator[pa.RecordBatch]:
    with task_files.open_for_reading(path) as shard:
        if shard.size() != expected_size:
            raise ValueError(
                f"{path} has {shard.size()} bytes instead of {expected_size}"
            )
        while header := shard.read(struct.calcsize(_HEADER_FORMAT)):
            magic, n_documents, control_bytes, data_bytes, checksum = struct.unpack(
                _HEADER_FORMAT, header
            )
            section_offsets = lengths_to_offsets(
                np.array(
                    [n_documents * _ENTRY_DTYPE.itemsize, control_bytes, data_bytes]
                )
            )
            if (
                magic != _MAGIC
                or section_offsets[-1] > expected_size
                or zlib.crc32(body := shard.read(section_offsets[-1])) != checksum
            ):
                raise ValueError(f"{path} has a damaged block")
            index, control, data = np.split(
                np.frombuffer(body, np.uint8), section_offsets[1:-1]
            )
            entries = index.view(_ENTRY_DTYPE)
            doc_offsets = lengths_to_offsets(entries["n_tokens"])
            ids = rank_to_id.take(
                stream_vbyte.decode(control, data, np.diff(doc_offsets))
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        entries["doc_id"].copy(), mask=entries["id_is_null"].copy()
                    ),
                    "start": token_offset + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids_crc32": [
                        zlib.crc32(ids[start:end])
                        for start, end in pairwise(doc_offsets)
                    ],
                    "ids": to_list_array(ids, doc_offsets),
                }
            )
            token_offset += int(doc_offsets[-1])
