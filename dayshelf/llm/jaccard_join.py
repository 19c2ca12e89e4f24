"""Exact near-duplicate clustering by the Jaccard similarity of word shingles.

1. Shingles are counted in a fixed-size table of hashed counters, which orders them from rare to common.
2. Similar sets share one of their rarest shingles (the prefix filter). The prefix is extended slightly so that similar
   sets must share several of its shingles, which prunes most sets entirely.
   Each remaining shingle has an ``owner``, the smallest id that contains it, and a document joins the candidate group
   of each of its shingles' owners. Near duplicates share hundreds of shingles but only a few owners, so a text is
   shuffled to few groups, and most to none. Identical sets are reduced to one representative.
3. Two sets can overlap only from their rarest shared shingle onwards (the positional filter). That gives each member a
   ``reach``, the size of the largest set that it could match in the group. A member is pruned unless it and some member
   satisfy each other's size bound. So pages that share a template but differ too much to match are never compared.
4. Groups are split into blocks of bounded size, each of which is self-joined in a
   :mod:`~dayshelf.llm.signature_tree`. The resulting links give the initial clusters.
5. In multi-block groups, the members outside the largest cluster are joined with all other blocks. A large set of
   near duplicates is already one cluster by then, so it is never paired with itself.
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
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from dayshelf.functions.sql_text import aliased_columns
from dayshelf.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    distinct,
    flatten_bytes,
    window_hashes,
)
from dayshelf.llm.batches import with_arrow_columns, split_batches
from dayshelf.llm.components import connected_components
from dayshelf.llm.signature_tree import merge_similar_clusters
from dayshelf.llm.words import Words, make_translation_table
from dayshelf.llm.work_tables import TempTables, materialise_table

_TRANSLATION_TABLE = make_translation_table(lower=True)
_COUNTER_BITS = 20
_COUNTERS_PER_ROW = 256
# A shingle's token is the rank of its counter followed by this many bits of its hash.
_TOKEN_HASH_BITS = 63 - _COUNTER_BITS
# A counter this far above the typical count may contain a hot key: a shingle shared by very many documents.
_HOT_EXCESS = 1000
# Lower bound on a document's weight in a block, which is otherwise its shingle count.
_MIN_WEIGHT = 1024


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A non-blank text with fewer than ``width`` words is a single shingle.
    """
    words = Words(texts, _TRANSLATION_TABLE)
    word_hashes = words.hashes()
    shingles = window_hashes(word_hashes, width)
    return [
        (
            distinct(shingles[start : end - width + 1])
            if end - start >= width
            else window_hashes(word_hashes[start:end], max(1, end - start))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def compute_prefix_lengths(
    sizes: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix length and prefix extension (the ``spare`` column) for each set size.

    The prefixes of similar sets share more tokens than the extension. Both the extension and the suffix length are
    non-decreasing in the set size, so this holds for any two sizes.
    """
    base_suffix_lengths = np.maximum(-(-sizes * percent // 100) - 1, 0)
    extensions = np.minimum(base_suffix_lengths, base_suffix_lengths // 16 + 3)
    return sizes - base_suffix_lengths + extensions, extensions


def cluster_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, block_docs: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the cluster, for every row.

    Words are separated by ASCII whitespace, with A-Z lower-cased. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least ``percent`` percent, and clusters are the connected components. ``block_docs`` is
    the number of typical-length documents per block; no link is missed regardless of its value.

    A null or blank text has no shingles and matches nothing; long texts are never truncated. Duplicate rows are all
    returned. Rows that share an id form one node with the links of all their texts. A row with a null id matches
    nothing and has a null ``component_id``. Other columns are ignored, and empty input gives an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent between 1 and 100")
    texts = docs.select(col("doc_id").cast("long"), "text")
    with TempTables(docs.sparkSession) as tables:
        ranks, first_hot_token = _rank_counters(texts, width)
        profiles = tables.store(_build_set_profiles(texts, ranks, width, percent))
        valid_profiles = profiles.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        distinct_sets = tables.store(
            valid_profiles.groupBy("fingerprint", "n_shingles", "spare").agg(
                *aliased_columns(first="min(doc_id)", n="count(*)")
            )
        )
        exact_duplicates = valid_profiles.join(
            distinct_sets.filter(col("n") > 1), "fingerprint"
        ).select("doc_id", "first")

        weight_expr = (
            f"sum(greatest(n_shingles, {_MIN_WEIGHT})) / {block_docs * _MIN_WEIGHT}"
        )
        # The prefixes of different texts with the same id are merged, so none of their tokens can be trimmed.
        nodes = distinct_sets.groupBy(col("first").alias("doc_id")).agg(
            *aliased_columns(
                weight=weight_expr,
                size="min(n_shingles)",
                spare="IF(count(*) = 1, min(spare), 0)",
            )
        )
        prefixes = tables.store(
            _find_shared_prefixes(valid_profiles, nodes, first_hot_token)
        )
        members = tables.store(
            _filter_by_size_bounds(
                tables.store(_build_candidate_groups(prefixes, percent, tables)), tables
            )
        )
        groups = tables.store(
            members.groupBy("owner").agg(
                *aliased_columns(
                    blocks="ceil(sum(weight))", hub="max_by(doc_id, (reach, doc_id))"
                )
            )
        )
        candidate_ids = members.select("doc_id").union(groups.select("owner"))
        candidates = tables.store(
            texts.join(candidate_ids.hint("shuffle_hash"), "doc_id", "semi").distinct()
        )

        links = _links(
            _build_intra_block_cells(members, groups), candidates, width, percent
        )
        clusters = connected_components(links, tables)
        if not groups.filter(col("blocks") > 1).isEmpty():
            # Materialise for accurate size statistics. Spark would use the pre-explode size and broadcast the cells.
            cells = tables.store(
                _build_cross_block_cells(
                    members, groups.filter(col("blocks") > 1), clusters, tables
                )
            )
            clusters = clusters.union(_links(cells, candidates, width, percent))
        clusters = connected_components(
            clusters.union(exact_duplicates), tables
        ).withColumnRenamed("node", "doc_id")
        component = coalesce("component", "doc_id").alias("component_id")
        return materialise_table(
            profiles.join(clusters, "doc_id", "left").select(
                "doc_id", "n_shingles", component
            )
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of :func:`cluster_near_duplicates`, with all its columns.

    Rows that share that id are deduplicated by text. Rows with a null id are all kept.
    """
    clusters = cluster_near_duplicates(docs, width, percent)
    assignments = (
        clusters.filter(col("doc_id").isNotNull())
        .groupBy("doc_id", "component_id")
        .count()
    )
    representatives = assignments.filter(col("doc_id") == col("component_id"))
    repeated_ids = materialise_table(
        representatives.filter(col("count") > 1).select("doc_id")
    )
    excluded_ids = assignments.filter(
        (col("doc_id") != col("component_id")) | (col("count") > 1)
    ).select("doc_id")

    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    deduplicated = (
        rows.drop("text")
        .join(excluded_ids.hint("shuffle_hash"), "doc_id", "anti")
        .select("row")
    )
    if not repeated_ids.isEmpty():
        by_id_and_text = rows.join(repeated_ids, "doc_id", "semi").groupBy(
            "doc_id", "text"
        )
        deduplicated = deduplicated.union(
            by_id_and_text.agg(min_by("row", to_json("row")).alias("row")).select("row")
        )
    return deduplicated.select("row.*")


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNTER_BITS)).view(np.int64)


def _rank_counters(texts: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return each counter's rank by corpus-wide shingle frequency, and the first hot token.

    Any order would give the same links. Ordering by frequency keeps common passages out of the prefixes.
    """
    n_counters = 1 << _COUNTER_BITS
    row_bytes = 8 * _COUNTERS_PER_ROW

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.int64)
        for batch in split_batches(batches, "text"):
            np.add.at(
                counts,
                _counter_indices(
                    window_hashes(
                        Words(batch["text"], _TRANSLATION_TABLE).hashes(), width
                    )
                ),
                1,
            )
        rows = to_binary_array(
            counts.view(np.uint8), np.arange(0, counts.nbytes + 1, row_bytes)
        ).cast(pa.binary())
        yield pa.record_batch({"row": np.arange(len(rows)), "counts": rows})

    def sum_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            flatten_bytes(batch["counts"])[0]
            .view(np.int64)
            .reshape(-1, _COUNTERS_PER_ROW)
            for batch in batches
        )
        yield pa.record_batch(
            {
                "row": [key[0].as_py()],
                "counts": [sum(part.sum(axis=0) for part in parts).tobytes()],
            }
        )

    schema = "row long, counts binary"
    totals = (
        texts.select("text")
        .mapInArrow(count_shingles, schema)
        .groupBy("row")
        .applyInArrow(sum_counts, schema)
        .toArrow()
    )
    counts = np.zeros((n_counters // _COUNTERS_PER_ROW, _COUNTERS_PER_ROW), np.int64)
    for row, packed in zip(totals["row"].to_pylist(), totals["counts"].to_pylist()):
        counts[row] = np.frombuffer(packed, np.int64)
    median_count = np.median(counts)
    n_cold_counters = np.count_nonzero(
        counts <= median_count + 4 * np.sqrt(median_count) + _HOT_EXCESS
    )
    ranks = np.argsort(np.argsort(counts.ravel(), kind="stable")).astype(np.int32)
    return ranks, (int(n_cold_counters) << _TOKEN_HASH_BITS) - 1


def _build_set_profiles(
    texts: DataFrame, ranks: np.ndarray, width: int, percent: int
) -> DataFrame:
    """Compute the size, fingerprint, sorted prefix and prefix extension (``spare``) of each shingle set."""

    def get_rarest_tokens(shingles: np.ndarray, count: int) -> np.ndarray:
        low_bits = shingles.view(np.int64) & (1 << _TOKEN_HASH_BITS) - 1
        tokens = (
            ranks[_counter_indices(shingles)].astype(np.int64) << _TOKEN_HASH_BITS
            | low_bits
        )
        return np.sort(
            np.partition(tokens, count)[:count] if count < len(tokens) else tokens
        )

    def compute_profiles(
        batch: pa.Array,
    ) -> tuple[np.ndarray, list[bytes], pa.Array, np.ndarray]:
        shingle_sets = build_shingle_sets(batch, width)
        sizes = np.array(list(map(len, shingle_sets)))
        lengths, extensions = compute_prefix_lengths(sizes, percent)
        prefixes = to_list_array(
            np.concatenate(list(map(get_rarest_tokens, shingle_sets, lengths))),
            lengths_to_offsets(lengths),
        )
        return (
            sizes,
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            prefixes,
            extensions,
        )

    schema = "n_shingles long, fingerprint binary, prefix array<long>, spare int"
    return with_arrow_columns(texts, compute_profiles, schema, keep=["doc_id"])


def _find_shared_prefixes(
    profiles: DataFrame, nodes: DataFrame, first_hot_token: int
) -> DataFrame:
    """Return, for each node, the ``tokens`` that could be the rarest one it shares with a similar set.

    Each token comes with ``rest``, the number of the set's tokens from that position onwards. Hot tokens are salted and
    assumed to be shared, which avoids skewing a single task.
    """
    distinct_sets = profiles.groupBy("fingerprint", "n_shingles").agg(
        *aliased_columns(doc_id="min(doc_id)", prefix="any_value(prefix)")
    )
    salt = f"IF(token < {first_hot_token}, NULL, doc_id)"
    exploded = distinct_sets.select(
        "doc_id", "n_shingles", posexplode("prefix").alias("place", "token")
    )
    postings = exploded.selectExpr("doc_id", "token", "n_shingles - place AS rest")
    with_counts = postings.withColumn(
        "holders", expr(f"count(*) OVER (PARTITION BY token, {salt})")
    )
    shared = with_counts.filter(f"holders > 1 OR token >= {first_hot_token}")
    prefixes = shared.groupBy("doc_id").agg(
        sort_array(collect_list(struct("token", "rest"))).alias("tokens")
    )
    candidates = prefixes.join(nodes, "doc_id").filter("size(tokens) > spare")
    return candidates.selectExpr(
        "doc_id", "weight", "size", "slice(tokens, 1, size(tokens) - spare) AS tokens"
    )


def _build_candidate_groups(
    prefixes: DataFrame, percent: int, tables: TempTables
) -> DataFrame:
    """Return ``owner``, ``doc_id``, ``weight``, ``size`` and ``reach`` for each node and each owner of its tokens."""
    postings = prefixes.select("doc_id", "weight", "size", inline("tokens"))
    owners = (
        postings.groupBy("token")
        .agg(*aliased_columns(owner="min(doc_id)", holders="count(*)"))
        .filter("holders > 1")
    )
    by_member = postings.join(tables.store(owners.drop("holders")), "token").groupBy(
        "owner", "doc_id", "weight", "size"
    )
    return by_member.agg(
        *aliased_columns(reach=f"max(rest) * {100 + percent} DIV {percent} - size")
    )


def _filter_by_size_bounds(members: DataFrame, tables: TempTables) -> DataFrame:
    """Keep each non-owner member if it and some member of its group satisfy each other's size bound (``reach``).

    The window has one row per distinct size or reach, so it is bounded by the longest text, not by the group size.
    """
    sizes = members.select("owner", "size", "reach").union(
        members.select("owner", "reach", lit(None))
    )
    bounds_by_size = sizes.groupBy("owner", "size").agg(
        F.max("reach").alias("farthest")
    )
    running_max = "max(farthest) OVER (PARTITION BY owner ORDER BY size)"
    cumulative_bounds = bounds_by_size.select(
        "owner", *aliased_columns(reach="size", farthest=running_max)
    )
    within_bounds = members.join(
        tables.store(cumulative_bounds), ["owner", "reach"]
    ).filter("size <= farthest")
    return within_bounds.filter(col("doc_id") != col("owner")).drop("size", "farthest")


def _block_id(blocks: str) -> Column:
    return pmod(xxhash64("owner", "doc_id"), col(blocks))


def _build_intra_block_cells(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Build one comparison cell per block.

    The owner and the ``hub``, the member with the largest ``reach``, are replicated to every block to connect clusters
    that span blocks.
    """
    non_hub_members = members.join(groups, "owner").filter(col("doc_id") != col("hub"))
    assigned = non_hub_members.select(
        "owner", _block_id("blocks").alias("block"), "doc_id"
    )
    blocks = groups.withColumn("block", explode(expr("sequence(0L, blocks - 1)")))
    replicated = blocks.select("owner", "block", explode(array("owner", "hub")))
    cell = struct("owner", "block").alias("cell")
    return assigned.union(replicated).select(
        cell, "doc_id", col("doc_id").alias("label"), lit(False).alias("side")
    )


def _build_cross_block_cells(
    members: DataFrame, groups: DataFrame, clusters: DataFrame, tables: TempTables
) -> DataFrame:
    """Split each group into new blocks and build one comparison cell per pair of blocks.

    The blocks of the largest cluster (``core``) come last and are never paired with each other.
    """
    labelled = members.join(groups.select("owner"), "owner").join(
        clusters, col("doc_id") == col("node"), "left"
    )
    label = coalesce("component", "doc_id").alias("label")
    labelled = tables.store(labelled.select("owner", "doc_id", "weight", label))
    cluster_weights = labelled.groupBy("owner", "label").agg(
        F.sum("weight").alias("weight")
    )
    layouts = cluster_weights.groupBy("owner").agg(
        max_by("label", "weight").alias("core"),
        ceil(F.max("weight")).alias("core_blocks"),
        ceil(F.sum("weight") - F.max("weight")).alias("other_blocks"),
    )
    layouts = tables.store(layouts.filter(col("other_blocks") > 0))

    in_core = col("label") == col("core")
    n_other_blocks = col("other_blocks")
    block = when(in_core, n_other_blocks + _block_id("core_blocks")).otherwise(
        _block_id("other_blocks")
    )
    partner_blocks = sequence(
        lit(0), n_other_blocks - 1 + when(in_core, 0).otherwise(col("core_blocks"))
    )
    paired = labelled.join(layouts, "owner").withColumns(
        {"block": block, "partner": explode(partner_blocks)}
    )
    cell = struct(
        "owner",
        least("block", "partner").alias("low"),
        greatest("block", "partner").alias("high"),
    )
    return paired.select(
        cell.alias("cell"),
        "doc_id",
        "label",
        (col("block") > col("partner")).alias("side"),
    )


def _links(
    cells: DataFrame, candidates: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return links between labels that form a spanning forest of each cell's clusters, at most one per input row."""

    def find_cell_links(cell: pa.Table) -> pa.Table:
        shingle_sets = [
            shingles
            for batch in split_batches(cell.to_batches(), "text")
            for shingles in build_shingle_sets(batch["text"], width)
        ]
        non_empty = np.flatnonzero(list(map(len, shingle_sets)))
        labels = cell["label"].to_numpy()[non_empty]
        sides = cell["side"].to_numpy()[non_empty]
        merged = merge_similar_clusters(
            [shingle_sets[row] for row in non_empty], labels, sides, percent
        )
        return pa.table(
            {"label": labels[merged != labels], "merged": merged[merged != labels]}
        )

    cells_with_text = cells.join(candidates, "doc_id").drop("doc_id")
    return cells_with_text.groupBy("cell").applyInArrow(
        find_cell_links, "label long, merged long"
    )
