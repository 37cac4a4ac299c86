"""Near-duplicate detection and clustering using an exact Jaccard similarity join on word shingles.

Sets that share a prefix signature (see :mod:`ordermill.llm.prefixes`) become candidate pairs, which are verified by
counting their overlap. To avoid enumerating all pairs in a large cluster, identical sets are deduplicated and the sets
for each signature are first compared with a single leader. After that, only sets in different connected components
need comparing. Each iteration compares a growing fraction of them and merges components before the next one.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    expr,
    lit,
    size,
    struct,
    xxhash64,
)

from ordermill.llm.arrays import sizes_to_offsets, mix64, iter_batch_slices
from ordermill.llm.frames import store, store_with_metrics
from ordermill.llm.prefixes import PrefixScheme
from ordermill.llm.shingles import build_shingle_sets
from ordermill.llm.tasks import Columns, map_batches
from ordermill.operators.components import connected_components
from ordermill.operators.joins import join_dimension
from ordermill.operators.materialize import release

CLASS_BOUNDS = (32, 65_536)
TOKENS_PER_BATCH = 200_000

# Approximate number of pairs compared per index entry after the leader pass, and the growth factor for later passes.
WORK_FACTOR = 8

# A parity sketch has one bit per hash bucket, set when an odd number of the set's tokens hash to that bucket.
_SKETCH_COLUMNS = [f"sketch_{word}" for word in range(4)]
_ENTRY_COLUMNS = ["doc_id", "size", "max_partner", "unshared", *_SKETCH_COLUMNS]
_INDEX_COLUMNS = ["signature", "oddity", *_ENTRY_COLUMNS, "component"]
_CANDIDATE_CONDITION = "component <> other.component AND size <= other.max_partner AND other.size <= max_partner"


class SimilarityJoin(NamedTuple):
    """Result of a similarity join. Documents with identical shingle sets form a class, identified by its smallest id.

    ``members`` has one row per input row: ``doc_id``, ``n_shingles``, ``class_id``, and ``n_links``, the number of
    other documents it is linked to. ``links`` has one row per linked pair ``class_a < class_b``, with the number of
    shared shingles (``n_shared``) and the Jaccard ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = 5,
    percent: int = 80,
    class_bounds: Sequence[int] = CLASS_BOUNDS,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set contains its distinct sequences
    of ``shingle_size`` words; a shorter document is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``percent`` percent. ``class_bounds`` are the frequency thresholds at which shingles are
    indexed in pairs, triples and so on; they affect performance but not the result.

    Null or blank text has an empty set and no links. Rows with the same id are treated as copies of one document.
    Rows with a null id have no links and a null ``component_id``.
    """
    sizes, memberships, sets = _deduplicate_shingle_sets(
        documents, shingle_size, percent
    )
    components = _find_components(
        sets, memberships, PrefixScheme(percent, tuple(class_bounds))
    )
    release(memberships, sets)
    return sizes.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicate_groups` cluster, preserving all columns."""
    groups = near_duplicate_groups(documents, shingle_size, percent)
    duplicates = store(groups.filter("doc_id <> component_id").select("doc_id"))
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def similarity_join(
    documents: DataFrame,
    shingle_size: int = 5,
    percent: int = 80,
    class_bounds: Sequence[int] = CLASS_BOUNDS,
) -> SimilarityJoin:
    """Return all links between near-duplicate documents. See :func:`near_duplicate_groups` for the arguments.

    Exact duplicates are never expanded into pairs, but distinct, mutually similar texts produce one link per pair.
    If only the clusters are needed, :func:`near_duplicate_groups` is much cheaper.

    Each null or blank text forms its own class with no links. Rows with the same id count as one document. Rows with
    a null id have no links and a null ``class_id``.
    """
    sizes, memberships, sets = _deduplicate_shingle_sets(
        documents, shingle_size, percent
    )
    entries = _initial_index_entries(sets, PrefixScheme(percent, tuple(class_bounds)))
    candidates = _cross_component_candidates(entries, lit(True), percent).filter(
        _CANDIDATE_CONDITION
    )
    # Leaders vary by signature, so the same pair can appear in either order.
    low = "least(doc_id, other.doc_id)"
    high = "greatest(doc_id, other.doc_id)"
    ordered_pairs = candidates.selectExpr(
        f"{low} AS doc_id",
        f"{low} AS component",
        f"struct({high} AS doc_id, {high} AS component) AS other",
    )
    verified, _ = _verify(
        ordered_pairs,
        sets,
        percent,
        "n_shared",
        "n_shared / (size + root_size - n_shared) AS similarity",
    )
    links = verified.withColumnsRenamed(
        {"component": "class_a", "other_component": "class_b"}
    )
    release(sets, entries)

    link_counts = join_dimension(
        memberships, store(_count_neighbors(memberships, links)), "root"
    )
    members = sizes.join(link_counts, col("doc_id") == col("node"), "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(root, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )
    return SimilarityJoin(members, links)


def _deduplicate_shingle_sets(
    documents: DataFrame, shingle_size: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return materialized DataFrames of per-row set sizes, class memberships and distinct shingle sets.

    Memberships map each document (``node``) to the smallest document id with the same set (``root``).
    """
    if shingle_size < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
        )
    sizes, sets = build_shingle_sets(documents, shingle_size, percent)
    canonical_ids = store(sets.groupBy("digest").agg(F.min("doc_id").alias("root")))
    memberships = store(
        join_dimension(
            sets.selectExpr("digest", "doc_id AS node"), canonical_ids, "digest"
        ).select("node", "root")
    )
    distinct_sets = store(
        sets.drop("digest").join(
            canonical_ids, col("doc_id") == col("root"), "left_semi"
        )
    )
    release(sets, canonical_ids)
    return sizes, memberships, distinct_sets


def _count_neighbors(memberships: DataFrame, links: DataFrame) -> DataFrame:
    """Count the documents in each class (``root``) and its linked classes, minus one to exclude the document itself."""
    class_sizes = memberships.groupBy("root").agg(F.count("*").alias("documents"))
    symmetric_links = links.selectExpr(
        "stack(2, class_a, class_b, class_b, class_a) AS (root, partner)"
    )
    neighbors = join_dimension(
        symmetric_links, class_sizes.withColumnRenamed("root", "partner"), "partner"
    ).select(class_sizes.columns)
    return (
        class_sizes.union(neighbors)
        .groupBy("root")
        .agg((F.sum("documents") - 1).alias("n_links"))
    )


def _find_components(
    sets: DataFrame, known_links: DataFrame, scheme: PrefixScheme
) -> DataFrame:
    """Return connected components (``node``, ``root``) over ``known_links`` and all links between distinct sets."""
    entries = _initial_index_entries(sets, scheme)
    candidates = entries.withColumnRenamed("leader", "other")
    is_probe = expr("doc_id = leader.doc_id")

    components, probe_fraction = None, 0.0
    for iteration in count(1):
        new_links, num_new_links = _verify(
            candidates.filter(_CANDIDATE_CONDITION), sets, scheme.percent
        )
        if components is None:
            components = connected_components(known_links.union(new_links))
        elif num_new_links:
            components = _merge_components(components, new_links)
        release(new_links)
        if probe_fraction >= 1:
            break

        # From here on, pick the leader from the component with the lowest id, which is most likely the largest.
        remaining = entries.filter(~is_probe).join(
            components, col("doc_id") == col("node"), "left"
        )
        relabelled = remaining.withColumns(
            {"component": coalesce("root", "doc_id"), "oddity": lit(0)}
        )
        index = store(relabelled.select(_INDEX_COLUMNS))
        release(entries)
        entries, pairs_per_entry = _prune_index(index)
        if not pairs_per_entry:
            break
        probe_fraction = WORK_FACTOR**iteration / pairs_per_entry
        is_probe = lit(probe_fraction >= 1) | (
            xxhash64("doc_id", lit(iteration)) / 2.0**64 + 0.5 < probe_fraction
        )
        candidates = _cross_component_candidates(entries, is_probe, scheme.percent)
    release(entries)
    return components


def _merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Merge components connected by new links, iterating over only those links rather than all members."""
    merged_roots = connected_components(links)
    members = join_dimension(
        components, merged_roots.toDF("root", "new_root"), "root", "left"
    )
    return store(
        members.selectExpr("node", "coalesce(new_root, root) AS root").union(
            merged_roots
        )
    )


def _initial_index_entries(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Build and prune the initial signature index, with each set in its own component."""
    schema = f"signature long, oddity float, {', '.join(f'{name} long' for name in _ENTRY_COLUMNS)}"
    index = store(
        map_batches(sets, partial(_build_index_entries, scheme), schema).withColumn(
            "component", col("doc_id")
        )
    )
    return _prune_index(index)[0]


def _build_index_entries(
    scheme: PrefixScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield batches with one index entry per set and signature.

    ``oddity`` is the fraction of a set's tokens that are rare, which is lowest for the original among near-duplicates.
    """
    for batch in batches:
        for batch_slice in iter_batch_slices(
            sizes_to_offsets(batch["size"].to_numpy()), TOKENS_PER_BATCH
        ):
            ids, sizes, token_lists = (
                column.to_numpy(zero_copy_only=False)
                for column in batch[batch_slice].columns
            )
            signatures, max_partner_sizes = zip(
                *map(scheme.signatures, token_lists, sizes.tolist()), strict=True
            )
            num_frequent = [
                np.count_nonzero(scheme.arities(tokens) > 1) for tokens in token_lists
            ]
            set_columns = {
                "doc_id": ids,
                "size": sizes,
                "unshared": sizes - list(map(len, token_lists)),
                "oddity": (1 - num_frequent / sizes).astype(np.float32),
                **dict(
                    zip(
                        _SKETCH_COLUMNS,
                        np.stack(list(map(_build_parity_sketch, token_lists)), axis=1),
                        strict=True,
                    )
                ),
            }
            signature_counts = list(map(len, signatures))
            yield {
                "signature": np.concatenate(signatures),
                "max_partner": np.concatenate(max_partner_sizes),
                **{
                    name: np.repeat(values, signature_counts)
                    for name, values in set_columns.items()
                },
            }


def _build_parity_sketch(tokens: np.ndarray) -> np.ndarray:
    num_bits = 64 * len(_SKETCH_COLUMNS)
    return np.packbits(
        np.bincount(mix64(tokens).view(np.int64) % num_bits, minlength=num_bits) % 2
    ).view(np.int64)


def _prune_index(index: DataFrame) -> tuple[DataFrame, float]:
    """Filter a materialized index to entries that could still link two components, and release the input.

    Returns the entries, each with its signature's ``leader``, and an upper bound on cross-component pairs per entry.
    """
    signature_stats = index.groupBy("signature").agg(
        F.min(struct("oddity", "component", "doc_id", "size", "max_partner")).alias(
            "leader"
        ),
        F.min("size").alias("smallest"),
        F.max("max_partner").alias("largest"),
        F.count("*").alias("entries"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    shared_signatures = store(signature_stats.filter("is_mixed"))
    eligible = join_dimension(index, shared_signatures, "signature").filter(
        "smallest <= max_partner AND size <= largest"
    )
    entries, metrics = store_with_metrics(
        eligible.select(*_INDEX_COLUMNS, "leader", "entries"),
        count=F.count("*"),
        pairs=expr("sum(if(component <> leader.component, double(entries), 0))"),
    )
    release(index, shared_signatures)
    return entries, metrics["pairs"] / max(metrics["count"], 1)


def _cross_component_candidates(
    entries: DataFrame, is_probe: Column, percent: int
) -> DataFrame:
    """Pair probe entries with same-signature entries in other components, dropping pairs their sketches rule out.

    One side of each pair is always outside the leader's component, which avoids a self-join of that component.
    """

    def join_on_signature(left_filter: Column, right_filter: Column) -> DataFrame:
        right = entries.filter(right_filter).select(
            "signature", struct("component", *_ENTRY_COLUMNS).alias("other")
        )
        return join_dimension(entries.filter(left_filter), right, "signature")

    outside_leader_component = expr("component <> leader.component")
    dedup_condition = ~(outside_leader_component & is_probe) | expr(
        "component < other.component"
    )
    pairs = join_on_signature(lit(True), outside_leader_component & is_probe).filter(
        dedup_condition
    )
    pairs = pairs.union(
        join_on_signature(
            ~outside_leader_component & is_probe, outside_leader_component & ~is_probe
        )
    )
    # Each differing sketch bit implies a token in only one set, giving a lower bound on the symmetric difference.
    min_difference = " + ".join(
        [
            "unshared + other.unshared",
            *(f"bit_count({word} ^ other.{word})" for word in _SKETCH_COLUMNS),
        ]
    )
    return pairs.filter(
        f"{100 + percent} * ({min_difference}) <= {100 - percent} * (size + other.size)"
    )


def _verify(
    candidates: DataFrame, sets: DataFrame, percent: int, *measures: str
) -> tuple[DataFrame, int]:
    """Check candidate pairs against the Jaccard threshold.

    Returns a materialized DataFrame with both component ids and any ``measures`` for each match, and its row count.
    """
    pair_columns = [
        "doc_id AS node",
        "other.doc_id AS root",
        "component",
        "other.component AS other_component",
    ]
    pairs = store(candidates.selectExpr(*pair_columns).distinct())
    with_root_tokens = join_dimension(
        pairs, sets.toDF("root", "root_size", "root_tokens"), "root"
    )
    with_tokens = join_dimension(
        with_root_tokens, sets.toDF("node", "size", "tokens"), "node", skew_of=pairs
    )
    overlaps = with_tokens.withColumn(
        "n_shared", size(array_intersect("tokens", "root_tokens")).cast("long")
    )
    matches = overlaps.filter(
        f"{100 + percent} * n_shared >= {percent} * (size + root_size)"
    )
    links, metrics = store_with_metrics(
        matches.selectExpr("component", "other_component", *measures),
        count=F.count("*"),
    )
    release(pairs)
    return links, metrics["count"]
