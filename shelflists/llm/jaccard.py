"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Sets that share a PartEnum signature are candidates, and are verified using all their shingles.
To avoid an all-pairs comparison within a bucket, one pivot is compared with the other members, and
later passes add pivots only among members that are not yet connected. This gives exactly the same
components as comparing all pairs, but takes linear work for a large cluster of near-duplicates.
Documents just below the threshold for such a cluster must still be compared with all its members,
but those comparisons are batched by pivot group (the ``team`` column).
"""

from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflists.llm.arrays import (
    to_list_array,
    owners,
    ranges,
    sum_segments,
    with_memory_reuse,
)
from shelflists.llm.blocks import Block, Corpus, iter_block_rows, get_corpus_totals
from shelflists.llm.components import connected_components
from shelflists.llm.partenum import PartEnum
from shelflists.llm.words import columns_except, text_or_empty
from shelflists.llm.workspace import keeps_only_result
from shelflists.operators.joins import fits_broadcast, lookup
from shelflists.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# The first pass uses one pivot per bucket.
_SECOND_PASS_PIVOTS = 1024
_PIVOT_GROWTH = 32

# Approximate limits on sets and shingles per pivot group, and on shingles per chunk of candidates.
_TEAM_SETS = 128
_TEAM_SHINGLES = 1 << 16
_PIECE_SHINGLES = 1 << 18

_LINKS_PER_BATCH = 10_000

_SETS = (
    "doc_id long, n_shingles long, n_shared long,"
    " fingerprint binary, shingles binary, signatures array<long>"
)


def _build_shingle_sets(
    width: int, row: Mapping
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles, each document's codes into them, and set sizes."""
    block = Block.of(row)
    doc_idx = owners(block.lengths)
    word_positions = ranges(np.ones_like(block.lengths), block.lengths)
    is_complete = word_positions >= np.minimum(block.lengths, width)[doc_idx]
    keys, codes = np.unique(block.n_grams(width)[is_complete], return_inverse=True)
    doc_codes = np.unique(doc_idx[is_complete] << 32 | codes, return_counts=True)[0]
    return (
        keys,
        doc_codes & 0xFFFFFFFF,
        np.bincount(doc_codes >> 32, minlength=len(block.lengths)),
    )


def _count_document_frequencies(
    width: int, row: Mapping
) -> tuple[np.ndarray, np.ndarray]:
    keys, codes, _ = _build_shingle_sets(width, row)
    return keys, np.bincount(codes)


def _compute_signatures(
    width: int, scheme: PartEnum, batches: Iterator[pa.RecordBatch]
):
    """Yield batches with one row per document, holding its shingle set and signatures.

    Documents with too few shared shingles to match any other get a null set and no signatures.
    """
    for row in iter_block_rows(batches):
        keys, codes, sizes = _build_shingle_sets(width, row)
        frequencies = get_corpus_totals(row)[codes]
        n_shared = sum_segments(frequencies > 1, sizes)
        can_match = (
            n_shared * scheme.threshold.denominator
            >= sizes * scheme.threshold.numerator
        )
        sets, signatures = [None] * len(sizes), [np.zeros(0, np.int64)] * len(sizes)
        ends = np.cumsum(sizes)
        for doc_idx in np.flatnonzero(can_match & (sizes > 0)):
            span = slice(ends[doc_idx] - sizes[doc_idx], ends[doc_idx])
            shingles = keys[codes[span]]
            sets[doc_idx] = shingles.tobytes()
            signatures[doc_idx] = scheme.signatures(shingles, frequencies[span])
        fingerprints = [content and xxhash.xxh3_128_digest(content) for content in sets]
        yield pa.record_batch(
            {
                "doc_id": pa.array(row["doc_id"], pa.int64()),
                "n_shingles": sizes,
                "n_shared": n_shared,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "shingles": pa.array(sets, pa.binary()),
                "signatures": to_list_array(
                    np.concatenate(signatures), [*map(len, signatures)]
                ),
            }
        )


def _meets_threshold(overlap, size_a, size_b, threshold: Fraction):
    """Check whether Jaccard similarity is at least ``threshold``, using exact arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def _find_unresolved_buckets(
    members: DataFrame, stored: DataFrame, n_pivots: int, threshold: Fraction
) -> DataFrame:
    """Return members of multi-component buckets, sampling about ``n_pivots`` pivots per bucket.

    Every cross-component pair has a node outside the bucket's largest component, so only those
    nodes are eligible as pivots. The root of the smallest component is always selected, and
    ``is_last`` marks buckets where all eligible nodes are. Pivots are split into groups of bounded
    size (``team``), and members are compared with each group in bounded chunks (``pieces``).
    """
    component_stats = members.groupBy("signature", "component").agg(
        F.count("*").alias("n"), F.min("size").alias("least")
    )
    rank = F.struct("n", F.xxhash64("component"))
    buckets = component_stats.groupBy("signature").agg(
        F.max_by("component", rank).alias("largest"),
        F.min_by("component", rank).alias("smallest"),
        F.min("least").alias("least"),
        F.sum("n").alias("total"),
        (F.sum("n") - F.max("n")).alias("outsiders"),
    )
    n_eligible = F.col("outsiders")
    weight = F.greatest("least", F.lit(_TEAM_SHINGLES // _TEAM_SETS))
    is_sampled = (F.xxhash64("node") / 2.0**64 + 0.5) * n_eligible <= n_pivots
    is_smallest_root = F.col("node") == F.col("smallest")
    n_groups = (
        F.floor(F.least(n_eligible, F.lit(n_pivots)) * weight / _TEAM_SHINGLES) + 1
    )
    pivot_group = F.struct(
        "total",
        F.xxhash64("signature", F.pmod(F.hash("node"), n_groups)).alias("name"),
        F.ceil(F.col("total") * weight / _PIECE_SHINGLES).alias("pieces"),
    )
    is_pivot = (F.col("component") != F.col("largest")) & (
        is_smallest_root | is_sampled
    )
    # A set with too few shared shingles to match the bucket's smallest set cannot match any in it.
    can_match = _meets_threshold(
        F.col("n_shared"), F.col("size"), F.col("least"), threshold
    )
    return (
        lookup(
            members,
            buckets.filter(n_eligible > 0),
            "signature",
            small=False,
            like=stored,
        )
        .filter(can_match)
        .select(
            *stored.columns,
            F.when(is_pivot, pivot_group).alias("team"),
            (n_eligible <= max(n_pivots, 1)).alias("is_last"),
        )
    )


def _assign_pivot_groups(members: DataFrame) -> DataFrame:
    """Assign each ``node`` to every pivot group (``team``) with a pivot in one of its buckets.

    Each pivot belongs only to the group from its largest bucket, so a cluster of near-duplicates
    produces few groups. Pivot rows are replicated to every chunk (``piece``) of their group.
    """
    pivots = members.filter(F.col("team").isNotNull())
    pivot_groups = pivots.groupBy("node").agg(
        F.max("team").alias("team"), F.collect_set("signature")
    )
    pivot_groups = pivot_groups.toDF("node", "team", "signatures")
    bucket_groups = pivot_groups.select(
        F.explode("signatures").alias("signature"), "team"
    ).groupBy("signature")
    bucket_groups = bucket_groups.agg(
        F.sort_array(F.collect_set("team")).alias("teams")
    )
    candidate_rows = (
        lookup(
            members.drop("team"), bucket_groups, "signature", small=False, like=members
        )
        .groupBy("node")
        .agg(
            F.explode(F.array_distinct(F.flatten(F.collect_set("teams")))).alias("team")
        )
        .select(
            "node", "team.name", F.pmod(F.xxhash64("node"), "team.pieces"), F.lit(False)
        )
    )
    chunk_id = F.explode(F.sequence(F.lit(0), F.col("team.pieces") - 1))
    pivot_rows = pivot_groups.select("node", "team.name", chunk_id, F.lit(True))
    return candidate_rows.union(pivot_rows).toDF("node", "team", "piece", "is_pivot")


def _verify_group_edges(
    rows: Iterator[dict], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield enough verified edges to preserve connectivity. Pivot rows must come first."""
    pivots, membership = [], None
    for row in rows:
        shingles = np.frombuffer(row["shingles"], np.uint64)
        if row["is_pivot"]:
            pivots.append((row["node"], shingles))
            continue
        if membership is None:
            roots, sizes = np.array([(node, len(hashes)) for node, hashes in pivots]).T
            keys, codes = np.unique(
                np.hstack([hashes for _, hashes in pivots]), return_inverse=True
            )
            membership = np.zeros((len(keys), len(pivots)), bool)
            membership[codes, owners(sizes)] = True
        key_idx = np.minimum(np.searchsorted(keys, shingles), len(keys) - 1)
        overlap = membership[key_idx[keys[key_idx] == shingles]].sum(axis=0)
        matched_roots = set(
            roots[_meets_threshold(overlap, len(shingles), sizes, threshold)].tolist()
        )
        for root in matched_roots:
            roots[roots == root] = min(matched_roots)
            yield row["node"], root


def _verified(meetings: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return edges verified by comparing each node's full set with a whole pivot group at once."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in with_memory_reuse(batches) for row in batch.to_pylist()
        )
        groups = groupby(rows, itemgetter("team", "piece"))
        edges = (
            edge
            for _, group in groups
            for edge in _verify_group_edges(group, threshold)
        )
        while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
            yield pa.record_batch(list(np.array(edge_batch).T), ["node", "other"])

    partitioned = meetings.join(sets.select("node", "shingles"), "node").repartition(
        "team", "piece"
    )
    # A total ordering keeps the chosen edges deterministic across task retries.
    sorted_rows = partitioned.sortWithinPartitions(
        "team", "piece", F.desc("is_pivot"), "node"
    )
    return sorted_rows.mapInArrow(verify_partition, "node long, other long")


def _find_duplicate_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Label each non-root ``node`` with its ``component``, the smallest node connected to it."""
    members = sets.select(
        F.explode("signatures").alias("signature"), "node", "size", "n_shared"
    )
    labels = sets.select("node", F.col("node").alias("component")).limit(0)
    n_labels = 0
    n_pivots = 0
    while True:
        labelled = lookup(
            members, labels, "node", "left", small=fits_broadcast(labels, n_labels)
        )
        labelled = labelled.withColumn("component", F.coalesce("component", "node"))
        unresolved, metrics = materialize_with_metrics(
            _find_unresolved_buckets(labelled, members, n_pivots, threshold),
            "open-buckets",
            pivots=F.count("team"),
            waiting=F.count_if(~F.col("is_last")),
        )
        if metrics["pivots"]:
            edges = _verified(_assign_pivot_groups(unresolved), sets, threshold)
            labels, n_labels = connected_components(edges.union(labels))
        if not metrics["waiting"]:
            return labels
        members = unresolved.filter(F.col("team").isNull() & ~F.col("is_last")).select(
            *members.columns
        )
        n_pivots = n_pivots * _PIVOT_GROWTH or _SECOND_PASS_PIVOTS


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    A document's shingles are the distinct sequences of ``width`` words in its full ``text``, with
    A-Z lower-cased; a shorter text is one shingle. Two documents match if their Jaccard similarity
    is at least ``threshold``. Text that is null or has no words never matches.

    Every input row produces an output row. Rows with the same id share a component, and a null id
    gives a null component. Other columns are not read, and empty input produces no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    corpus = Corpus.store(docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id"])
    blocks = corpus.with_totals(
        corpus.totals(partial(_count_document_frequencies, width))
    )
    doc_signatures = materialize(
        blocks.mapInArrow(
            partial(_compute_signatures, width, PartEnum(exact_threshold)), _SETS
        ),
        "signed",
    )

    # Deduplicate identical sets into one node, identified by their smallest doc_id.
    distinct_sets = (
        doc_signatures.dropna(subset=["doc_id", "fingerprint"])
        .groupBy("fingerprint", F.col("n_shingles").alias("size"), "n_shared")
        .agg(
            F.min("doc_id").alias("node"),
            F.any_value("shingles").alias("shingles"),
            F.any_value("signatures").alias("signatures"),
        )
    )
    sets, n_sets = materialize_with_count(distinct_sets, "distinct-sets")
    nodes = sets.select("fingerprint", "node")
    doc_fingerprints = doc_signatures.select("doc_id", "fingerprint").dropna()
    doc_nodes = lookup(
        doc_fingerprints, nodes, "fingerprint", small=fits_broadcast(nodes, n_sets)
    )
    labels, _ = connected_components(
        doc_nodes.drop("fingerprint").union(
            _find_duplicate_components(sets, exact_threshold)
        )
    )
    return doc_signatures.join(labels, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    If several rows share that id, the one whose text sorts last by code point is kept. Rows with a
    null id are always kept, and all columns are preserved.
    """
    groups = near_duplicate_groups(docs, width, threshold)
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    row = F.max_by(F.struct(*columns_except(docs)), text_or_empty()).alias("row")
    has_id = F.col("doc_id").isNotNull()
    deduplicated = (
        docs.filter(has_id)
        .groupBy("doc_id")
        .agg(row)
        .join(duplicate_ids, "doc_id", "left_anti")
    )
    return deduplicated.select("row.*").union(docs.filter(~has_id))
