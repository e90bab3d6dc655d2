"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

Assign each bit position a non-zero binary vector of length ``radius + 1``. For every such vector v, one mask selects
the positions whose vector has an odd dot product with v. The vectors of any ``radius`` positions can't span the whole
space, so some v is orthogonal to them all, and its mask excludes all of those positions. Two fingerprints within the
Hamming radius therefore always collide under some mask, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wakeline.functions.columns import ColumnOrName
from wakeline.llm.components import EDGE_SCHEMA, connected_components, contract_to_stars
from wakeline.llm.decisions import join_decisions
from wakeline.operators.joins import skew_aware_join
from wakeline.storage import materialize

SHINGLE_SEED = 42
ALL_BITS = -1


def simhash(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null texts and texts without words have a fingerprint of zero.
    """

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = (
            _compute_fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(values, pa.int64())

    return fingerprints(text)


def simhash_components(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_limit: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row (``doc_id``, ``text``).

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and each component is identified
    by its smallest id. Fingerprints are deduplicated before the search. A bucket with more than ``bucket_limit``
    distinct fingerprints is split by a second covering family over the bits that its mask excludes. This loses no
    edges, and at radius 2 it leaves 12 free bits, so no bucket can exceed 4,096 fingerprints.

    Duplicate input rows produce duplicate output rows. Rows with a null id have no edges and a null component. Other
    columns are ignored, and empty input produces empty output.
    """
    doc_fingerprints = materialize(
        documents.select(
            F.col("doc_id").cast("bigint"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    nodes = materialize(
        doc_fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    edges = _build_candidate_buckets(nodes, radius, bucket_limit).mapInArrow(
        partial(_link_buckets, radius=radius), EDGE_SCHEMA
    )
    node_components = nodes.join(
        connected_components(materialize(edges)), "node", "left"
    )
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("root", "node"))
    return skew_aware_join(
        doc_fingerprints, node_components, ["fingerprint"], ["doc_id"], "left"
    ).select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each component from ``simhash_components``, preserving all columns.

    If several rows share that id, keep the one whose text sorts first.
    """
    components = simhash_components(documents, shingle_words, radius).filter(
        F.isnotnull("doc_id")
    )
    ids = components.groupBy("doc_id").agg(
        F.expr("any(doc_id = component_id) AS stays"), F.count("*").alias("copies")
    )
    affected_ids = materialize(ids.filter("NOT stays OR copies > 1"))
    deduplicated = join_decisions(
        documents.filter(F.isnotnull("doc_id")), affected_ids, "left_anti"
    )
    if not (duplicate_ids := affected_ids.filter("stays")).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("document.doc_id").orderBy("document.text")
        )
        ranked = join_decisions(documents, duplicate_ids, "left_semi").withColumn(
            "copy", row_number
        )
        deduplicated = deduplicated.union(ranked.filter("copy = 1").drop("copy"))
    return deduplicated.select("document.*")


def build_covering_masks(radius: int, allowed_bits: int = ALL_BITS) -> list[int]:
    """Build signed 64-bit masks over ``allowed_bits`` such that any set of ``radius`` bits is excluded by some mask."""
    vectors = range(1, 2 ** (radius + 1))
    bits = [
        1 << position if position < 63 else -(1 << 63)
        for position in range(64)
        if allowed_bits >> position & 1
    ]
    return [
        sum(
            bit
            for index, bit in enumerate(bits)
            if (vectors[index % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _masks_to_literal(masks: list[int]) -> Column:
    return F.lit(masks).cast("array<bigint>")


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return the ``members`` of each LSH bucket that contains more than one fingerprint."""
    masks = build_covering_masks(radius)
    refined_masks = [
        [mask | extra for extra in build_covering_masks(radius, ~mask)]
        for mask in masks
    ]
    bucket = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket")
    bucketed = fingerprints.select(
        "*", F.posexplode(_masks_to_literal(masks)).alias("table", "mask")
    ).select("*", bucket)
    bucket_sizes = bucketed.groupBy("table", "bucket").agg(F.count("*").alias("size"))
    oversized_buckets = materialize(bucket_sizes.filter(F.col("size") > bucket_limit))
    if not oversized_buckets.isEmpty():
        row_masks = F.when(F.isnull("size"), F.array("mask")).otherwise(
            F.get(F.array(*map(_masks_to_literal, refined_masks)), "table")
        )
        joined = skew_aware_join(
            bucketed, oversized_buckets, ["table", "bucket"], ["node"], "left"
        )
        bucketed = joined.select(
            "fingerprint", "node", F.explode(row_masks).alias("mask")
        ).select("*", bucket)
    members = F.collect_list(F.struct("fingerprint", "node")).alias("members")
    # Nearly all buckets have one member, so map-side aggregation would not reduce the shuffle.
    grouped = (
        bucketed.repartition("mask", "bucket").groupBy("mask", "bucket").agg(members)
    )
    return grouped.filter(F.size("members") > 1).select("members")


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare members pairwise at increasing offsets, in all buckets at once. Yield a spanning forest of the matches."""
    for batch in batches:
        fingerprints, nodes = (
            column.to_numpy() for column in batch["members"].flatten().flatten()
        )
        fingerprints = fingerprints.view(np.uint64)
        bucket_ids = np.r_[pc.list_parent_indices(batch["members"]).to_numpy(), -1]
        left = right = nodes[:0]
        indices, offset = np.arange(len(nodes)), 1
        while len(
            indices := indices[bucket_ids[indices] == bucket_ids[indices + offset]]
        ):
            matches = indices[
                np.bitwise_count(fingerprints[indices] ^ fingerprints[indices + offset])
                <= radius
            ]
            left = np.r_[left, nodes[matches]]
            right = np.r_[right, nodes[matches + offset]]
            if len(left) > 2 * len(nodes):
                left, right = contract_to_stars(left, right)
            offset += 1
        yield pa.record_batch(list(contract_to_stars(left, right)), ["node", "root"])
