"""Exact clustering of documents by the Jaccard similarity of their word shingles, using PartEnum signatures.

Documents with identical shingle sets are deduplicated first. Documents that share a signature form a bucket, and every
matching pair appears in some bucket. Only connected components are needed, so buckets are not expanded into all pairs.
Members are first compared with the bucket's centre, which connects a cluster of near duplicates in linear time. After
that, only members still in different components are compared. A small parity sketch prunes most of these candidate
pairs before any text is fetched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched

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
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tabflow.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    splitmix64,
    numbers,
    segment_ids,
    runs,
)
from tabflow.llm.components import connected_components, with_component_id
from tabflow.llm.joins import lookup_documents, bloom_prefilter
from tabflow.llm.signatures import PartEnum
from tabflow.llm.tasks import (
    Batches,
    Columns,
    map_in_arrow,
    map_texts,
    get_shuffle_partitions,
    materialize,
    text_bytes,
    text_slices,
    rebatch_by_group,
)
from tabflow.llm.texts import TextBatch

# Sketch size in 64-bit words. Each shingle flips one bit, so the Hamming distance between two sketches is a lower
# bound on the size of the sets' symmetric difference.
SKETCH_WORDS = 16

# Approximate shingles per shard. Signatures are packed into shards for the shuffle; a task sorts one shard at a time.
SHINGLES_PER_SHARD = 4_000_000

# A task deduplicates signatures across this many text slices before the shuffle, replacing the document id with the
# marker when several documents share a signature. This keeps frequent signatures from skewing their shards.
SLICES_PER_POOL = 8
MULTIPLE_DOCS_MARKER = np.iinfo(np.int64).min

# Number of bucket members that each task compares with the members outside the bucket's largest component.
MEMBERS_PER_TASK = 256


def cluster_by_jaccard(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles` and `component_id`, the smallest id in its connected component.

    Each document is represented by its distinct shingles of `words` words, with ASCII letters lowercased; a shorter
    document yields a single shingle. Two documents match if their Jaccard similarity is at least `threshold`. Shingles
    are compared by 64-bit hash. Null or empty texts have no shingles and match nothing; long texts are not truncated.

    Rows with a null id are dropped. For duplicate ids, the row with the most shingles is used and is identified by
    `text_hash`, the `xxhash64` of its text. Empty input returns no rows; other columns are ignored.
    """
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text")).filter(
        "doc_id is not null"
    )
    profiles = materialize(_build_profiles(texts, words))
    originals = profiles.filter("doc_id = original and n_shingles > 0")
    members = materialize(
        _build_candidate_buckets(
            bloom_prefilter(texts, originals, "doc_id"), originals, words, scheme
        )
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _verified(materialize(pairs), texts, originals, words, scheme.threshold)

    components = connected_components(
        verify_pairs(_pair_with_centres(members, originals, scheme.threshold))
    )
    components = connected_components(
        components.union(
            verify_pairs(
                _find_cross_component_pairs(
                    members, originals, components, scheme.threshold
                )
            )
        )
    )
    labelled = with_component_id(
        profiles.select("doc_id", "n_shingles", "text_hash", "original"),
        components,
        "original",
    )
    return labelled.select("doc_id", "n_shingles", "component_id", "text_hash")


def _build_profiles(texts: DataFrame, words: int) -> DataFrame:
    """Return each document's shingle count, sketch and `original`, the smallest id with the same shingle set."""
    schema = "n_shingles long, digest binary, sketch array<long>"
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    sketched = map_texts(
        hashed,
        partial(_compute_sketches, words=words),
        schema,
        keep=["doc_id", "text_hash"],
    )
    largest = F.max(struct("n_shingles", "text_hash", "digest", "sketch")).alias(
        "largest"
    )
    profiles = materialize(
        sketched.groupBy("doc_id").agg(largest).select("doc_id", "largest.*")
    )
    canonical_ids = (
        profiles.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"))
    )
    # Materializing the aggregate forces a new shuffle, which lets Spark split the skewed join on a hot digest.
    joined = profiles.join(materialize(canonical_ids), "digest", "left")
    return joined.withColumn("original", coalesce("original", "doc_id")).drop("digest")


def _compute_sketches(texts: TextBatch, words: int) -> Columns:
    shingles, sizes = texts.lowered().shingles(words)
    n_bits = 64 * SKETCH_WORDS
    flips = np.bincount(
        segment_ids(sizes) * n_bits + (shingles % n_bits).view(np.int64),
        minlength=len(texts) * n_bits,
    )
    sketches = to_list_array(
        np.packbits(flips % 2 == 1).view(np.int64), np.full(len(texts), SKETCH_WORDS)
    )
    return (
        sizes,
        [
            xxhash.xxh3_128_digest(hashes)
            for hashes in np.split(shingles, sizes_to_offsets(sizes)[1:-1])
        ],
        sketches,
    )


def _build_candidate_buckets(
    texts: DataFrame, originals: DataFrame, words: int, scheme: PartEnum
) -> DataFrame:
    """Return `bucket` and `doc_id` for shared signatures. Most buckets with identical members are deduplicated."""
    n_shingles = originals.agg(F.sum("n_shingles")).first()[0] or 0
    shards = get_shuffle_partitions(texts) * max(
        1, math.ceil(n_shingles / SHINGLES_PER_SHARD / get_shuffle_partitions(texts))
    )
    pack_signatures = partial(
        _pack_signatures, words=words, scheme=scheme, shards=shards
    )
    packed = map_in_arrow(
        texts,
        pack_signatures,
        "shard int, shared boolean, signatures binary, ids binary",
    )
    by_shard = packed.repartitionById(
        get_shuffle_partitions(texts), "shard"
    ).sortWithinPartitions("shard")
    members = map_in_arrow(
        by_shard, _find_shared_signatures, "bucket long, doc_id long"
    ).distinct()
    return members.join(originals, "doc_id", "left_semi")


def _pack_signatures(
    batches: Batches, words: int, scheme: PartEnum, shards: int
) -> Iterator[Columns]:
    def pack_by_shard(
        shard_ids: np.ndarray, is_shared: bool, signatures: np.ndarray, ids: np.ndarray
    ) -> Columns:
        order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
        starts, sizes = runs(shard_ids[order])
        blobs = (
            TextBatch(
                values[order].view(np.uint8), 8 * sizes_to_offsets(sizes)
            ).column()
            for values in (signatures, ids)
        )
        return shard_ids[order[starts]], np.full(len(starts), is_shared), *blobs

    for pool in batched(text_slices(batches), SLICES_PER_POOL):
        signed = [
            (scheme.sign(*texts.lowered().shingles(words)), numbers(batch["doc_id"]))
            for batch, texts in pool
        ]
        signatures = np.concatenate(
            [slice_signatures for (slice_signatures, _), _ in signed]
        )
        ids = np.concatenate([ids[doc_indices] for (_, doc_indices), ids in signed])
        distinct, inverse, counts = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        repeated = distinct[counts > 1]
        is_unique = counts[inverse] == 1
        yield pack_by_shard(
            signatures[is_unique] % shards, False, signatures[is_unique], ids[is_unique]
        )
        yield pack_by_shard(
            repeated % shards,
            False,
            repeated,
            np.full(len(repeated), MULTIPLE_DOCS_MARKER),
        )
        yield pack_by_shard(
            splitmix64(ids[~is_unique]).view(np.int64) % shards,
            True,
            signatures[~is_unique],
            ids[~is_unique],
        )


def _find_shared_signatures(batches: Batches) -> Iterator[Columns]:
    def unpack(rows: pa.RecordBatch) -> list[np.ndarray]:
        return [
            TextBatch.of(rows[name]).data.view(np.int64)
            for name in ("signatures", "ids")
        ]

    for batch in rebatch_by_group(batches, "shard"):
        yield unpack(batch.filter(batch["shared"]))
        signatures, ids = unpack(batch.filter(~numbers(batch["shared"])))
        order = np.argsort(signatures)
        _, sizes = runs(signatures[order])
        order = order[np.repeat(sizes > 1, sizes)]
        signatures, ids = signatures[order], ids[order]
        starts, sizes = runs(signatures)
        # Key a bucket by a hash of its members if they are all in this shard; otherwise keep the upstream signature.
        is_complete = np.minimum.reduceat(ids, starts) != MULTIPLE_DOCS_MARKER
        bucket_ids = np.where(
            is_complete,
            np.add.reduceat(splitmix64(~ids), starts).view(np.int64),
            signatures[starts],
        )
        is_first = np.zeros(len(bucket_ids), bool)
        is_first[np.unique(bucket_ids, return_index=True)[1]] = True
        keep_mask = np.repeat(is_first, sizes) & (ids != MULTIPLE_DOCS_MARKER)
        yield np.repeat(bucket_ids, sizes)[keep_mask], ids[keep_mask]


def _pair_with_centres(
    members: DataFrame, originals: DataFrame, threshold: Fraction
) -> DataFrame:
    """Pair each member with its bucket's centre: the member in the most buckets, and so likely the least edited."""
    bucket_counts = members.groupBy("doc_id").agg(count("*").alias("reach"))
    centre = max_by("doc_id", struct("reach", "doc_id")).alias("centre")
    centres = materialize(
        members.join(bucket_counts, "doc_id").groupBy("bucket").agg(centre)
    )
    pairs = (
        members.join(centres, "bucket")
        .filter("doc_id != centre")
        .select("doc_id", "centre")
        .distinct()
    )
    sketches = originals.select("doc_id", struct("n_shingles", "sketch"))
    sketched = pairs.join(sketches.toDF("doc_id", "one"), "doc_id").join(
        sketches.toDF("centre", "other"), "centre"
    )
    return sketched.filter(_passes_similarity_filter(threshold)).selectExpr(
        "doc_id as left", "centre as right"
    )


def _find_cross_component_pairs(
    members: DataFrame, originals: DataFrame, components: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs that share a bucket but not a component.

    Every such pair includes a `straggler`, a member outside the bucket's largest component.
    """
    labelled = with_component_id(members, components, "doc_id")
    component_sizes = labelled.groupBy("bucket", "component_id").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        max_by("component_id", struct("count", "component_id")).alias("largest"),
        ceil(F.sum("count") / MEMBERS_PER_TASK).alias("tiles"),
        count("*").alias("groups"),
    )
    enriched = labelled.join(
        materialize(bucket_stats.filter("groups > 1")), "bucket"
    ).join(originals, "doc_id")
    member = struct(
        "doc_id",
        "component_id",
        "n_shingles",
        "sketch",
        expr("component_id != largest as straggler"),
    )
    minority_members = enriched.filter("component_id != largest").select(
        "bucket",
        member.alias("one"),
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
    )
    all_members = enriched.select(
        "bucket", member.alias("other"), pmod(xxhash64("doc_id"), "tiles").alias("tile")
    )
    is_cross_component = expr(
        "one.component_id != other.component_id and (one.doc_id < other.doc_id or not other.straggler)"
    )
    pairs = minority_members.join(all_members, ["bucket", "tile"]).filter(
        is_cross_component & _passes_similarity_filter(threshold)
    )
    ordered_ids = (
        "least(one.doc_id, other.doc_id) as left",
        "greatest(one.doc_id, other.doc_id) as right",
    )
    return pairs.selectExpr(*ordered_ids).distinct()


def _passes_similarity_filter(threshold: Fraction) -> Column:
    """Return a predicate that is false only if the sizes or sketches of `one` and `other` rule out a match."""
    hamming = " + ".join(
        f"bit_count(one.sketch[{word}] ^ other.sketch[{word}])"
        for word in range(SKETCH_WORDS)
    )
    min_distance = f"greatest(abs(one.n_shingles - other.n_shingles), {hamming})"
    max_ratio = (1 - threshold) / (1 + threshold)
    return expr(
        f"{min_distance} * {max_ratio.denominator} <= (one.n_shingles + other.n_shingles) * {max_ratio.numerator}"
    )


def _verified(
    pairs: DataFrame,
    texts: DataFrame,
    originals: DataFrame,
    words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the (`left`, `right`) pairs whose exact Jaccard similarity is at least `threshold`."""
    candidate_ids = pairs.select(explode(array("left", "right")).alias("doc_id"))
    candidate_docs = materialize(
        lookup_documents(bloom_prefilter(texts, candidate_ids, "doc_id"), originals)
    )
    text_pairs = pairs.join(candidate_docs.toDF("left", "text"), "left").join(
        candidate_docs.toDF("right", "other"), "right"
    )

    def filter_by_jaccard(batches: Batches) -> Iterator[Columns]:
        for batch, left_texts in text_slices(batches):
            shingled = (
                side.lowered().shingles(words)
                for side in (left_texts, TextBatch.of(batch["other"]))
            )
            left_sets, right_sets = (
                np.split(shingles, sizes_to_offsets(sizes)[1:-1])
                for shingles, sizes in shingled
            )
            overlaps = (
                len(np.intersect1d(a, b, assume_unique=True))
                for a, b in zip(left_sets, right_sets)
            )
            is_match = [
                n >= threshold * (len(a) + len(b) - n)
                for n, a, b in zip(overlaps, left_sets, right_sets)
            ]
            yield batch.select(["left", "right"]).filter(is_match).columns

    return map_in_arrow(text_pairs, filter_by_jaccard, "left long, right long")
