"""Near-duplicate texts by b-bit MinHash.

Each text is a set of word shingles. Its sketch holds, for every one of
``MINIMA`` hash orders, the lowest bits of the set's minimum, packed into a few
longs. Texts whose full minima agree on a whole band are candidates; the share
of equal low bits, corrected for chance, estimates their similarity, and
candidates that could reach the threshold are confirmed on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideline.llm.components import components
from strideline.llm.storage import saved
from strideline.llm.words import mix, shingle_sets, utf8

MINIMA = 256
BAND = 8
BITS = 2
# Buckets up to this size are compared pair by pair; larger ones first by their smallest member.
SMALL_BUCKET = 64

_SKETCH = "doc_id long, n_shingles long, digest binary, bands array<long>, bits array<long>"


def _minima(hashes: np.ndarray, factors: np.ndarray) -> np.ndarray:
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    parts = [(factors[:, None] * short[None, i : i + 4096]).min(axis=1) for i in range(0, len(short), 4096)]
    return np.minimum.reduce(parts)


def _sketches(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        weights = mix(np.arange(1, BAND + 1, dtype=np.uint64)) | np.uint64(1)
        salt = mix(np.arange(1, MINIMA // BAND + 1, dtype=np.uint64))
        for batch in batches:
            counts, digests, bands, bits = [], [], [], []
            for hashes in shingle_sets(*utf8(batch.column("text")), size):
                counts.append(len(hashes))
                digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
                if not len(hashes):
                    bands.append(None)
                    bits.append(None)
                    continue
                low = _minima(hashes, factors)
                wide = low.astype(np.uint64).reshape(-1, BAND)
                bands.append(mix((wide * weights).sum(axis=1, dtype=np.uint64) + salt).view(np.int64))
                # The factors are odd, so bits are taken from a mixed minimum.
                low = mix(low.astype(np.uint64))
                planes = [np.packbits((low >> np.uint64(k)) & np.uint64(1) == 1) for k in range(BITS)]
                bits.append(np.concatenate(planes).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(bits, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "bands", "bits"],
            )

    return sketch


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.view(np.int64) for x in shingle_sets(*utf8(batch.column("text")), size)]
            # In slices, as a batch of sets can be larger than its texts.
            for i in range(0, len(found), 256):
                part = pa.array(found[i : i + 256], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, 256), part], ["id", "hashes"])

    return sets


def similarity(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two packed sketches, corrected for equal bits by chance."""
    longs = MINIMA // 64
    differ = sum(
        F.bit_count(
            _any_bit([F.col(a)[k * longs + i].bitwiseXOR(F.col(b)[k * longs + i]) for k in range(BITS)])
        )
        for i in range(longs)
    )
    chance = 2.0**-BITS
    return ((MINIMA - differ) / F.lit(float(MINIMA)) - chance) / (1 - chance)


def _any_bit(planes: list[Column]) -> Column:
    found = planes[0]
    for plane in planes[1:]:
        found = found.bitwiseOR(plane)
    return found


def _lowest_estimate(threshold: float) -> float:
    """What a pair at the threshold falls below in fewer than 1 of 4,000 cases."""
    chance = 2.0**-BITS
    equal = chance + (1 - chance) * threshold
    return threshold - 3.5 * sqrt(equal * (1 - equal) / MINIMA) / (1 - chance)


def _alike(threshold_percent: int) -> Column:
    """Whether sizes and sketches of a pair (a, b) leave room for the threshold."""
    sizes = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * threshold_percent
    return sizes & (similarity("a_bits", "b_bits") >= _lowest_estimate(threshold_percent / 100))


def _side(members: DataFrame, side: str, *more: str) -> DataFrame:
    return members.select(
        "bucket",
        F.col("id").alias(side),
        F.col("size").alias(f"{side}_size"),
        F.col("bits").alias(f"{side}_bits"),
        *(F.col(c).alias(f"{side}_{c}") for c in more),
    )


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, threshold_percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    pairs = saved(pairs.select("a", "b").distinct())
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    sets = saved(texts.mapInArrow(_sets(size), "id long, hashes array<long>"))
    both = pairs.join(sets.toDF("b", "b_set"), "b").join(sets.toDF("a", "a_set"), "a")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return saved(
        both.select("a", "b", common.alias("common"), (F.size("a_set") + F.size("b_set")).alias("total"))
        .where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * threshold_percent)
        .select("a", "b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold_percent: int = 85) -> DataFrame:
    """Group texts that are linked by near-duplicate pairs.

    Two texts are linked if ``100 * intersection >= threshold_percent * union`` for
    their sets of ``shingle_words``-word shingles. Returns one row per row of ``docs``
    (``doc_id`` long, ``text`` string; other columns are ignored) with doc_id,
    n_shingles (size of the set), component_id (the smallest doc_id reachable over
    links) and kept (whether that is its own).

    A NULL text or one without words has an empty set and no links. Texts with
    equal sets are one node from the start, so copies are never paired. Rows that
    share a doc_id count as one document with several texts, and rows with a NULL
    doc_id are compared only by equal sets.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = saved(docs.mapInArrow(_sketches(shingle_words), _SKETCH))
    filled = sketches.where("n_shingles > 0")
    first = filled.groupBy("digest").agg(F.min("doc_id").alias("id"))
    nodes = saved(
        filled.join(first, "digest")
        .where("doc_id = id")
        .select("id", F.col("n_shingles").alias("size"), "bands", "bits")
        .dropDuplicates(["id", "size"])
    )

    members = nodes.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
    members = saved(members.join(shared, "bucket"))
    members = members.join(nodes.select("id", "size", "bits"), "id")
    small = members.where(F.col("n") <= SMALL_BUCKET)
    large = members.where(F.col("n") > SMALL_BUCKET)
    alike = _alike(threshold_percent)
    pairs = _side(small, "a").join(_side(small, "b"), "bucket").where((F.col("a") < F.col("b")) & alike)
    to_first = _side(large.where("id = first"), "a").join(_side(large, "b"), "bucket")
    to_first = to_first.where((F.col("a") < F.col("b")) & alike)
    links = _confirmed(pairs.select("a", "b").union(to_first.select("a", "b")), docs, shingle_words, threshold_percent)
    groups = saved(components(links))

    # A large bucket whose members are all in one group by now is done. In the
    # others, members outside the first one's group meet those of other groups.
    large = large.join(nodes.select("id", "bands"), "id").join(groups, "id", "left")
    large = large.withColumn("component", F.coalesce("component", "id"))
    main = large.where("id = first").select("bucket", F.col("component").alias("main"))
    large = saved(large.join(main, "bucket"))
    stray = _side(large.where("component <> main"), "a", "component", "bands")
    other = _side(large.where("id <> first"), "b", "component", "bands", "main")
    same_band = F.array_position(F.zip_with("a_bands", "b_bands", lambda x, y: x == y), True)
    rest = stray.join(other, "bucket").where(
        (F.col("a_component") != F.col("b_component"))
        & ((F.col("b_component") == F.col("b_main")) | (F.col("a") < F.col("b")))
        & alike
        & (F.element_at("a_bands", same_band.cast("int")) == F.col("bucket"))  # in the first bucket they share
    )
    more = _confirmed(rest, docs, shingle_words, threshold_percent)
    groups = components(links.union(more))

    by_set = first.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(by_set, "digest", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
