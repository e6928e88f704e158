"""Jaccard similarity self-join: MinHash LSH generates candidate pairs, which are then verified exactly.

See Broder, "On the resemblance and containment of documents" (1997). Two sets with similarity `s` collide
on a band of three MinHashes with probability `s ** 3`, so sets with only incidental overlap are rarely
compared. The number of bands gives a false negative rate of 0.1% for a pair exactly at the threshold,
and a much lower rate for more similar pairs.

Each set also has a b-bit signature made of three bits per MinHash (Li and König, "b-bit minwise hashing",
2010). A candidate pair is verified only if its signatures are close enough, using a cutoff that 99.9% of
pairs at the threshold pass.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.lists import array_sum
from matchflow.operators.lookup import lookup
from matchflow.operators.pairs import tiled_join
from matchflow.scratch import materialize

HASHES_PER_BAND = 3
FALSE_NEGATIVE_RATE = 0.001
SLICE_MEMBERS = 5_000

_BANDS_PER_ROW = 7
_SIGNATURE_BITS = 3


def similar_sets(
    df: DataFrame,
    owner_col: str,
    member_col: str,
    min_similarity: float,
    min_shared: int,
) -> DataFrame:
    """Return owner pairs `a < b` that meet the `shared` and `similarity` thresholds. Input rows must be distinct."""
    df = materialize(
        df.select(F.col(owner_col).alias("owner"), F.col(member_col).alias("member"))
    )
    return (
        _with_intersection_size(
            materialize(find_candidate_pairs(df, min_similarity, min_shared)), df
        )
        .selectExpr(
            "a", "b", "shared", "shared / (size_a + size_b - shared) AS similarity"
        )
        .filter(
            (F.col("shared") >= min_shared) & (F.col("similarity") >= min_similarity)
        )
    )


def find_candidate_pairs(
    df: DataFrame, min_similarity: float, min_shared: int
) -> DataFrame:
    """Return `owner` pairs `a < b` that collide on a band and pass the signature and `size_a`/`size_b` filters."""
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    n_rows = math.ceil(
        -math.log(FALSE_NEGATIVE_RATE)
        / min_similarity**HASHES_PER_BAND
        / _BANDS_PER_ROW
    )
    minhashes = [
        f"min(xxhash64(seed, {i}))" for i in range(_BANDS_PER_ROW * HASHES_PER_BAND)
    ]
    bands = [
        f"xxhash64({', '.join(minhashes[band::_BANDS_PER_ROW])})"
        for band in range(_BANDS_PER_ROW)
    ]
    bit_fields = [
        f"shiftleft({minhash} & {2**_SIGNATURE_BITS - 1}, {_SIGNATURE_BITS * i})"
        for i, minhash in enumerate(minhashes)
    ]
    # Each task holding part of a set shuffles a full signature for it. Range partitioning splits only very large sets.
    partitioned = df.repartitionByRange("owner", "member")
    signatures = materialize(
        partitioned.select(
            "owner",
            F.explode(F.sequence(F.lit(0), F.lit(n_rows - 1))).alias("row"),
            "member",
        )
        .withColumn("seed", F.xxhash64("row", "member"))
        .groupBy("owner", "row")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS size",
                    f"array({', '.join(bands)}) AS bands",
                    f"{' | '.join(bit_fields)} AS part",
                ],
            )
        )
        .filter(F.col("size") >= min_shared)
    )
    banded = signatures.select(F.explode("bands"), "owner", "size")
    pairs = (
        tiled_join(
            *[banded.toDF("band", side, f"size_{side}") for side in "ab"],
            ["band"],
            ["a"],
            ["b"],
        )
        .filter("a < b")
        .filter(
            F.least("size_a", "size_b") / F.greatest("size_a", "size_b")
            >= min_similarity
        )
        .drop("band")
        .distinct()
    )
    bbit_signatures = signatures.groupBy("owner").agg(
        F.sort_array(F.collect_list(F.struct("row", "part")))["part"]
    )
    joined = pairs.join(bbit_signatures.toDF("a", "stamp_a"), "a").join(
        bbit_signatures.toDF("b", "stamp_b"), "b"
    )
    return joined.filter(
        _signatures_agree(n_rows * len(minhashes), min_similarity)
    ).select(*pairs.columns)


def _signatures_agree(n_hashes: int, min_similarity: float) -> Column:
    any_bit_differs = " | ".join(
        f"shiftright(one ^ other, {bit})" for bit in range(_SIGNATURE_BITS)
    )
    low_bit_mask = sum(1 << offset for offset in range(0, 63, _SIGNATURE_BITS))
    n_mismatches = array_sum(
        F.expr(
            f"zip_with(stamp_a, stamp_b, (one, other) -> bit_count(({any_bit_differs}) & {low_bit_mask}))"
        )
    )
    p_mismatch = (1 - min_similarity) * (1 - 0.5**_SIGNATURE_BITS)
    stddev = math.sqrt(n_hashes * p_mismatch * (1 - p_mismatch))
    return (
        n_mismatches
        <= n_hashes * p_mismatch - NormalDist().inv_cdf(FALSE_NEGATIVE_RATE) * stddev
    )


def _with_intersection_size(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add `shared`, the intersection size. Large sets are hash-partitioned and intersected one slice at a time."""
    n_slices = F.pow(
        F.lit(2), F.ceil(F.log2(F.ceil(F.greatest("size_a", "size_b") / SLICE_MEMBERS)))
    ).cast("long")
    sliced = pairs.withColumn("slices", n_slices)
    slice_counts = sliced.select(
        F.explode(F.array("a", "b")).alias("owner"), "slices"
    ).distinct()
    member_arrays = materialize(
        lookup(
            memberships,
            slice_counts.groupBy("owner").agg(F.collect_list("slices").alias("slices")),
            ["owner"],
        )
        .withColumn("slices", F.explode("slices"))
        .groupBy(
            "owner",
            "slices",
            F.pmod(F.xxhash64("member"), F.col("slices")).alias("slice"),
        )
        .agg(F.collect_list("member").alias("members"))
    )
    pair_slices = sliced.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    for side in "ab":
        # Force a sort-merge join: the on-disk size of the arrays greatly understates their size in memory.
        members = member_arrays.toDF(side, "slices", "slice", f"members_{side}").hint(
            "merge"
        )
        pair_slices = pair_slices.join(members, [side, "slices", "slice"])
    intersection_size = F.sum(F.size(F.array_intersect("members_a", "members_b")))
    return pair_slices.groupBy(*pairs.columns).agg(intersection_size.alias("shared"))
