"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, VLDB 2006).

Two similar sets differ in at most k elements, where k is determined by the size band of the larger set. For each band,
the domain is partitioned into more than k / 2 groups, so in some group the sets differ in at most one element. Each
group is split into three parts, and every pair of parts yields a signature: the hash of the set's elements in those
parts. The pair that excludes the differing part gives both sets the same signature.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, desc, row_number, shiftright

from cohortlake.llm.batches import (
    hash_to_bucket,
    mix64,
    lengths_to_offsets,
    positions_in_runs,
)
from cohortlake.llm.shared_keys import Postings
from cohortlake.llm.shingles import Sets

NUM_PARTS = 3
# Percentage of extra groups beyond what the guarantee requires. The slack lets each set prune its most frequent signatures.
SPARE_GROUPS = 20
MAX_SET_SIZE = 2**31


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets with a Jaccard similarity of at least ``percent`` percent."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be from 1 to 100 percent")

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """The inclusive upper bound of each size band. A set's larger matches fall in the same band or the next."""
        upper_bounds = [1]
        while upper_bounds[-1] < MAX_SET_SIZE:
            upper_bounds.append((upper_bounds[-1] + 1) * 100 // min(self.percent, 80))
        return np.array(upper_bounds)

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def signatures(self, sets: Sets) -> Postings:
        """Generate each set's signatures for its own size band and, if it could contain a match, for the next band.

        A signature's ``tag`` is its group index. A set's ``note`` is twice its slack, plus 1 for the next band.
        """
        own_band = np.searchsorted(self._band_tops, sets.sizes)
        max_match_size = sets.sizes * 100 // self.percent
        bands = np.column_stack([own_band, own_band + 1])
        upper_bounds = self._band_tops[bands]
        num_groups = -(
            -(self._differences(upper_bounds, upper_bounds) + 1)
            * (100 + SPARE_GROUPS)
            // 200
        )
        num_groups[max_match_size <= upper_bounds[:, 0], 1] = 0
        slack = (
            2 * num_groups
            - self._differences(
                sets.sizes[:, None], np.minimum(upper_bounds, max_match_size[:, None])
            )
            - 1
        )

        group_counts = num_groups.ravel()
        part_offsets = NUM_PARTS * lengths_to_offsets(group_counts)[:-1].reshape(-1, 2)
        part_hashes = np.zeros((group_counts.sum(), NUM_PARTS), np.int64)
        for start, width in zip(part_offsets.T, NUM_PARTS * num_groups.T):
            sizes = sets.sizes * (width > 0)
            elements = sets.elements[np.repeat(width > 0, sets.sizes)]
            np.add.at(
                part_hashes.ravel(),
                np.repeat(start, sizes)
                + hash_to_bucket(elements, np.repeat(width, sizes)),
                elements,
            )

        group_ids = positions_in_runs(group_counts)
        group_hashes = sum(part_hashes.T) + mix64(
            np.repeat(bands.ravel() << 32, group_counts) + group_ids
        )
        keys = mix64(
            (group_hashes[:, None] - part_hashes + np.arange(NUM_PARTS)).ravel()
        )
        notes = (2 * slack + [0, 1]).ravel()
        return Postings(
            np.repeat(sets.ids, 2),
            notes,
            NUM_PARTS * group_counts,
            keys,
            np.repeat(group_ids, NUM_PARTS),
        )


def select_rarest_signatures(shared_signatures: DataFrame) -> DataFrame:
    """Prune the shared signatures to (``holder``, ``key``) rows on which similar sets are still guaranteed to collide.

    Changing one or two signatures of a group takes one differing element, and changing all three takes two. Each set
    drops signatures, most frequent first, as long as changing all the rest takes more differences than a match can have.
    Two similar sets therefore both keep the rarest signature they share. This prunes boilerplate and empty parts.
    """
    by_frequency_desc = Window.partitionBy("holder", "note").orderBy(
        desc("frequency"), desc("key")
    )
    rank_in_group = row_number().over(
        by_frequency_desc.partitionBy("holder", "note", "tag")
    )
    slack_used = count_if("weakens").over(
        by_frequency_desc.rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = (
        shared_signatures.repartition("holder")
        .withColumn("weakens", rank_in_group != 2)
        .withColumn("given_up", slack_used)
    )
    return (
        ranked.filter(col("given_up") > shiftright("note", 1))
        .select("holder", "key")
        .distinct()
    )
