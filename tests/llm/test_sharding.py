import random
import zlib
from collections import Counter, defaultdict

import pytest

from cohortlake.llm.sharding import (
    assign_shards,
    document_shards,
    compute_balanced_capacity,
    plan_shards,
)
from tests.llm.support import read_sample_column, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    create_df,
    get_sample_warehouse_path,
    collect_tuples,
)

COLUMNS = "id long, bytes long, family string"


def best_fit_decreasing(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            index for index, load in enumerate(loads) if load + size <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return loads


def compute_planned_loads(sizes, capacity=None, shards=None):
    histogram = list(Counter(sizes).items())
    loads = Counter()
    for size, first, last, shard in plan_shards(
        histogram, capacity or compute_balanced_capacity(histogram, shards), shards
    ):
        loads[shard] += size * (last - first + 1)
    return list(loads.values())


def validate_shard_loads(rows):
    """Return each shard's load from (size, group, shard, slot) rows, asserting contiguous slots and one shard per group."""
    slots, loads = defaultdict(list), Counter()
    for size, _, shard, slot in rows:
        slots[shard].append(slot)
        loads[shard] += size or 0
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert len({row[1:3] for row in rows}) == len({row[1] for row in rows})
    return [load for _, load in sorted(loads.items())]


@pytest.mark.parametrize("seed", range(20))
def test_histogram_plan_matches_best_fit_decreasing(seed):
    sizes = random.Random(seed).choices(range(1, 10 * seed + 5), k=300)
    assert compute_planned_loads(sizes, 150) == best_fit_decreasing(sizes, 150)


def test_loads_are_balanced_for_fixed_shard_count():
    assert sorted(compute_planned_loads([10] * 25, shards=24)) == [10] * 23 + [20]
    assert compute_planned_loads([5_000] + [1] * 300, shards=4) == [
        5_000,
        100,
        100,
        100,
    ]
    assert compute_planned_loads([7, 3], shards=24) == [7, 3]


def test_distributed_assignment_matches_sequential_best_fit_decreasing(spark):
    rng = random.Random(1)
    rows = [
        (row_id, rng.randint(1, 60), f"g{rng.randrange(400)}" if row_id % 3 else "hot")
        for row_id in range(900)
    ]
    group_sizes = Counter()
    for _, size, group in rows:
        group_sizes[group] += size
    sharded_df = assign_shards(
        create_df(spark, COLUMNS, rows).repartition(5),
        "bytes",
        "family",
        "id",
        capacity=400,
    )
    assert validate_shard_loads(
        collect_tuples(sharded_df.drop("id"))
    ) == best_fit_decreasing(group_sizes.values(), 400)


def test_sample_documents_are_balanced_across_shards(spark):
    sharded_table = document_shards(
        spark, get_sample_warehouse_path("sf0.01")
    ).toArrow()
    texts = zip(
        *(
            read_sample_column("documents", name, "sf0.01")
            for name in ("doc_id", "text")
        )
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert_rows_equal(sharded_table.select(["doc_id", "size", "text_crc32"]), expected)
    loads = validate_shard_loads(
        collect_tuples(sharded_table, "size", "text_crc32", "shard", "slot")
    )
    assert len(loads) == 24 and max(loads) < 1.01 * min(loads)


def test_edge_case_rows(spark):
    rows = [(1, 5, None), (1, 5, None), (None, None, "a"), (2, 2**40, "b")]
    df = with_conflicting_columns(create_df(spark, COLUMNS, rows))
    sharded_df = assign_shards(df, "bytes", "family", "id", shards=3)
    assert sorted(sharded_df.columns) == sorted(df.columns)
    assert validate_shard_loads(
        collect_tuples(sharded_df, "bytes", "family", "shard", "slot")
    ) == [2**40, 10, 0]
    assert assign_shards(df.limit(0), "bytes", "family", "id", shards=3).count() == 0
    with pytest.raises(ValueError, match="either"):
        assign_shards(df, "bytes", "family", "id")
