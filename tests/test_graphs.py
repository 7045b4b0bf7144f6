import random
from collections import defaultdict
from datetime import timedelta

import pytest

from cohortlake.operators.components import connected_components
from cohortlake.plans.care.exposure import bed_exposure_reach
from cohortlake.plans.care.pathways import patient_journeys
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    parse_ts,
    create_df,
    plan_metric,
    get_sql_path,
    collect_tuples,
    write_warehouse,
)


def hour(offset: float):
    return parse_ts("2024-01-01") + timedelta(hours=offset)


def beds(*movements: tuple) -> list[dict]:
    return [
        {
            "episode_ref": episode,
            "place_ref": bed,
            "start_date": hour(start),
            "end_date": hour(end),
        }
        for episode, bed, start, end in movements
    ]


def make_carrier_records(onsets: dict[int, float]) -> list[dict]:
    return [
        {
            "source": "antibiograms",
            "sensitivity": "R",
            "episode_ref": episode,
            "extrac_date": hour(onset),
        }
        for episode, onset in onsets.items()
    ]


@pytest.mark.parametrize("links_per_task", [0, 50, 1_000])
def test_connected_components_of_long_chain_star_and_cycle(spark, links_per_task):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1_000, node) for node in range(1_001, 1_100)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-2, -1)]
    edges_df = create_df(
        spark, "a bigint, b bigint", [*chain, *star, *cycle, (5_000, 5_000), (None, 7)]
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_tuples(
        connected_components(edges_df, "a", "b", links_per_task)
    ):
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [-3, -2, -1],
        list(range(301)),
        list(range(1_000, 1_100)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_journeys_link_episodes_by_transfer_not_overlap_alone(spark, tmp_path):
    periods = {9: (0, 10), 3: (16, 100), 5: (94, None), 4: (40, 50), 6: (106.001, 200)}
    episodes = [
        {"episode_ref": episode, "patient_ref": 1, "episode_type_ref": "HOSP"}
        | {"start_date": hour(start), "end_date": end and hour(end)}
        for episode, (start, end) in periods.items()
    ]
    result_df = patient_journeys(spark, write_warehouse(tmp_path, episodes=episodes))
    linked_rows = [(episode, 1, 3, 3, hour(0), None) for episode in (9, 3, 5)]
    assert_rows_equal(
        result_df,
        [
            *linked_rows,
            (4, 1, 4, 1, hour(40), hour(50)),
            (6, 1, 6, 1, hour(106.001), hour(200)),
        ],
    )


def test_exposure_propagates_only_forward_in_time(spark, tmp_path):
    movements = beds(
        (1, 10, 0, 5),
        (2, 10, 6, 9),
        (1, 11, 5, 20),
        (3, 11, 44, 100),
        (3, 12, 0, 43),
        (4, 12, 43, 50),
    )
    warehouse = write_warehouse(
        tmp_path,
        movements=movements + beds((5, 11, 44.01, 45)),
        microbiology=make_carrier_records({1: 20}),
    )
    assert_rows_equal(bed_exposure_reach(spark, warehouse), [(1, 0, 1), (3, 1, 1)])


def test_longer_but_earlier_exposure_path_can_reach_more_episodes(spark, tmp_path):
    early_movements = beds(
        (1, 10, 0, 10), (2, 10, 11, 50), (3, 10, 51, 90), (4, 10, 91, 99)
    )
    late_movements = beds((7, 20, 0, 500), (3, 20, 501, 600))
    warehouse = write_warehouse(
        tmp_path,
        movements=early_movements + late_movements,
        microbiology=make_carrier_records({1: 0, 7: 0}),
    )
    assert_rows_equal(
        bed_exposure_reach(spark, warehouse),
        [(1, 0, 1), (7, 0, 7), (2, 1, 1), (3, 1, 7), (4, 3, 1)],
    )


def test_exposure_on_dense_graph_matches_reference_sql(spark, tmp_path):
    rng = random.Random(3)
    start_hours = [6 * rng.randrange(60) for _ in range(400)]
    movements = beds(
        *(
            (rng.randrange(200), rng.randrange(25), t, t + 6 * rng.randint(1, 8))
            for t in start_hours
        )
    )
    warehouse = write_warehouse(
        tmp_path,
        movements=movements,
        microbiology=make_carrier_records({n: 6 * n for n in range(12)}),
    )
    result_df = bed_exposure_reach(spark, warehouse)
    assert max(collect_tuples(result_df, "hops")) > (3,)
    assert_matches_sql(
        result_df, warehouse, get_sql_path(bed_exposure_reach).read_text()
    )


def test_exposure_does_not_broadcast_all_movements_or_reached_episodes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cohortlake.operators.rows.BROADCAST_KEYS", 100)
    movements = beds(
        *(
            (1_000 * hop + bed, bed, 50 * hop, 50 * hop + 49)
            for bed in range(500)
            for hop in range(3)
        )
    )
    warehouse = write_warehouse(
        tmp_path,
        movements=movements,
        microbiology=make_carrier_records(dict.fromkeys(range(500), 0)),
    )
    with plan_metric("BroadcastExchange", "numOutputRows") as broadcast_row_counts:
        result_df = bed_exposure_reach(spark, warehouse)
    assert max(broadcast_row_counts, default=0) <= 100
    assert_rows_equal(
        result_df,
        [(1_000 * hop + bed, hop, bed) for bed in range(500) for hop in range(3)],
    )
