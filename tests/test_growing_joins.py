"""Tests that tables that grow with the input are never broadcast, regardless of their file size."""

import pytest

from tallyworks.operators import cleaning_runs, proximity
from tallyworks.sources.stored_table import StoredTable
from tallyworks.sources.tables import load
from tests.support import final_plan, write_tables


@pytest.fixture(scope="module")
def floor(spark, tmp_path_factory):
    readings = [
        {"device_id": 1, "seq": seq, "x": 100.0 * seq, "y": 0.0, "cleaning": seq > 0}
        for seq in range(3)
    ]
    targets = [(10, 1, "dock", 0, 0), (11, 1, "dust", 103, 4), (12, 1, "dust", 150, 0)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("floor"),
        robot_positions=readings,
        floor_targets=targets,
    )
    return load(spark, data_dir, "robot_positions"), load(
        spark, data_dir, "floor_targets"
    )


def collect_without_broadcast(df):
    assert "BroadcastExchange" not in final_plan(df)
    return sorted(df.collect())


def test_annotate_readings_avoids_broadcast_join(floor, monkeypatch):
    monkeypatch.setattr(cleaning_runs, "materialize", lambda df: df)
    annotated_df = cleaning_runs._annotate_readings(*floor).select(
        "seq", "near_dock", "dust"
    )
    assert collect_without_broadcast(annotated_df) == [
        (0, True, 0),
        (1, None, 1),
        (2, None, 0),
    ]


@pytest.mark.parametrize("is_crowded", [False, True])
def test_find_collected_locations_avoids_broadcast_join(floor, is_crowded):
    readings_df, targets_df = floor
    dust_map = proximity.build_dust_map(targets_df)._replace(is_crowded=is_crowded)
    assert collect_without_broadcast(
        proximity.find_collected_locations(readings_df, dust_map)
    ) == [(1, 103, 4, 1, 1)]


def test_find_first_hits_avoids_broadcast_join(floor):
    assert collect_without_broadcast(proximity.find_first_hits(*floor)) == [
        (11, 1, 1, 1)
    ]


def test_find_dust_hits_avoids_broadcast_join(floor):
    assert collect_without_broadcast(proximity.find_dust_hits(*floor)) == [
        (1, 1, 11, 5.0)
    ]


def test_stored_table_lookup_and_merge_avoid_broadcast_join(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(
        spark, str(tmp_path / "spots"), "spot int, first_seq int", ["spot"]
    )
    table.put(0, spark.createDataFrame([(1, 5), (2, 5), (3, 5)], table.schema))
    incoming_df = spark.createDataFrame([(1, 4), (2, 6), (4, 7)], table.schema)
    assert collect_without_broadcast(
        table.rows(matching=incoming_df.select("spot"))
    ) == [(1, 5), (2, 5)]

    upserts = []
    monkeypatch.setattr(
        StoredTable,
        "put",
        lambda _table, _load_no, df: upserts.extend(collect_without_broadcast(df)),
    )
    table.merge(1, incoming_df, "first_seq", lowest_wins=True)
    assert upserts == [(1, 4), (4, 7)]
