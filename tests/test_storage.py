"""Tests for stored tables and complaint upserts. All complaint data is synthetic."""

import json
from types import SimpleNamespace

import pytest

from fairnight.errors import InputError, MissingInputError
from fairnight.execution import (
    has_at_most_rows,
    checkpoint,
    inherit_row_bound,
    row_count,
    get_shared_dir,
    create_small_dataframe,
)
from fairnight.operators.joins import lookup_join
from fairnight.plans.maintenance import ComplaintStore, Delivery, IncidentFeatureStore
from fairnight.sources import files, schemas, stored_table
from tests.support import assert_same_rows, count_jobs, raw_table, collect_tuples


def pairs(spark, *rows):
    return create_small_dataframe(spark, rows, "key string, value int")


def stop(*_):
    raise ConnectionError("stopped")


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_known_row_counts_trigger_no_spark_jobs(spark):
    df = checkpoint(spark.range(30))
    subset_df = inherit_row_bound(df, df.filter("id < 5"))
    assert (
        count_jobs(
            spark,
            lambda: (
                row_count(df),
                has_at_most_rows(subset_df, 30),
                lookup_join(df, subset_df, ["id"]),
            ),
        )
        == 0
    )
    assert (
        row_count(df),
        has_at_most_rows(subset_df, 5),
        has_at_most_rows(subset_df, 4),
        row_count(checkpoint(subset_df.limit(0))),
    ) == (30, 1, 0, 0)


def test_uncommitted_version_is_never_read(spark, workspace, monkeypatch):
    table = workspace.table("pairs")
    with pytest.raises(MissingInputError, match="pairs"):
        table.read()
    table.replace(pairs(spark, ("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "write_text", stop)
        table.replace(pairs(spark, ("b", 2)))
    assert collect_tuples(table.read()) == [("a", 1)]
    table.replace(table.read().union(pairs(spark, ("c", 3))))
    assert collect_tuples(table.read()) == [("a", 1), ("c", 3)]


def test_merges_upsert_by_key_and_survive_compaction(
    spark, workspace, monkeypatch, as_if_huge
):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 2)
    table = workspace.table("pairs", key="key")
    table.replace(pairs(spark, *[("a", 0)] * 30, ("b", 0), ("b", 0), (None, 0)))
    for i in (1, 2, 3, 1):
        table.merge(pairs(spark, ("a", i), (None, i)), f"delivery-{i}")
    assert collect_tuples(table.read()) == [
        *((None, i) for i in range(4)),
        ("a", 3),
        ("b", 0),
        ("b", 0),
    ]
    assert collect_tuples(table.read(before="delivery-2").filter("key = 'a'")) == [
        ("a", 1)
    ]


def test_merge_rejects_path_traversal_in_tag(spark, workspace):
    with pytest.raises(ValueError, match="tag"):
        workspace.table("pairs").merge(pairs(spark), "../elsewhere")


def make_complaints_df(spark, *rows):
    defaults = {"cmplnt_fr_dt": "2025-05-01", "longitude": "-73.9"}
    records = (
        {**defaults, "cmplnt_num": complaint_number, "latitude": latitude}
        for complaint_number, latitude in rows
    )
    return raw_table(spark, schemas.INCIDENTS, records)


@pytest.fixture
def store(spark, workspace):
    store = ComplaintStore(workspace)
    store.load(
        make_complaints_df(
            spark, ("1", "40.5"), ("1", "40.5"), ("2", "40.6"), ("N/A", "40.6")
        )
    )
    return store


def test_delivery_merge_is_idempotent(spark, store):
    rows = [("1", "40.7"), ("3", None), (None, "40.7"), (None, "40.7")]
    for ordered_rows in (rows, rows[::-1]):
        delivery = Delivery(make_complaints_df(spark, *ordered_rows))
        store.merge(delivery)
        assert collect_tuples(store.with_actions(delivery), "action", "cmplnt_num") == [
            ("inserted", None),
            ("inserted", None),
            ("inserted", "3"),
            ("kept", None),
            ("kept", "2"),
            ("updated", "1"),
        ]


@pytest.fixture
def features(spark, workspace, store):
    rows = [("south", 40.5, -73.9), ("middle", 40.6, -73.9), ("north", 40.7, -73.9)]
    listings_df = create_small_dataframe(
        spark, rows, "id string, latitude double, longitude double"
    )
    features = IncidentFeatureStore(workspace, listings_df)
    features.rebuild()
    return features


def counts(features):
    return {
        row.id: (row.previous_count_1000m, row.crime_count_1000m, row.changed)
        for row in features.read().collect()
    }


def test_counts_reflect_updates_after_failure_and_retry(
    spark, store, features, monkeypatch
):
    location_update = Delivery(make_complaints_df(spark, ("1", "40.7"), ("2", "40.6")))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ComplaintStore, "merge", stop)
        features.refresh(location_update)
    features.refresh(location_update)
    features.refresh(location_update)
    assert counts(features) == {
        "south": (2, 0, True),
        "middle": (2, 2, False),
        "north": (0, 1, True),
    }
    assert store.read().count() == 3

    features.refresh(Delivery(make_complaints_df(spark, ("1", "hidden"))))
    assert counts(features) == {
        "south": (0, 0, False),
        "middle": (2, 2, False),
        "north": (1, 0, True),
    }


def test_refresh_rejects_delivery_that_bypassed_feature_store(spark, store, features):
    delivery = Delivery(make_complaints_df(spark, ("9", "40.5")), "monday")
    store.merge(delivery)
    with pytest.raises(InputError, match="monday"):
        features.refresh(delivery)


def make_feed_pages_df(spark, page_ids):
    def make_record(complaint_number, latitude):
        return {
            "cmplnt_num": complaint_number,
            "cmplnt_fr_dt": "2025-05-01",
            "latitude": latitude,
            "longitude": "-73.9",
        }

    pages = {
        1: (
            "historic",
            [
                make_record(None, "40.5"),
                make_record("", "40.5"),
                make_record("2", "40.5"),
            ],
        ),
        2: ("current", [make_record(None, "40.5"), make_record("2", "40.7")]),
        3: ("historic", [make_record("2", "40.6"), make_record("4", "40.6")]),
    }
    rows = [
        (page_id, pages[page_id][0], json.dumps(pages[page_id][1]))
        for page_id in page_ids
    ]
    return create_small_dataframe(
        spark, rows, "page_id bigint, feed string, body string"
    )


@pytest.mark.parametrize(
    "deliveries",
    [[[1, 2, 3]], [[1], [1, 2, 3]], [[2], [3, 1]]],
    ids=["once", "growing", "late"],
)
def test_pages_are_counted_once_regardless_of_batching_or_order(
    spark, workspace, store, features, deliveries
):
    for page_ids in deliveries:
        features.refresh(
            Delivery.from_pages(make_feed_pages_df(spark, page_ids), workspace)
        )
    expected = [
        *[(None, "40.5")] * 3,
        (None, "40.6"),
        ("1", "40.5"),
        ("1", "40.5"),
        ("2", "40.7"),
        ("4", "40.6"),
    ]
    assert_same_rows(collect_tuples(store.read(), "cmplnt_num", "latitude"), expected)
    assert {key: count for key, (_, count, _) in counts(features).items()} == {
        "south": 5,
        "middle": 2,
        "north": 1,
    }


@pytest.mark.parametrize("key", ["key", None])
def test_small_merges_are_compacted_without_rewriting_large_base(
    spark, workspace, monkeypatch, key
):
    monkeypatch.setattr(stored_table, "COMPACT_AFTER", 2)
    table = workspace.table("pairs", key=key)
    table.replace(
        spark.range(20_000, numPartitions=1).selectExpr(
            "md5(string(id)) AS key", "0 AS value"
        )
    )
    for i in (1, 2, 3):
        table.merge(pairs(spark, ("a", i), (None, i)), f"delivery-{i}")
    base_size, *delta_sizes = (
        files.get_file_signature(spark, commit.path).size for commit in table.commits()
    )
    assert sum(delta_sizes) < base_size / 10

    current_df = workspace.table("pairs").read()
    expected_non_null_rows = [("a", 3)] if key else [("a", 1), ("a", 2), ("a", 3)]
    assert collect_tuples(current_df.filter("value > 0")) == [
        (None, 1),
        (None, 2),
        (None, 3),
        *expected_non_null_rows,
    ]
    assert len({path.rpartition("/")[0] for path in current_df.inputFiles()}) == 2


def test_withdrawn_table_does_not_exist_until_next_write(spark, workspace):
    table = workspace.table("pairs")
    table.replace(pairs(spark, ("a", 1)))
    table.withdraw()
    assert not table.exists()
    table.merge(pairs(spark, ("b", 2)), "next")
    assert collect_tuples(table.read()) == [("b", 2)]
