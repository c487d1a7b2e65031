"""A batch that updates most listings produces tables that can be read without a join."""

from fairnight.execution import create_small_dataframe, union_all
from fairnight.operators import activity, cleaning
from fairnight.plans.live_model_table import merge_listing_aggregates
from fairnight.sources import schemas
from fairnight.streaming.activity import calendar_stream
from tests.support import assert_same_rows, physical_plan, raw_table, collect_tuples


def test_full_snapshot_is_read_without_join_and_replayed_batch_is_ignored(
    spark, workspace
):
    table = workspace.table("prices", key="id")

    def merge_batch(tag, *rows, **options):
        table.merge(
            create_small_dataframe(spark, rows, "id string, price int"), tag, **options
        )

    merge_batch("first", ("a", 1))
    merge_batch("second", ("b", 2))
    merge_batch("third", ("a", 3), ("b", 4), whole=True)
    merge_batch("second", ("b", 2))
    assert "Join" not in physical_plan(table.read())
    assert collect_tuples(table.read()) == [("a", 3), ("b", 4)]
    assert collect_tuples(table.read(before="third")) == [("a", 1), ("b", 2)]


def test_all_listings_are_reaggregated_only_when_batch_updates_most(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr("fairnight.streaming.activity.SCAN_KEYS", 2)
    stream, batches = calendar_stream(workspace), []
    for batch_id, (listing_count, is_full_snapshot) in enumerate(
        [(40, True), (35, True), (5, False)]
    ):
        night = {
            "date": f"2025-05-0{batch_id + 1}",
            "price": f"${batch_id + 50}",
            "available": "t",
        }
        batches.append(
            raw_table(
                spark,
                schemas.CALENDAR,
                ({"listing_id": str(n), **night} for n in range(listing_count)),
            )
        )
        stream.absorb(batches[-1], f"batch_{batch_id}")
        assert ("Join" not in physical_plan(stream.read())) == is_full_snapshot
    stream.absorb(batches[0], "batch_0")
    assert_same_rows(
        stream.read().collect(),
        activity.calendar_aggregate(union_all(batches)).collect(),
    )


def test_scrapes_are_merged_without_aggregating_their_columns(spark):
    def make_scrape(**prices):
        location = {"latitude": "40.7", "longitude": "-73.9"}
        return raw_table(
            spark,
            schemas.LISTINGS,
            ({"id": key, "price": price, **location} for key, price in prices.items()),
        )

    scrapes = [
        make_scrape(a="1", b="2", c="3").union(make_scrape(c="4")),
        make_scrape(a="1", b="5", c="3", d="6"),
        make_scrape(b="2"),
    ]
    merged = cleaning.consistent_listings(
        merge_listing_aggregates(
            union_all(map(cleaning.tally_listings, scrapes)).checkpoint()
        )
    )
    assert "Aggregate" not in physical_plan(merged)
    assert collect_tuples(merged, "id") == [("a",), ("d",)]
    assert collect_tuples(merged) == collect_tuples(
        cleaning.clean_listings(union_all(scrapes))
    )
