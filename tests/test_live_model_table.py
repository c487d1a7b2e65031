"""The incrementally updated model table matches a full rebuild."""

import pytest

from fairnight.errors import InputError
from fairnight.plans import live_model_table
from fairnight.plans.live_model_table import IncrementalModelTable, diff_model_tables
from fairnight.queries import features_sql, ingestion_sql
from fairnight.queries.sql import statement
from fairnight.sources.inputs import Inputs
from fairnight.sources.workspace import MODEL_TABLE
from tests.support import assert_matches_sql, collect_tuples


def test_incremental_batches_match_full_rebuild_after_failure_and_replay(
    spark, small_folder, workspace, monkeypatch
):
    inputs = Inputs(spark, small_folder)
    incremental_table = IncrementalModelTable(workspace)
    stored_table = workspace.table(MODEL_TABLE)

    def select_hash_bucket(bucket):
        names = ("listings", "listing_calendar", "listing_reviews", "incident_pages")
        return {
            name: inputs[name].filter(f"pmod(xxhash64(*), 2) = {bucket}")
            for name in names
        }

    def simulate_failure(*_):
        raise ConnectionError("stopped")

    initial_df = incremental_table.apply(
        Inputs(
            spark,
            **select_hash_bucket(0),
            stations=inputs["stations"],
            incidents=inputs["incidents"],
        ),
        "first",
    )
    second_batch = Inputs(
        spark, **select_hash_bucket(1) | {"incident_pages": inputs["incident_pages"]}
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(live_model_table, "assemble", simulate_failure)
        incremental_table.apply(second_batch, "second")
    assert len(stored_table.commits()) == 1
    with pytest.raises(InputError, match="second"):
        incremental_table.apply(Inputs(spark), "third")
    for _ in range(2):
        final_df = IncrementalModelTable(workspace).apply(second_batch, "second")
    assert len(stored_table.commits()) == 2

    complaints_sql = f"FROM ({ingestion_sql.UPSERTED_COMPLAINTS})"
    assert_matches_sql(
        final_df,
        statement(
            "FROM model", model=features_sql.MODEL_TABLE, complaints=complaints_sql
        ),
        small_folder,
    )
    old_ids, new_ids = (
        {key for key, in collect_tuples(df, "id")} for df in (initial_df, final_df)
    )
    changes = {
        "added": new_ids - old_ids,
        "removed": old_ids - new_ids,
        "kept": old_ids & new_ids,
    }
    assert collect_tuples(
        diff_model_tables(initial_df, final_df), "id", "change"
    ) == sorted((k, c) for c, ids in changes.items() for k in ids)
