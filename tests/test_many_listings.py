"""Code paths optimized for large listing counts return the same results as the default paths."""

import itertools
import math

import pytest

from fairnight.execution import checkpoint, create_small_dataframe
from fairnight.functions import parsing
from fairnight.operators.spatial.nearest import NearestFinder
from fairnight.operators.spatial.radius import RadiusCounter
from tests.support import assert_same_rows, physical_plan, collect_tuples
from tests.test_spatial import (
    RADIUS_COUNT_SPECS,
    make_edge_case_positions,
    expected_counts,
    table,
)

JOINED_CENTRES = "fairnight.operators.spatial.few_points.JOINED_CENTRES"


@pytest.mark.parametrize(("density", "joins"), [(40, 0), (3000, 2)])
def test_radius_count_avoids_joining_many_centres_to_nearby_points(
    spark, monkeypatch, density, joins
):
    monkeypatch.setattr(JOINED_CENTRES, 100)
    centres = make_edge_case_positions(1, 800)
    points = make_edge_case_positions(2, density)
    result = RadiusCounter(table(spark, points), RADIUS_COUNT_SPECS).around(
        table(spark, [*centres, (None, 1.0)]), ["id"]
    )
    assert physical_plan(result).count(
        "Join"
    ) == joins and "MapInArrow" in physical_plan(result)
    assert_same_rows(result.collect(), expected_counts(centres, points))


@pytest.mark.parametrize("size", [0, 300])
def test_distances_and_counts_match_above_and_below_join_threshold(
    spark, monkeypatch, size
):
    centres = table(spark, [*make_edge_case_positions(1, 100), (None, 1.0)])
    counter = RadiusCounter(
        table(spark, make_edge_case_positions(2, 40)[:size]), RADIUS_COUNT_SPECS
    )
    finder = NearestFinder(counter.grid)
    join_results = collect_tuples(
        finder.distances(centres, ["id"], "km")
    ), collect_tuples(counter.around(centres, ["id"]))
    monkeypatch.setattr(JOINED_CENTRES, 100)
    assert (
        collect_tuples(finder.distances(centres, ["id"], "km")),
        collect_tuples(counter.around(centres, ["id"])),
    ) == join_results


@pytest.mark.parametrize("parse", [parsing.parse_number, parsing.parse_money])
def test_numeric_parsers_evaluate_regex_once(spark, parse):
    raw_df = checkpoint(
        create_small_dataframe(
            spark, zip(["12.5", "", "9" * 400, "-" + "9" * 400, None]), "text string"
        )
    )
    parsed_df = raw_df.select(parse("text").alias("number"))
    assert physical_plan(parsed_df).count("regexp_") == 1
    assert [number for number, in parsed_df.collect()] == [12.5, None, None, None, None]
