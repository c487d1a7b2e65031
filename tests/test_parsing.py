"""Test the raw text parsers. The malformed values are synthetic."""

import random
import re
from contextlib import suppress
from datetime import datetime

import pytest
from pyspark.sql.functions import array

from fairnight.execution import create_small_dataframe
from fairnight.functions import parsing

CASES = {
    parsing.parse_number: {
        "40.7": 40.7,
        " \xa0-1e3\t": -1000.0,
        "+.5": 0.5,
        "5.": 5.0,
        "5f": None,
        "1d": None,
        "0x1p3": None,
        "nan": None,
        "Infinity": None,
        "1e999": None,
        "1,5": None,
        "１２": None,
        "1 2": None,
        "": None,
        None: None,
    },
    parsing.parse_money: {
        "$1,250.00": 1250.0,
        "-$5": -5.0,
        "€ 90": 90.0,
        "1e3": 13.0,
        "free": None,
        "1.2.3": None,
        "5-6": None,
        "-": None,
        "9" * 400: None,
        None: None,
    },
    parsing.parse_percent: {
        "95%": 0.95,
        " 50 % ": 0.5,
        "0.5": 0.005,
        "often": None,
        "": None,
        None: None,
    },
    parsing.parse_flag: {
        "t": 1.0,
        "T": 1.0,
        " TRUE ": 1.0,
        "1": 1.0,
        "f": 0.0,
        "false": 0.0,
        "0\n": 0.0,
        "yes": None,
        "1.0": None,
        "tt": None,
        None: None,
    },
    parsing.parse_key: {
        "12.00": "12",
        "\t120 ": "120",
        "12.50": "12.50",
        "1.0.0": "1.0",
        "9223372036854775809.0": "9223372036854775809",
        ".0": None,
        " ": None,
        None: None,
    },
    parsing.parse_time: {
        "2025-04-01": datetime(2025, 4, 1),
        "0987-04-01": datetime(987, 4, 1),
        " 2025-04-01T10:20:30.250\xa0": datetime(2025, 4, 1, 10, 20, 30, 250_000),
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        "2025-06-31": None,
        "2025-4-1": None,
        "2025": None,
        "04/01/2025": None,
        "2025-04-01T10:20": None,
        "2025-04-1 ": None,
        "20250-4-01": None,
        "02025-4-01": None,
        "2025-4-1 5": None,
        "-2025040-1": None,
        "2025-04-01 24:00:00": None,
        "2025-04-01T10:20:30Z": None,
        "today": None,
        None: None,
    },
    parsing.count_list_items: {
        '["Wifi", "Oven"]': 2,
        '["Pots, pans"]': 2,
        " {Soap,\"\",'', ,Piano,} ": 2,
        '["\'"]': 0,
        "['\"']": 1,
        '[" "]': 1,
        "[a],[b]": 2,
        "[ ] ]": 1,
        "{}": 0,
        "": 0,
        None: 0,
    },
}


def run_parser(spark, parser, texts):
    df = create_small_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(1)
    return dict(df.select("text", parser("text")).collect())


@pytest.fixture(params=["true", "false"])
def ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("parser", CASES, ids=lambda parser: parser.__name__)
def test_parser(spark, ansi_mode, parser):
    assert run_parser(spark, parser, CASES[parser]) == CASES[parser]


def test_fuzzed_dates_parse_only_when_valid_iso(spark):
    rng = random.Random(1)
    texts = {
        "".join(
            rng.choice("0139- T+.") if rng.random() < 0.15 else character
            for character in "2025-10-11"
        )
        for _ in range(8000)
    }

    def parse_iso_date(text):
        with suppress(ValueError):
            return (
                datetime.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )

    texts = {text for text in texts if not text.startswith("0000")}
    assert run_parser(spark, parsing.parse_time, texts) == {
        text: parse_iso_date(text) for text in texts
    }


def test_parse_number_and_strip_match_python_on_random_text(spark):
    rng = random.Random(2)
    texts = {
        "".join(rng.choices("0123.-+eEfd \xa0", k=rng.randint(0, 4)))
        for _ in range(8000)
    }

    def parse_float(text):
        with suppress(ValueError):
            return float(text)

    assert run_parser(spark, parsing.parse_number, texts) == {
        text: parse_float(text) for text in texts
    }
    assert run_parser(spark, parsing.strip, texts) == {
        text: text.strip() for text in texts
    }


def test_parse_point_returns_both_coordinates_or_neither(spark):
    expected = {
        "POINT (-73.9 40.7)": [40.7, -73.9],
        "SRID=4326;POINT( 1  2 ) POINT (3 4)": [2.0, 1.0],
        "point(1 2)": [None, None],
        "POINT (1.2.3 4)": [None, None],
        "POINT (1 2 3)": [None, None],
        None: [None, None],
    }
    assert (
        run_parser(spark, lambda text: array(*parsing.parse_point(text)), expected)
        == expected
    )


def test_weekend_nights_are_friday_and_saturday(spark):
    expected = {
        "2025-04-03": False,
        "2025-04-04": True,
        "2025-04-05 23:59:59": True,
        "2025-04-06": False,
    }
    assert (
        run_parser(
            spark,
            lambda text: parsing.is_weekend_night(parsing.parse_time(text)),
            expected,
        )
        == expected
    )
