"""Tests for column expressions on individual values. The malformed inputs are synthetic."""

import sys

import pytest
from pyspark.sql import functions as F

from touchline.functions import football, text

CASES = {
    text.trimmed: {"\t\xa0 a\xa0b \n": "a\xa0b", " ": "", "\x1fa": "\x1fa", None: None},
    text.to_integer: {
        "02": 2,
        "+8": 8,
        f"{text.WHITE_SPACE}1{text.WHITE_SPACE}": 1,
        "-2147483648": -(2**31),
        "0" * 30 + "7": 7,
        **dict.fromkeys(["2147483648", "2.0", "", "-", "1 1", None]),
        **dict.fromkeys(["\x1f1", "\N{MINUS SIGN}1", "٣"]),
    },
    text.to_decimal: {
        "1.37": 1.37,
        ".5": 0.5,
        "-5.": -5.0,
        **dict.fromkeys(
            ["1,5", ".", "1e3", "NaN", "Infinity", "1d", "0x1", "1.2.3", ""]
        ),
    },
    text.comma_decimal: {
        "26,4": 26.4,
        "26.4": 26.4,
        "26": 26.0,
        "-": None,
        "1.234,5": None,
    },
    text.percent: {
        "55%": 55.0,
        " 55%%\n": 55.0,
        "55": 55.0,
        **dict.fromkeys(["nan", "55 %", "%55", "78,5%", None]),
    },
    text.ordinal: {"4.": 4, "4": 4, "4..": None, "=4.": None},
    text.money_millions: {
        "1,25 mld €": 1250.0,
        "38,50\xa0mln\xa0€": 38.5,
        "€38,50mln": 38.5,
        **dict.fromkeys(["900 tys. €", "-", "", "5 MLN €"], 0.0),
        **dict.fromkeys(["1.234,5 mln €", "? mln €", "1 mld mln", None]),
    },
    football.next_season: {
        "2024/25": "2025/26",
        "2098/99": "2099/00",
        "2024/99": "2025/26",
        **dict.fromkeys(["2024", "24/25", "2024/25\n", "2024-25"]),
    },
    football.match_id_in_link: {
        "https://example.com/m/AbC123/#/x": "AbC123",
        "/match/AbC123/#/x/": "#",
        "//": "",
        "a/b": None,
    },
    football.match_id_in_stats_url: {
        "https://scores.example/match/AbC/#/stats/0": "AbC",
        "https://scores.example/match//#/stats/0": "",
        "https://scores.example/match/#/stats/0": None,
        "https://scoresXexample/match/AbC/#/stats/0": None,
    },
    football.finish_class: {1: 0, 5: 0, 6: 1, 17: 1, 18: 2, None: None},
    football.rank_rating: {1: 2000, 20: 1525, 100: -475},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    input_df = spark.createDataFrame([(value,) for value in CASES[function]], ["value"])
    assert (
        dict(input_df.select("value", function(F.col("value"))).collect())
        == CASES[function]
    )


def test_money_millions_supports_additional_units(spark):
    amount_millions = text.money_millions(F.lit("900 tys. €"), text.ALL_MONEY_UNITS)
    assert spark.range(1).select(amount_millions).first()[0] == pytest.approx(0.9)


def test_white_space_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = set(filter(str.isspace, map(chr, range(sys.maxunicode))))
    assert set(text.WHITE_SPACE) == spaces - separators
