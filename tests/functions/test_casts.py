import pytest
from pyspark.errors import PySparkException

from sparkmart.functions.casts import (
    parse_plain_decimal,
    safe_cast,
    strict_cast,
    normalize_code,
    parse_utc_timestamp,
)
from sparkmart.functions.sql_text import identifier, string_literal
from tests.support import at, configured, collect_sorted_rows


@pytest.fixture
def evaluate(frame):
    """Return a helper that maps each input string to the result of a SQL expression on ``x``."""

    def evaluate_expression(expression, inputs):
        df = frame("x string", *[(value,) for value in inputs])
        return dict(collect_sorted_rows(df.selectExpr("x", f"{expression} AS y")))

    return evaluate_expression


def test_safe_cast_returns_null_for_invalid_values(evaluate):
    expected = {"12.5": 12.5, "abc": None, None: None}
    assert evaluate(safe_cast("x", "double"), expected) == expected


def test_safe_cast_fallback_replaces_invalid_values_and_nulls(evaluate):
    expected = {"12": 12, "abc": -1, "3000000000": -1, None: -1}
    assert evaluate(safe_cast("x", "int", fallback="-1"), expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_cast_raises_on_invalid_value_regardless_of_ansi_mode(
    spark, evaluate, ansi
):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(strict_cast("x", "boolean"), ["true", None]) == {
            "true": True,
            None: None,
        }
        with pytest.raises(PySparkException, match="cannot read as boolean: maybe"):
            evaluate(strict_cast("x", "boolean"), ["maybe"])


def test_parse_plain_decimal_accepts_signs_and_surrounding_spaces(evaluate):
    expected = {
        "5": 5.0,
        "  +5.25 ": 5.25,
        "-0.5": -0.5,
        "007": 7.0,
        "1" + "0" * 308: 1e308,
    }
    assert evaluate(parse_plain_decimal("x"), expected) == expected


def test_parse_plain_decimal_is_stricter_than_cast(evaluate):
    inputs = [
        "",
        "NaN",
        "Infinity",
        "1e3",
        "12d",
        ".5",
        "5.",
        "1,5",
        "5\n",
        "\t5",
        "9" * 400,
    ]
    assert set(evaluate(parse_plain_decimal("x"), inputs).values()) == {None}


def test_normalize_code_trims_spaces_but_not_tabs(evaluate):
    expected = {" de ": "DE", "de\t": "DE\t", "": "", None: None}
    assert evaluate(normalize_code("x"), expected) == expected


def test_parse_utc_timestamp_ignores_session_dst_gap(evaluate):
    expected = {
        "2024-03-10 02:30:00.000001": at("2024-03-10 02:30:00.000001"),
        None: None,
    }
    assert evaluate(parse_utc_timestamp("x"), expected) == expected


def test_sql_quoting_escapes_special_characters(spark):
    text = "it's a \\ `name`"
    result_df = spark.sql(f"SELECT {string_literal(text)} AS {identifier(text)}")
    assert result_df.first().asDict() == {text: text}
