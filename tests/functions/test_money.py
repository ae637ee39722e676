import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkmart.functions.money import safe_divide, sum_amount, sum_money, to_money
from tests.support import collect_sorted_rows


def test_sum_amount_is_exact_regardless_of_partitioning(frame):
    cents = random.Random(0).choices(range(10**9), k=2000)
    amounts_df = frame("amount double", *[(value / 100,) for value in cents])
    sums = {
        amounts_df.repartition(n_partitions).agg(sum_amount("amount")).first()[0]
        for n_partitions in (1, 3, 7)
    }
    assert sums == {sum(cents) / 100}


def test_sum_amount_preserves_fractional_cents(frame):
    amounts_df = frame("amount double", *[(0.004,)] * 1000)
    assert amounts_df.agg(sum_amount("amount")).first()[0] == pytest.approx(4.0)


def test_to_money_rounds_decimal_representation_to_nearest_cent(frame):
    prices_df = frame("price double", (2.675,), (1.004,), (-1.125,))
    expected = [(Decimal(text),) for text in ("-1.13", "1.00", "2.68")]
    assert collect_sorted_rows(prices_df.select(to_money(F.col("price")))) == expected


def test_sum_money_returns_zero_for_all_null_input(frame):
    assert (
        frame("revenue decimal(28,2)", (None,)).agg(sum_money("revenue")).first()[0]
        == 0
    )


def test_safe_divide_returns_null_for_zero_or_null_divisor(frame):
    df = frame("a int, b int", (1, 0), (1, 4), (1, None))
    assert collect_sorted_rows(df.select(safe_divide(F.col("a"), F.col("b")))) == [
        (None,),
        (None,),
        (0.25,),
    ]


def test_sum_amount_handles_values_that_overflow_as_cents(frame):
    amounts_df = frame("amount double", (1e307,), (0.25,))
    assert amounts_df.agg(sum_amount("amount")).first()[0] == 1e307
