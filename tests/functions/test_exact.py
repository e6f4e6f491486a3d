from decimal import ROUND_HALF_UP, Decimal
from itertools import product

from pyspark.sql.functions import col, lit, sign

from tallyworks.functions.exact import percentage, divide_half_up, compare_product
from tests.support import make_df


def test_divide_half_up_rounds_ties_away_from_zero(spark):
    df = make_df(
        spark,
        "a long, b long",
        product([*range(-13, 14), 10**17 + 1], [1, 2, 3, 4, 10]),
    )
    for a, b, result in df.select(
        "a", "b", divide_half_up(col("a"), col("b"))
    ).collect():
        assert result == (Decimal(a) / b).quantize(1, ROUND_HALF_UP)


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    df = make_df(spark, "part long, whole long", [(1, 32), (2, 3), (5, 5), (0, 0)])
    results = [
        row[0] for row in df.select(percentage(col("part"), col("whole"))).collect()
    ]
    assert results == [Decimal("3.13"), Decimal("66.67"), Decimal("100"), None]


def test_compare_product_preserves_full_decimal_precision(spark):
    amounts = [(Decimal(text),) for text in ("24.99999999", "25", "25.00000001")]
    signs_df = make_df(spark, "amount decimal(38,8)", amounts).select(
        sign(compare_product(0.6, col("amount"), lit(15), 8))
    )
    assert [row[0] for row in signs_df.collect()] == [-1, 0, 1]
