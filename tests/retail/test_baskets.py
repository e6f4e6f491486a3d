from collections import Counter
from itertools import combinations

import pytest

from tallyworks.retail.baskets import basket_pairs
from tests.support import assert_same_rows, make_retail


@pytest.mark.parametrize("min_baskets", [1, 3, 4])
def test_pairs_match_brute_force_for_large_identical_and_single_item_baskets(
    spark, min_baskets
):
    skus = [str(i) for i in range(100)]
    baskets = [skus, skus, skus[::2], skus[:33] * 2, ["1"], ["1", "unknown"]]
    lines = [
        (str(receipt_id), sku)
        for receipt_id, basket in enumerate(baskets)
        for sku in basket
    ]
    retail = make_retail(
        spark,
        product_grid=[(sku,) for sku in skus],
        receipt_lines=[*lines, (None, "1"), (None, "2")],
    )

    cleaned_baskets = [sorted(set(basket) & set(skus)) for basket in baskets]
    sku_counts = Counter(sku for basket in cleaned_baskets for sku in basket)
    pair_counts = Counter(
        pair for basket in cleaned_baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            sku_counts[a],
            sku_counts[b],
            count * len(baskets) / (sku_counts[a] * sku_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    assert_same_rows(basket_pairs(retail, min_baskets).collect(), expected)


def test_huge_basket_is_counted_without_pair_explosion(spark):
    skus = [str(i) for i in range(200_000)]
    lines = [("huge", sku) for sku in skus] + [
        (receipt_id, sku) for receipt_id in "ab" for sku in "12"
    ]
    retail = make_retail(
        spark, product_grid=[(sku,) for sku in skus], receipt_lines=lines
    )
    assert basket_pairs(retail, min_baskets=3).collect() == [("1", "2", 3, 3, 3, 1.0)]
