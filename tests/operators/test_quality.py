import json

from tallyworks.operators.quality import (
    KeyConstraint,
    Rule,
    get_invalid_rows,
    find_key_violations,
    not_null,
    one_of,
    passes_rules,
)
from tests.support import make_df, collect_sorted_rows

RULES = [
    not_null("name"),
    one_of("size", "known_size", ["S", "L"]),
    Rule("price", "positive", "price > 0"),
]


def test_invalid_row_lists_all_rule_violations(spark):
    df = make_df(
        spark,
        "name string, size string, price int",
        [("good", "S", 1), ("nulls",), (None, "s", -1)],
    )
    assert collect_sorted_rows(df.filter(passes_rules(RULES)), "name") == [
        ("good",),
        ("nulls",),
    ]
    (invalid_row,) = get_invalid_rows(df, RULES).collect()
    assert json.loads(invalid_row.record) == {"size": "s", "price": -1}
    assert invalid_row.violations == [
        ("name", "not_null", None),
        ("size", "known_size", "s"),
        ("price", "positive", "-1"),
    ]


def test_key_violations_count_duplicates_and_orphans_but_not_nulls(spark):
    tables = {
        "parents": make_df(spark, "id long", [(1,), (1,), (2,), (None,), (None,)]),
        "children": make_df(
            spark, "parent long", [(1,), (2,), (2,), (3,), (3,), (None,)]
        ),
    }
    violations_df = find_key_violations(
        tables.get, KeyConstraint("parents", "id", [("children", "parent")])
    )
    assert collect_sorted_rows(violations_df) == [
        ("children", "parent", "orphan", "3", 2),
        ("parents", "id", "repeated_key", "1", 2),
    ]
