from lendgauge.functions.literals import create_literal_df
from lendgauge.operators.constraints import (
    check_rules,
    exactly_one,
    forbid,
    one_of,
    foreign_key,
    unique,
)
from tests.compare import assert_same_rows

RULES = [
    foreign_key("child", "parent_id", "parent"),
    unique("child", "role", within=["parent_id"]),
    one_of("child", "role", ["owner", "user"]),
    forbid("sign", "parent", "parent_id", "parent_id < 0"),
    exactly_one("one_owner", "parent", "parent_id", "child", "role = 'owner'"),
]


def run_audit(spark, parents, children):
    tables = {
        "parent": create_literal_df(spark, parents, "parent_id int"),
        "child": create_literal_df(spark, children, "parent_id int, role string"),
    }
    return check_rules(tables, RULES).collect()


def test_counts_violations_for_each_rule_type(spark):
    children = [
        (1, "owner"),
        (2, "owner"),
        (2, "owner"),
        (9, "Owner"),
        (9, None),
        (9, None),
        (None, "user"),
    ]
    expected = [
        ("reference", "child.parent_id", 7, 3, False),
        ("unique", "child.role", 7, 1, False),
        ("domain", "child.role", 7, 1, False),
        ("sign", "parent.parent_id", 3, 0, True),
        ("one_owner", "parent.parent_id", 3, 2, False),
    ]
    assert_same_rows(run_audit(spark, [(1,), (2,), (3,)], children), expected)


def test_empty_tables_pass_every_rule(spark):
    assert [(row.n_rows, row.ok) for row in run_audit(spark, [], [])] == [
        (0, True)
    ] * len(RULES)
