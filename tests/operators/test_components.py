from itertools import pairwise
from random import Random

from lendgauge.functions.literals import create_literal_df
from lendgauge.operators.components import connected_components
from tests.compare import assert_same_rows


def collect_components(spark, memberships):
    return connected_components(
        create_literal_df(spark, memberships, "node bigint, link string")
    ).collect()


def components_to_rows(*components):
    return [(node, min(nodes), len(nodes)) for nodes in components for node in nodes]


def test_long_randomly_ordered_chain_forms_one_component(spark):
    chain = Random(4).sample(range(1000), 60)
    memberships = [
        (node, f"link {link_id}")
        for link_id, pair in enumerate(pairwise(chain))
        for node in pair
    ]
    assert_same_rows(collect_components(spark, memberships), components_to_rows(chain))


def test_large_group_merges_only_with_connected_nodes(spark, as_if_large):
    large_group = range(100, 400)
    memberships = [(node, "shared") for node in large_group] + [
        (399, "a"),
        (5, "a"),
        (1, "b"),
        (2, "b"),
        (3, "alone"),
    ]
    assert_same_rows(
        collect_components(spark, memberships),
        components_to_rows([5, *large_group], [1, 2]),
    )


def test_returns_no_components_without_shared_links(spark):
    assert collect_components(spark, [(1, "a"), (1, "a"), (2, "b")]) == []
