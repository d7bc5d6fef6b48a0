"""Tests for detecting and merging duplicate customers. All misspelt names are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from starmart.operators.graphs import connected_components
from starmart.operators.matching import match_within_one_edit
from starmart.plans.consolidation import consolidate_customers
from starmart.quality.duplicates import customer_duplicate_groups
from tests.compare import query_rows, within_one_edit
from tests.tables import collect_sorted_rows, table


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_on_long_shuffled_chain_and_random_edges(spark):
    rng = random.Random(7)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(90), rng.randrange(90)) for _ in range(60)),
    ]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert (
        collect_sorted_rows(connected_components(table(spark, "a long, b long", edges)))
        == expected
    )


def test_names_match_if_and_only_if_within_one_edit(spark):
    words = [
        "".join(letters)
        for length in (1, 2, 3)
        for letters in product("ab🌱", repeat=length)
    ]
    long_name = "x" * 3000
    pairs = [
        *combinations(words, 2),
        (long_name + "a", long_name),
        (long_name + "ab", long_name),
    ]
    for length in range(1, 14):
        name = "abcdefghijklm"[:length]
        pairs += [(name, name[:i] + "_" + name[i:]) for i in range(length + 1)]
        pairs += [(name, name[:i] + "_" + name[i + 1 :]) for i in range(length)]
    rows = [
        (2 * n + side, n, pair[side]) for n, pair in enumerate(pairs) for side in (0, 1)
    ]
    matches_df = match_within_one_edit(
        table(spark, "id long, block long, name string", rows)
    ).distinct()
    expected = [
        (2 * n + 1, 2 * n) for n, pair in enumerate(pairs) if within_one_edit(*pair)
    ]
    assert collect_sorted_rows(matches_df) == expected


@pytest.mark.parametrize("data", ["medium", "odd", "empty"])
def test_duplicate_groups_match_brute_force(request, spark, data):
    source_dir = request.getfixturevalue(data)
    customers = query_rows(
        """SELECT customer_id, name, city, country FROM tidy_customer_rows
           WHERE customer_id IS NOT NULL AND effective_date IS NULL
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_seq DESC) = 1""",
        source_dir,
    )
    complete_records = [
        (customer_id, *map(str.lower, fields))
        for customer_id, *fields in customers
        if all(fields)
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(complete_records, 2)
        if a[2:] == b[2:] and within_one_edit(a[1], b[1])
    ]
    roots = reference_components([row[0] for row in customers], edges)
    group_sizes = Counter(roots.values())
    expected = sorted(
        (customer_id, root, group_sizes[root]) for customer_id, root in roots.items()
    )
    assert collect_sorted_rows(customer_duplicate_groups(spark, source_dir)) == expected
