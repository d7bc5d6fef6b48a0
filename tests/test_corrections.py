"""Tests for spelling suggestions against a brute-force reference and known misspellings."""

from collections import Counter

import pytest

from starmart.plans.cleaning import COUNTRY_SPELLINGS
from starmart.quality.corrections import spelling_suggestions
from tests.compare import query_rows, within_one_edit
from tests.tables import collect_sorted_rows

MEMBER_VALUES = """
    SELECT 'country', arg_max_null(country, src_seq) FROM tidy_customer_rows
    WHERE customer_id IS NOT NULL AND effective_date IS NULL GROUP BY customer_id
    UNION ALL
    SELECT unnest(['supplier', 'category_id']), unnest(arg_max([supplier, category_id], src_seq))
    FROM tidy_product_rows WHERE product_id IS NOT NULL AND NOT is_update GROUP BY product_id
"""


def brute_force_corrections(folder, min_frequency_ratio):
    counts = Counter(
        row for row in query_rows(MEMBER_VALUES, folder) if row[1] is not None
    )
    for (column, value), count in sorted(counts.items()):
        negated_count, suggestion = min(
            (-candidate_count, candidate)
            for (candidate_column, candidate), candidate_count in counts.items()
            if candidate_column == column
            and within_one_edit(value.lower(), candidate.lower())
        )
        if suggestion != value and -negated_count >= min_frequency_ratio * count:
            yield column, value, count, suggestion, -negated_count


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_suggestions_match_brute_force_on_edge_case_and_empty_data(
    request, spark, as_if_large, data
):
    source_dir = request.getfixturevalue(data)
    assert collect_sorted_rows(
        spelling_suggestions(spark, source_dir, factor=1)
    ) == list(brute_force_corrections(source_dir, 1))


def test_detects_known_country_misspellings(spark, medium):
    suggestions = collect_sorted_rows(spelling_suggestions(spark, medium))
    assert suggestions == list(brute_force_corrections(medium, 5))
    assert (
        COUNTRY_SPELLINGS.items()
        <= {value: suggestion for _, value, _, suggestion, _ in suggestions}.items()
    )
