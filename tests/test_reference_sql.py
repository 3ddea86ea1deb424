"""Every query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from reelrank import jobs, reference_sql
from tests import compare

QUERIES = sorted(reference_sql.all_queries())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_root, name, dataset):
    data_dir = f"{data_root}/{dataset}"
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = compare.duck_rows(data_dir, reference_sql.all_queries()[name])
    assert df.columns == cols
    problem = compare.diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem


def test_unmatched_groups_match_reference_keys(spark, data_root):
    data_dir = f"{data_root}/odd"
    df = jobs.unmatched_batch_groups(spark, data_dir).drop("same_folded")
    _, expected = compare.duck_rows(data_dir, reference_sql.UNMATCHED_BATCH_GROUPS_KEYS_SQL)
    assert not compare.diff([tuple(r) for r in df.collect()], expected)


def test_rejects_match_reference_keys(spark, data_root):
    data_dir = f"{data_root}/odd"
    df = jobs.reject_messages(spark, data_dir).drop("reason")
    _, expected = compare.duck_rows(data_dir, reference_sql.REJECT_MESSAGES_KEYS_SQL)
    assert not compare.diff([tuple(r) for r in df.collect()], expected)
