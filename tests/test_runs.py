"""Published runs compared and replaced, and settings drawn for the search."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from kindred.operators.publishing import published_list_changes
from kindred.plans import reports, reports_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_changes_between_the_latest_runs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(reports.snapshot_diff(spark, folder), duck(folder), reports_sql.SNAPSHOT_DIFF_SQL)


def test_changes_by_hand(spark):
    lists = spark.createDataFrame(
        [
            (1, "r1", "A", ["x", "y", "y", None]),
            (2, "r2", "A", ["q"]),
            (3, "r2", "A", ["y", "z"]),  # a later list of the same run replaces the first
            (4, "r1", "B", ["x"]),
            (5, "r2", "C", None),
            (6, "r0", "D", ["x"]),
        ],
        "list_id bigint, run_id string, sku string, related_skus array<string>",
    )
    forward = {tuple(r) for r in published_list_changes(lists, "r1", "r2").collect()}
    assert forward == {("A", True, True, 1, 1, 1), ("B", True, False, 0, 0, 1), ("C", False, True, 0, 0, 0)}
    back = {tuple(r) for r in published_list_changes(lists, "r2", "r1").collect()}
    assert back == {(s, n, o, k, r, a) for s, o, n, k, a, r in forward}
    assert published_list_changes(lists.limit(0), None, None).count() == 0
