"""Runs published to one lasting place, and requests answered from it."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from kindred.operators.publishing import answer_from_live_runs
from kindred.plans.backtests_sql import ANSWERS_OF_LIVE_RUNS_SQL

MAY = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def place(scratch_dir):
    return os.path.join(scratch_dir, uuid.uuid4().hex)


def test_answers_by_hand(spark):
    """Made-up runs and requests, among them one at the very moment of a change."""
    hours = [dt.timedelta(hours=h) for h in (-1, 0, 5, 6, 24 * 40)]
    body = '{"sku": "A"}'
    requests = [(i, MAY + h, body) for i, h in enumerate(hours)] + [(0, MAY + hours[0], body), (9, MAY, "{}")]
    requests = spark.createDataFrame(requests, "request_id bigint, received_at timestamp, body string")
    lists = spark.createDataFrame([("r1", "A", ["x", None, "x"]), ("r2", "B", ["y"]), ("r3", "A", ["z"])], "run_id string, sku string, related_skus array<string>")
    runs = [("r1", MAY), ("r2", MAY + hours[3]), ("r3", MAY + dt.timedelta(days=3))]
    found = {r["request_id"]: tuple(r)[1:] for r in answer_from_live_runs(requests, runs, lists).collect()}
    first = ("A", "r1", True, ["x", None, "x"])
    assert found == {0: ("A", None, False, None), 1: first, 2: first, 3: ("A", "r2", False, None), 4: ("A", "r3", True, ["z"]), 9: (None, "r1", False, None)}
    assert {r["run_id"] for r in answer_from_live_runs(requests, [], lists).collect()} == {None}
