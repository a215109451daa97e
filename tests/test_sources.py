"""Readers keep text as text and fail clearly on missing columns."""

from __future__ import annotations

import os
import uuid

import pytest

from kindred.sources.tables import MissingColumnsError, read_catalog, read_journey


def _write(path: str, text: str) -> str:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_catalog_keeps_text_as_given(spark, scratch_dir):
    # A made-up catalog export with awkward values.
    path = _write(
        os.path.join(scratch_dir, uuid.uuid4().hex),
        'seq,sku,product_url,name,category,brand,price\n'
        '1,0012,/p/1," padded, ""quoted"" ",NA,,2.5\n'
        '2,ABC,/p/2,"two\nlines",x,y,\n',
    )
    rows = sorted(read_catalog(spark, path, fmt="csv").collect())
    assert rows[0].sku == "0012" and rows[0].name == ' padded, "quoted" ' and rows[0].category == "NA"
    assert rows[0].brand is None and rows[0].price == 2.5
    assert rows[1].name == "two\nlines" and rows[1].price is None


def test_missing_required_columns_fail(spark, scratch_dir):
    catalog = _write(os.path.join(scratch_dir, uuid.uuid4().hex), "seq,sku,name\n1,A,x\n")
    with pytest.raises(MissingColumnsError, match="product_url"):
        read_catalog(spark, catalog, fmt="csv")
    journey = _write(
        os.path.join(scratch_dir, uuid.uuid4().hex), "seq,clientId,eventType,eventData\n1,a,pageview,/p\n"
    )
    with pytest.raises(MissingColumnsError, match="dateHourMinute"):
        read_journey(spark, journey, fmt="csv")


def test_file_order_of_exports_without_seq(spark, scratch_dir):
    folder = os.path.join(scratch_dir, uuid.uuid4().hex)
    os.makedirs(folder)
    # Two made-up clickstream exports; file order decides the visitor ids.
    lines = {
        "part-a.csv": ["v1,pageview,/p/1,202601010000", "v2,pageview,/p/2,202601010001", "v1,search,x,"],
        "part-b.csv": ["v3,purchase,S1,202601010002", "v2,addToCart,S1,202601010003"],
    }
    for name, body in lines.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("clientId,eventType,eventData,dateHourMinute\n" + "\n".join(body) + "\n")
    rows = sorted(read_journey(spark, folder, fmt="csv").collect(), key=lambda r: r.seq)
    assert [r.clientId for r in rows] == ["v1", "v2", "v1", "v3", "v2"]
    assert len({r.seq for r in rows}) == 5


def test_quarantine_side_table_keeps_every_column(spark, sf0001, scratch_dir):
    from kindred.plans import reports

    side = os.path.join(scratch_dir, uuid.uuid4().hex)
    answer = reports.journey_quarantine(spark, sf0001, side_table=side)
    stored = spark.read.parquet(side)
    assert stored.columns == [
        "seq", "clientId", "eventType", "eventData", "dateHourMinute", "received_at", "reason",
    ]
    assert stored.count() == answer.count() > 0
    assert {r.reason for r in stored.select("reason").distinct().collect()} <= {
        "event_type", "no_client", "no_match", "no_time",
    }
