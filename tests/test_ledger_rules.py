"""Ledger enrichment rules on a hand-built raw ledger."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.edge_rows import EDGE_ROWS
from tillroll.operators.ledger import LEDGER_COLUMNS, enrich, tag_segments
from tillroll.sources.tables import INVOICE_LINES_SCHEMA, SOURCE_COLUMNS


@pytest.fixture(scope="module")
def rows(spark):
    raw = spark.createDataFrame(EDGE_ROWS, INVOICE_LINES_SCHEMA)
    return {r["line_no"]: r for r in enrich(raw).collect()}


def test_every_row_kept_with_all_columns(spark, rows):
    assert sorted(rows) == list(range(1, len(EDGE_ROWS) + 1))
    assert list(next(iter(rows.values())).asDict()) == LEDGER_COLUMNS
    assert all(r["source_row_preserved"] for r in rows.values())


def test_source_columns_unchanged(rows):
    for raw in EDGE_ROWS:
        got = rows[raw[0]]
        assert tuple(got[c] for c in SOURCE_COLUMNS) == raw[1:]


def test_text_keys(rows):
    assert rows[1]["description_clean"] == "WHITE HANGING HEART"
    assert rows[4]["description_clean"] == "UNKNOWN PRODUCT [NO-CODE]"
    assert rows[5]["description_clean"] == "UNKNOWN PRODUCT [POST]"
    assert rows[6]["description_clean"] == ""
    assert rows[7]["description_clean"] == "STRASSE PRINT"
    assert rows[3]["country_clean"] == "France"
    assert rows[5]["country_clean"] == "GERMANY"
    assert rows[4]["country_clean"] == "UNKNOWN MARKET"
    assert rows[3]["customer_key"] == "GUEST-NO-INVOICE"
    assert rows[15]["customer_key"] == "GUEST-536411"
    assert rows[1]["customer_key"] == "17850"
    assert rows[21]["is_merchandise"] is False
    assert rows[5]["is_merchandise"] is True
    assert rows[1]["is_merchandise"] is True


def test_duplicates(rows):
    assert [rows[i]["group_size"] for i in (16, 17, 18)] == [3, 3, 3]
    assert [rows[i]["duplicate_rank"] for i in (16, 17, 18)] == [1, 2, 3]
    assert [rows[i]["is_canonical"] for i in (16, 17, 18)] == [True, False, False]
    assert rows[1]["group_size"] == 2 and rows[24]["duplicate_rank"] == 2
    assert rows[2]["group_size"] == 1 and rows[2]["is_duplicate"] is False


def test_dates(rows):
    for i in (8, 9, 10, 11, 16, 25):
        assert rows[i]["invoice_ts"] is None and rows[i]["missing_date"] is True
        assert rows[i]["year_month"] is None and rows[i]["hour"] is None
    r = rows[1]
    assert r["invoice_ts"].isoformat() == "2023-12-01T08:26:00"
    assert (r["year_month"], r["weekday"], r["hour"], str(r["purchase_date"])) == ("2023-12", "Friday", 8, "2023-12-01")
    assert rows[23]["hour"] == 0


def test_flags_and_status(rows):
    assert rows[2]["cancelled"] and rows[2]["status"] == "Return / Cancellation"
    assert rows[19]["cancelled"] and not rows[19]["completed"] and rows[19]["status"] == "Return / Cancellation"
    assert rows[20]["is_return"] and rows[20]["zero_price"] and rows[20]["status"] == "Return / Cancellation"
    assert rows[23]["status"] == "Zero Quantity"
    assert rows[15]["status"] == "Negative Price Adjustment"
    assert rows[14]["status"] == "Zero Price / Free Item"
    assert rows[8]["status"] == "Invalid Date"
    assert rows[12]["status"] == "Completed Sale" and not rows[12]["completed"]
    assert rows[1]["ready"] and not rows[24]["ready"]
    assert rows[1]["rfm_eligible"] and rows[1]["rec_eligible"]
    assert not rows[3]["rfm_eligible"]
    assert rows[4]["rfm_eligible"] and not rows[4]["rec_eligible"]
    # duplicate copy with null customer, description and date
    assert rows[17]["issue_count"] == 4


def test_measures(rows):
    assert rows[1]["gross"] == Decimal("15.3000") and rows[24]["gross"] == 0
    assert rows[2]["return_value"] == Decimal("27.5000") and rows[2]["gross"] == 0
    assert rows[20]["return_value"] == 0
    assert rows[19]["return_value"] == Decimal("13.5000")
    assert rows[12]["observed_value"] is None and rows[12]["gross"] == 0
    assert rows[22]["gross"] == Decimal("100.0001")
    for r in rows.values():
        assert r["net"] == r["gross"] - r["return_value"]
        assert r["gross"] >= 0 and r["return_value"] >= 0


def test_price_bands(rows):
    assert rows[14]["price_band"] == "Adjustment"
    assert rows[15]["price_band"] == "Adjustment"
    assert rows[4]["price_band"] == "Micro (0-1]"
    assert rows[5]["price_band"] == "Value (1-5]"
    assert rows[6]["price_band"] == "Core (5-20]"
    assert rows[7]["price_band"] == "Premium (20-100]"
    assert rows[22]["price_band"] == "Luxury (100+)"
    assert rows[13]["price_band"] is None


def test_filter_ledger_bounds_and_lists(spark):
    import datetime as dt

    from tillroll.operators.views import filter_ledger

    raw = spark.createDataFrame(EDGE_ROWS, INVOICE_LINES_SCHEMA)
    ledger = enrich(raw).withColumn("customer_segment", F.lit("Guest / Unidentified"))
    got = sorted(r["line_no"] for r in filter_ledger(ledger, "2023-12-01", dt.date(2023, 12, 1)).collect())
    assert got == [1, 2, 3, 4, 5, 6, 7, 24]
    got = sorted(r["line_no"] for r in filter_ledger(ledger, "2023-12-01", "2023-12-04", ["Germany"]).collect())
    assert got == [6, 7, 12, 13, 14, 19, 20, 21, 22, 23]
    assert filter_ledger(ledger, "2023-12-01", "2023-12-04", [], ["Champions"]).count() == 0
    with pytest.raises(ValueError):
        filter_ledger(ledger, "2023-12-05", "2023-12-04")


def test_field_comments_kept(spark):
    from tillroll.operators.ledger import FIELD_DEFINITIONS, with_field_comments

    raw = spark.createDataFrame(EDGE_ROWS, INVOICE_LINES_SCHEMA)
    out = with_field_comments(enrich(raw))
    assert out.schema["gross"].metadata["comment"] == FIELD_DEFINITIONS["gross"]


def test_lines_stay_in_place_when_tagged_with_segments(spark, capsys):
    lines = spark.range(1000).select(F.col("id").alias("line_no"), (F.col("id") % 7).cast("string").alias("customer_key"))
    customers = spark.createDataFrame([("1", "Loyal"), ("2", "At Risk")], "customer_key string, segment string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tagged = tag_segments(lines, customers)
        tagged.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert {r["customer_segment"]: r["count"] for r in tagged.groupBy("customer_segment").count().collect()} == {
            "Loyal": 143, "At Risk": 143, "Guest / Unidentified": 714}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
