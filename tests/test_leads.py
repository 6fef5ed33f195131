"""Lead findings of saved filters against the same analyses on each filter's rows alone."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillroll.operators import leads, reports, views
from tillroll.plans.context import context
from tillroll.session import work_dir


def test_leads_are_those_of_each_filter_alone(spark, small_dir):
    ctx = context(spark, small_dir)
    filters = views.accepted_views(ctx.table("view_filters")).orderBy("view_id").limit(3)
    found = {(r.view_id, r.analysis): (r.lead, r.value) for r in leads.view_lead_findings(filters, ctx.ledger(), ctx.rfm_segments()).collect()}
    for v in filters.collect():
        rows = views.filter_ledger(ctx.ledger(), v.start_date, v.end_date, v.markets, v.segments).cache()
        if rows.isEmpty():
            assert {name for view, name in found if view == v.view_id} <= {"market_segment_share", "cadence_bands"}
            continue
        for name, table, lead, value in (
                ("market_map_revenue", reports.market_revenue(rows), "country_clean", "revenue"),
                ("weekday_profile", views.weekday_profile(rows), "weekday", "revenue"),
                ("ready_top_products", views.ready_top_products(rows), "description_clean", "revenue"),
                ("issue_share", reports.issue_share(rows), "issue", "rows"),
                ("price_band_orders", views.price_band_orders(rows), "price_band", "revenue")):
            best = table.orderBy(F.desc(value), lead).first()
            assert found.get((v.view_id, name)) == (best and (best[lead], pytest.approx(float(best[value]), abs=0.006))), name
        stars = views.product_quadrants(rows).agg(F.count("*"), F.count_if(F.col("role") == views.ROLE_STAR)).first()
        assert found.get((v.view_id, "product_quadrants")) == ((None, stars[1]) if stars[0] else None)
        m1 = reports.cohort_retention_matrix(rows).agg(F.avg("m1")).first()[0]
        assert found.get((v.view_id, "cohort_retention_matrix")) == (None if m1 is None else (None, pytest.approx(m1)))


def test_lines_are_not_stored_for_every_filter_that_selects_them(spark, small_dir):
    stored = lambda: {f: f.stat().st_size for f in Path(work_dir(spark).removeprefix("file:")).rglob("part-*")}
    ctx = context(spark, small_dir)
    ledger, customers = ctx.ledger(), ctx.rfm_segments()
    whole = spark.range(30).selectExpr("cast(id as int) as view_id", "date'2000-01-01' as start_date", "date'2100-01-01' as end_date",
                                       "cast(array() as array<string>) as markets", "cast(array() as array<string>) as segments")
    before = stored()
    found = leads.view_lead_findings(whole, ledger, customers)
    assert found.count() > 30 * 10
    assert sum(n for f, n in stored().items() if f not in before) < 200 * ledger.count()  # 30 times its lines would take far more
