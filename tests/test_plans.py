"""What jobs leave out of their plans: each line that is shuffled takes room on disk."""

from tillroll.operators import rfm, views
from tillroll.plans import queries
from tillroll.plans.context import context


def test_preview_does_not_sort_the_ledger(spark, small_dir, capsys):
    queries.ledger_preview(spark, small_dir).explain()
    assert "rangepartitioning" not in capsys.readouterr().out


def test_customer_table_goes_through_the_ledger_once(spark, small_dir, capsys):
    rfm.build_rfm(context(spark, small_dir).enriched()).explain()
    plan = capsys.readouterr().out
    assert "tillroll-round-" in plan and "ledger_marked" not in plan  # all measures come from the stored invoices


def test_baskets_hold_only_what_is_asked_for(spark, small_dir):
    ledger = context(spark, small_dir).enriched()
    values = views.invoice_baskets(ledger, ("value",))
    assert values.columns == ["invoice_no", "value"]
    assert sorted(values.collect(), key=str) == sorted(views.invoice_baskets(ledger).select("invoice_no", "value").collect(), key=str)
