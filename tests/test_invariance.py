"""Results do not depend on the number of shuffle partitions or the input row order."""

from tillroll.operators import reports
from tillroll.operators.ledger import enrich
from tillroll.operators.rfm import build_rfm
from tillroll.sources.tables import read_table


def _run(spark, folder, partitions, shuffle_input):
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    raw = read_table(spark, folder, "invoice_lines")
    if shuffle_input:
        raw = raw.orderBy((raw.line_no * 7919) % 1009).repartition(5)
    ledger = enrich(raw)
    return (sorted(ledger.select("line_no", "duplicate_rank", "gross").collect()),
            sorted(build_rfm(ledger).collect()),
            sorted(reports.customer_revenue_concentration(ledger).collect()))


def test_same_results_under_partitioning(spark, small_dir):
    try:
        base = _run(spark, small_dir, 1, False)
        assert _run(spark, small_dir, 7, True) == base
        assert _run(spark, small_dir, 32, True) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
