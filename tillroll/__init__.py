"""Retail invoice-ledger analytics on Spark.

The package turns a raw export of invoice lines into an enriched ledger that keeps
every source row, and derives from it revenue, market, product, basket, cohort,
customer (RFM) and recommendation tables.  Every operator is a lazy
DataFrame-in/DataFrame-out function so Catalyst plans the whole job.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
