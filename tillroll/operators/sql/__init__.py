"""Oracle SQL (DuckDB dialect) stating what the ledger jobs compute.

Each ``NAME.sql`` file is a statement over the raw tables registered as views
under their table names.  Statements refer to helper relations that
``statement(name)`` prepends as CTEs when used: ``ledger`` (enriched
invoice_lines), ``rfm`` (customer table), ``scored`` (customer table with its
frozen-model segment), ``tagged`` (ledger with customer_segment), ``neighbors`` (recommendation
table), ``combined`` (ledger over invoice_lines followed by the feed) and
``combined_rfm``.  These
statements are test oracles, independent of the Spark code paths.
"""

from __future__ import annotations

import re
from pathlib import Path

from tillroll.functions.text import UNICODE_WHITESPACE

_HERE = Path(__file__).parent

# DuckDB expression for the white-space character set (code points, in order).
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)

# Raw rows of the combined ledger: invoice_lines, then the feed in delivery order.
COMBINED_SOURCE = """(
    SELECT line_no, CAST(NULL AS INTEGER) AS batch_no, CAST(NULL AS BIGINT) AS feed_id,
           CAST(NULL AS TIMESTAMP) AS received_at, invoice_no, stock_code, description, quantity,
           invoice_date, unit_price, customer_id, country
    FROM invoice_lines
    UNION ALL
    SELECT CAST(NULL AS BIGINT), batch_no, feed_id, received_at, invoice_no, stock_code, description,
           quantity, invoice_date, unit_price, customer_id, country
    FROM invoice_feed
)"""

HELPERS = ["ledger", "combined", "rfm", "combined_rfm", "scored", "tagged", "neighbors"]


def text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().replace("{ws}", WHITESPACE_SQL)


def _ledger(source: str, order: str, extra: str) -> str:
    return (text("ledger").replace("{source}", source).replace("{order}", order)
            .replace("{extra}", extra))


def _helper(name: str) -> str:
    if name == "ledger":
        return _ledger("invoice_lines", "line_no", "")
    if name == "combined":
        return _ledger(COMBINED_SOURCE, "line_no NULLS LAST, batch_no, feed_id", "batch_no, feed_id, received_at, ")
    if name == "combined_rfm":
        return text("rfm").replace("FROM ledger", "FROM combined")
    return text(name)


def _uses(body: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", body) is not None


def statement(name: str) -> str:
    """Full statement for ``name`` with the helper CTEs it needs, in dependency order."""
    body = text(name)
    needed: list[str] = []

    def need(helper: str) -> None:
        if helper in needed:
            return
        deps = {"rfm": ["ledger"], "scored": ["rfm"], "tagged": ["ledger", "scored"],
                "combined_rfm": ["combined"], "neighbors": ["ledger"]}.get(helper, [])
        for d in deps:
            need(d)
        needed.append(helper)

    for helper in HELPERS:
        if _uses(body, helper):
            need(helper)
    if not needed:
        return body
    helpers = ",\n".join(f"{h} AS ({_helper(h)})" for h in needed)
    lines = body.splitlines()
    comments = [ln for ln in lines if ln.startswith("--")]
    rest = "\n".join(ln for ln in lines if not ln.startswith("--")).lstrip()
    if re.match(r"(?i)^WITH\b", rest):
        return "\n".join(comments) + "\nWITH " + helpers + ",\n" + rest[4:].lstrip()
    return "\n".join(comments) + "\nWITH " + helpers + "\n" + rest


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in set(HELPERS))
