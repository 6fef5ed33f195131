"""Non-destructive ledger enrichment.

Every source row is kept; derived columns only describe it: cleaned keys, exact
duplicate marks, issue and eligibility flags, revenue measures that weight
duplicate copies out, calendar parts and price bands.  All derived columns are
Catalyst expressions except the duplicate ranking, which needs one grouping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_invoice_date
from tillroll.functions.money import MONEY, money, zero
from tillroll.functions.text import clean_upper, unicode_trim
from tillroll.operators.ordered import rank_within_groups
from tillroll.sources.tables import SOURCE_COLUMNS, require_columns

# Description words that mark fee and adjustment lines rather than merchandise.
NON_MERCHANDISE_WORDS = [
    "POSTAGE", "CARRIAGE", "BANK CHARGES", "AMAZON FEE", "MANUAL",
    "COMMISSION", "ADJUST BAD DEBT", "DOTCOM", "SAMPLES",
]
NON_MERCHANDISE_PATTERN = "(?i)(" + "|".join(NON_MERCHANDISE_WORDS) + ")"

# Transaction status texts, in the order the first matching rule wins.
STATUS_RETURN = "Return / Cancellation"
STATUS_ZERO_QTY = "Zero Quantity"
STATUS_NEG_PRICE = "Negative Price Adjustment"
STATUS_ZERO_PRICE = "Zero Price / Free Item"
STATUS_INVALID_DATE = "Invalid Date"
STATUS_COMPLETED = "Completed Sale"

# Unit-price bands, closed on the right: (upper bound, label); above the last bound is luxury.
PRICE_BANDS = [
    (0, "Adjustment"),
    (1, "Micro (0-1]"),
    (5, "Value (1-5]"),
    (20, "Core (5-20]"),
    (100, "Premium (20-100]"),
]
PRICE_BAND_TOP = "Luxury (100+)"

GUEST_SEGMENT = "Guest / Unidentified"

# Rows per ordering bucket when ranking duplicate copies (bounds any one task).
DUPLICATE_BUCKET_ROWS = 1 << 20

# Customers whose segments every task can hold (some 80 MB).
SHARED_CUSTOMERS = 1 << 20

ISSUE_FLAGS = [
    "missing_customer", "missing_description", "missing_date", "cancelled", "is_return",
    "zero_quantity", "negative_price", "zero_price", "is_duplicate",
]

LEDGER_COLUMNS = [
    "line_no", *SOURCE_COLUMNS,
    "description_clean", "country_clean", "customer_key", "is_merchandise",
    "group_size", "is_duplicate", "duplicate_rank", "is_canonical",
    "missing_customer", "missing_description", "missing_date", "cancelled", "is_return",
    "zero_quantity", "negative_price", "zero_price", "completed", "ready", "rfm_eligible",
    "rec_eligible", "issue_count", "status",
    "observed_value", "gross", "return_value", "net",
    "invoice_ts", "year_month", "weekday", "hour", "purchase_date", "price_band", "source_row_preserved",
]


# Column order of the published ledger: the segment tag comes before the preservation flag.
FULL_LEDGER_COLUMNS = LEDGER_COLUMNS[:-1] + ["customer_segment", "source_row_preserved"]


def _flag(expr: Column) -> Column:
    """A comparison on null is false, never null."""
    return F.coalesce(expr, F.lit(False))


def with_text_keys(df: DataFrame) -> DataFrame:
    """description_clean, country_clean, customer_key and, where not yet known, is_merchandise."""
    description_clean = F.when(
        F.col("description").isNull(),
        F.concat(F.lit("UNKNOWN PRODUCT ["), F.coalesce(F.col("stock_code"), F.lit("NO-CODE")), F.lit("]")),
    ).otherwise(clean_upper(F.col("description")))
    customer_key = F.coalesce(
        F.col("customer_id").cast("string"),
        F.concat(F.lit("GUEST-"), F.coalesce(F.col("invoice_no"), F.lit("NO-INVOICE"))),
    )
    out = (df
           .withColumn("description_clean", description_clean)
           .withColumn("country_clean", F.coalesce(unicode_trim(F.col("country")), F.lit("UNKNOWN MARKET")))
           .withColumn("customer_key", customer_key))
    if "is_merchandise" in df.columns:
        return out
    text = F.col("description_clean")
    # cleaned descriptions are upper case, which a plain search needs; stock codes in placeholders may not be
    named = F.when(F.col("description").isNull(), text.rlike(NON_MERCHANDISE_PATTERN)).otherwise(
        reduce(Column.__or__, (text.contains(word) for word in NON_MERCHANDISE_WORDS)))
    return out.withColumn("is_merchandise", ~_flag(named))


def with_duplicate_marks(df: DataFrame, order_cols: list[str] | None = None,
                         bucket_cols: list[Column] | None = None) -> DataFrame:
    """group_size, is_duplicate, duplicate_rank and is_canonical over the eight source columns.

    Copies are ranked in ``order_cols`` order (export order by default).
    """
    order_cols = order_cols or ["line_no"]
    if bucket_cols is None:
        bucket_cols = [F.floor(F.col("line_no") / F.lit(DUPLICATE_BUCKET_ROWS))]
    ranked = rank_within_groups(df, SOURCE_COLUMNS, order_cols, bucket_cols,
                                size_col="group_size", rank_col="duplicate_rank")
    return (ranked
            .withColumn("group_size", F.col("group_size").cast("bigint"))
            .withColumn("is_duplicate", F.col("group_size") > 1)
            .withColumn("is_canonical", F.col("duplicate_rank") == 1))


def with_calendar(df: DataFrame) -> DataFrame:
    """invoice_ts, year_month, weekday, hour, purchase_date and price_band."""
    ts = F.col("invoice_ts")
    price = F.col("unit_price")
    band = F.when(price.isNull(), F.lit(None).cast("string"))
    for bound, label in PRICE_BANDS:
        band = band.when(price <= bound, label)
    band = band.otherwise(PRICE_BAND_TOP)
    out = df if "invoice_ts" in df.columns else df.withColumn("invoice_ts", parse_invoice_date(F.col("invoice_date")))
    return (out
            .withColumn("year_month", F.date_format(ts, "yyyy-MM"))
            .withColumn("weekday", F.date_format(ts, "EEEE"))
            .withColumn("hour", F.hour(ts).cast("int"))
            .withColumn("purchase_date", F.to_date(ts))
            .withColumn("price_band", band))


def with_flags(df: DataFrame) -> DataFrame:
    """Issue flags, eligibility flags, issue_count and status (needs duplicate marks)."""
    out = df if "invoice_ts" in df.columns else df.withColumn("invoice_ts", parse_invoice_date(F.col("invoice_date")))
    qty, price = F.col("quantity"), F.col("unit_price")
    out = (out
           .withColumn("missing_customer", F.col("customer_id").isNull())
           .withColumn("missing_description", F.col("description").isNull())
           .withColumn("missing_date", F.col("invoice_ts").isNull())
           .withColumn("cancelled", _flag(F.upper(F.substring(F.col("invoice_no"), 1, 1)) == "C"))
           .withColumn("is_return", _flag(qty < 0))
           .withColumn("zero_quantity", _flag(qty == 0))
           .withColumn("negative_price", _flag(price < 0))
           .withColumn("zero_price", _flag(price == 0)))
    completed = _flag((qty > 0) & (price > 0)) & ~F.col("cancelled") & ~F.col("missing_date")
    out = (out
           .withColumn("completed", completed)
           .withColumn("ready", F.col("completed") & F.col("is_canonical"))
           .withColumn("rfm_eligible", F.col("ready") & ~F.col("missing_customer"))
           .withColumn("rec_eligible", F.col("rfm_eligible") & ~F.col("missing_description")))
    issue_count = sum(F.col(c).cast("int") for c in ISSUE_FLAGS)
    status = (F.when(F.col("cancelled") | F.col("is_return"), STATUS_RETURN)
              .when(F.col("zero_quantity"), STATUS_ZERO_QTY)
              .when(F.col("negative_price"), STATUS_NEG_PRICE)
              .when(F.col("zero_price"), STATUS_ZERO_PRICE)
              .when(F.col("missing_date"), STATUS_INVALID_DATE)
              .otherwise(STATUS_COMPLETED))
    return out.withColumn("issue_count", issue_count.cast("int")).withColumn("status", status)


def with_measures(df: DataFrame) -> DataFrame:
    """observed_value, gross, return_value and net as exact decimals (needs flags)."""
    observed = (F.col("quantity").cast("decimal(10,0)") * money(F.col("unit_price"))).cast(MONEY)
    canonical = F.col("is_canonical")
    gross = F.when(F.col("completed") & canonical & observed.isNotNull(), observed).otherwise(zero())
    returned = F.when((F.col("is_return") | F.col("cancelled")) & _flag(F.col("unit_price") > 0)
                      & canonical & observed.isNotNull(), F.abs(observed)).otherwise(zero())
    return (df
            .withColumn("observed_value", observed)
            .withColumn("gross", gross.cast(MONEY))
            .withColumn("return_value", returned.cast(MONEY))
            .withColumn("net", (F.col("gross") - F.col("return_value")).cast(MONEY)))


def marked_lines(raw: DataFrame, order_cols: list[str] | None = None,
                 bucket_cols: list[Column] | None = None) -> DataFrame:
    """Source rows with what ``described`` cannot find cheaply in a row: duplicate marks, invoice_ts and is_merchandise."""
    require_columns(raw, ["line_no", *SOURCE_COLUMNS] if order_cols is None else SOURCE_COLUMNS, "ledger input")
    out = with_text_keys(with_duplicate_marks(raw, order_cols, bucket_cols)).drop("description_clean", "country_clean", "customer_key")
    return out.withColumn("invoice_ts", parse_invoice_date(F.col("invoice_date")))


def described(marked: DataFrame) -> DataFrame:
    """The ledger columns that follow from a marked row alone."""
    out = with_text_keys(marked)
    out = with_flags(out)
    out = with_measures(out)
    out = with_calendar(out)
    out = out.withColumn("source_row_preserved", F.lit(True))
    extra = [c for c in out.columns if c not in LEDGER_COLUMNS]
    return out.select(*LEDGER_COLUMNS, *extra)


def enrich(raw: DataFrame, order_cols: list[str] | None = None,
           bucket_cols: list[Column] | None = None) -> DataFrame:
    """All derived ledger columns except the customer segment, one row per source row."""
    return described(marked_lines(raw, order_cols, bucket_cols))


def tag_segments(ledger: DataFrame, customer_segments: DataFrame) -> DataFrame:
    """customer_segment from a (customer_key, segment) table; guests and unknown keys get the guest label.

    The customer table has one row per identified customer.  Up to ``SHARED_CUSTOMERS`` of them
    are handed to every task, so that the lines stay in place; beyond that, Spark chooses the join.
    """
    seg = customer_segments.select("customer_key", F.col("segment").alias("customer_segment"))
    if seg.limit(SHARED_CUSTOMERS + 1).count() <= SHARED_CUSTOMERS:
        seg = F.broadcast(seg)
    out = (ledger.join(seg, "customer_key", "left")
           .withColumn("customer_segment", F.coalesce(F.col("customer_segment"), F.lit(GUEST_SEGMENT))))
    order = [c for c in FULL_LEDGER_COLUMNS if c in out.columns]
    return out.select(*order, *[c for c in out.columns if c not in order])


def sql_transactions(ledger: DataFrame) -> DataFrame:
    """Narrow projection for SQL users: flags as 0/1 integers, timestamp as text."""
    flag_cols = ["is_merchandise", "is_duplicate", "is_canonical", "missing_customer",
                 "missing_description", "ready"]
    cols = [
        "line_no", "invoice_no", "stock_code", "description_clean", "quantity", "unit_price",
        "customer_id", "customer_key", "country_clean",
        F.date_format("invoice_ts", "yyyy-MM-dd HH:mm:ss").alias("invoice_ts_text"),
        "year_month", "weekday", "hour", "price_band", "status",
        *[F.coalesce(F.col(c).cast("int"), F.lit(0)).alias(c) for c in flag_cols],
        "gross", "return_value", "net", "customer_segment",
    ]
    return ledger.select(*cols)


# Definitions shown next to the derived ledger fields (data dictionary).
FIELD_DEFINITIONS = {
    "description_clean": "Product text trimmed of white space and upper-cased; a placeholder names the stock code when missing.",
    "country_clean": "Market name trimmed of white space; UNKNOWN MARKET when missing.",
    "customer_key": "Customer number, or GUEST- plus the invoice number for anonymous invoices.",
    "is_canonical": "First copy, in export order, of a group of exactly repeated source rows.",
    "status": "Transaction status: return or cancellation, zero quantity, price adjustment, free item, invalid date or completed sale.",
    "ready": "Completed sale on a canonical row: counted in revenue, product and basket measures.",
    "rfm_eligible": "Analysis-ready sale of an identified customer: counted in the customer table.",
    "gross": "Quantity times unit price for analysis-ready rows, else 0 (exact decimal).",
    "return_value": "Absolute value of returned or cancelled lines with a positive price, on canonical rows (exact decimal).",
    "net": "Gross minus return value.",
    "issue_count": "Number of data-quality issues flagged on the row.",
    "price_band": "Unit-price band, intervals closed on the right.",
    "customer_segment": "Segment of the customer from the frozen model, or Guest / Unidentified.",
}


def with_field_comments(ledger: DataFrame) -> DataFrame:
    """Attach the field definitions as column comments (kept in the Parquet schema metadata)."""
    out = ledger
    for name, text in FIELD_DEFINITIONS.items():
        if name in out.columns:
            out = out.withMetadata(name, {"comment": text})
    return out
