"""Typed readers.

Every table is read with an explicit column list and cast to fixed types, so a
changed file never silently changes the schema of a job.  Missing required
columns fail before any Spark action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.records import csv_records

# The eight columns of the raw invoice-line export, in export order.
SOURCE_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity",
    "invoice_date", "unit_price", "customer_id", "country",
]

SOURCE_FIELDS = [
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
]

INVOICE_LINES_SCHEMA = T.StructType([T.StructField("line_no", T.LongType(), False)] + SOURCE_FIELDS)

INVOICE_FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType(), False),
    T.StructField("batch_no", T.IntegerType(), False),
    T.StructField("received_at", T.TimestampType(), False),
] + SOURCE_FIELDS)

TABLE_SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "invoice_feed": INVOICE_FEED_SCHEMA,
    "market_codes": T.StructType([
        T.StructField("market", T.StringType(), False),
        T.StructField("iso3", T.StringType()),
        T.StructField("region", T.StringType()),
    ]),
    "segment_centroids": T.StructType([
        T.StructField("cluster", T.ByteType(), False),
        T.StructField("segment", T.StringType(), False),
        T.StructField("recency_z", T.DoubleType(), False),
        T.StructField("frequency_z", T.DoubleType(), False),
        T.StructField("monetary_z", T.DoubleType(), False),
    ]),
    "feature_scaling": T.StructType([
        T.StructField("feature", T.StringType(), False),
        T.StructField("mean", T.DoubleType(), False),
        T.StructField("scale", T.DoubleType(), False),
    ]),
    "score_requests": T.StructType([
        T.StructField("request_id", T.LongType(), False),
        T.StructField("recency_days", T.IntegerType()),
        T.StructField("frequency_orders", T.IntegerType()),
        T.StructField("monetary_value", T.DoubleType()),
        T.StructField("requested_at", T.TimestampType(), False),
    ]),
    "anchor_requests": T.StructType([
        T.StructField("request_id", T.LongType(), False),
        T.StructField("product", T.StringType()),
        T.StructField("max_results", T.IntegerType()),
    ]),
    "view_filters": T.StructType([
        T.StructField("view_id", T.LongType(), False),
        T.StructField("start_date", T.DateType(), False),
        T.StructField("end_date", T.DateType(), False),
        T.StructField("markets", T.ArrayType(T.StringType()), False),
        T.StructField("segments", T.ArrayType(T.StringType()), False),
    ]),
}


def require_columns(df, required: list[str], what: str = "input") -> None:
    """Raise before planning anything when required columns are absent.

    ``df`` is a DataFrame or a list of column names.
    """
    columns = df.columns if isinstance(df, DataFrame) else list(df)
    missing = sorted(set(required) - set(columns))
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Keep the schema's columns in its order, cast to its types."""
    require_columns(df, schema.fieldNames(), what)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the named Parquet tables of a data folder with its fixed schema."""
    df = spark.read.parquet(table_path(base_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    return conform(df, schema, name) if schema is not None else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read in fewer splits than the cluster has cores over all cores.

    A Parquet file is split by row groups, so a small export written as one row
    group is read by one task.  Large inputs already arrive in many more splits
    than cores and are returned unchanged (no extra shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "invoice_lines"))


def read_invoice_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "invoice_feed"))


# Headings of the raw export and the column that each becomes.
EXPORT_HEADINGS = {
    "InvoiceNo": "invoice_no", "StockCode": "stock_code", "Description": "description", "Quantity": "quantity",
    "InvoiceDate": "invoice_date", "UnitPrice": "unit_price", "CustomerID": "customer_id", "Country": "country",
}

# Texts that stand for a missing value in the export, besides an empty field.
CSV_NULL_TOKENS = ["", "NA", "N/A", "n/a", "#N/A", "<NA>", "NULL", "null", "NaN", "nan", "None"]


def read_invoice_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw CSV export with the headings ``InvoiceNo, StockCode, ...`` or the column names used here.

    Fields may be quoted and hold line breaks; other columns are ignored.  Text is kept as it is, outer white space
    too.  Numbers are parsed leniently: ``17850.0`` is a whole number, and a cell that is not a number becomes null
    with the row kept.  ``line_no`` numbers the records from 1 in file order.
    """
    header, records = csv_records(spark, path)
    named = dict(zip(SOURCE_COLUMNS, SOURCE_COLUMNS)) if set(SOURCE_COLUMNS) & set(header) else {
        column: heading for heading, column in EXPORT_HEADINGS.items()}
    require_columns(header, list(named.values()), path)
    fields = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(header))])
    options = {"quote": '"', "escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    record = F.from_csv(F.rtrim("record", F.lit("\r")), fields.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), options)
    raw = records.select(F.col("record_no").alias("line_no"), record.alias("cells"))
    columns = [F.col("line_no")]
    for f in SOURCE_FIELDS:
        c = F.col("cells")[f"_{header.index(named[f.name])}"]
        c = F.when(~c.isin(CSV_NULL_TOKENS), c)
        if isinstance(f.dataType, T.IntegralType):
            # whole numbers pass unchanged; others, such as 17850.0, are rounded
            c = F.coalesce(c.try_cast(f.dataType), F.round(c.try_cast("decimal(38,6)")).try_cast(f.dataType))
        elif not isinstance(f.dataType, T.StringType):
            c = c.try_cast(f.dataType)
        columns.append(c.alias(f.name))
    return raw.select(columns)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON documents written by the build (dataset profile, findings) with a fixed schema."""
    return spark.read.schema(schema).option("multiLine", False).json(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV report written by the build (quality report, cluster evaluation) with a fixed schema."""
    return spark.read.schema(schema).option("header", True).csv(path)
