"""The ledger from a raw CSV export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.ledger import enrich
from tillroll.session import work_dir
from tillroll.sources.tables import SOURCE_COLUMNS, read_invoice_csv

IMPORT_COLUMNS = ["line_no", *SOURCE_COLUMNS, "customer_key", "description_clean", "invoice_ts", "status", "is_canonical",
                  "gross", "return_value"]


def import_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read every record of the CSV export at ``path`` and apply the ledger rules; ``row_id`` is its place in the file.

    The records are stored first, so the text is parsed once however often the ledger rules read it.  A missing heading
    raises before anything is written.
    """
    records = read_invoice_csv(spark, path)
    stored = f"{work_dir(spark)}/csv-import-{uuid.uuid4().hex[:12]}"
    records.write.parquet(stored)
    return enrich(spark.read.parquet(stored)).select(*IMPORT_COLUMNS).withColumnRenamed("line_no", "row_id")
