"""Lineage cuts in the shared work folder, and documents dealt out in ``doc_id`` order."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.session import ship_package, work_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FILES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    Later steps survive lost executors without repeating the work before, and the shuffle
    files behind the table are released as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}/{name}"
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FILES[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once all that was derived from it is stored too."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_FILES.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a table of ``data_dir``; the package is made known to Python workers."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns)


def range_starts(docs: DataFrame, ranges: int) -> list[int]:
    """First ``doc_id`` of each of up to ``ranges`` runs with about equally many documents.

    Only one number per run reaches the driver.
    """
    shares = [i / ranges for i in range(1, ranges)]
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 100 * ranges) if shares else F.lit(None)).first()
    if found is None or found[0] is None:
        return []
    return sorted({found[0], *(found[1] or [])})


def in_order(docs: DataFrame, starts: list[int], ahead: bool = False) -> DataFrame:
    """Documents with one partition for each run of ``doc_id``, ascending within it.

    The column ``part`` holds the partition.  With ``ahead``, each partition ends with a copy of the
    first document of the next one (of the first partition, for the last), where ``ahead`` is true.
    """
    if not starts:
        return docs.withColumns({"part": F.lit(0), "ahead": F.lit(False)})
    edges = np.array(starts)

    @F.pandas_udf("int")
    def part_of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in parts:
            yield pd.Series(np.searchsorted(edges, ids.to_numpy(), "right") - 1)

    rows = docs.withColumns({"part": part_of("doc_id"), "ahead": F.lit(False)})
    if ahead:
        before = F.pmod(F.col("part") - 1, F.lit(len(starts)))
        copies = docs.where(F.col("doc_id").isin(starts)).withColumn("part", part_of("doc_id"))
        rows = rows.unionByName(copies.withColumns({"part": before.cast("int"), "ahead": F.lit(True)}))
    return rows.repartitionById(len(starts), F.col("part")).sortWithinPartitions("ahead", "doc_id")
