"""Shared inputs of the ledger jobs over one data folder.

The enriched ledger feeds every analysis.  Its duplicate marks and parsed times are
found once per session and data folder and written with the source columns as Parquet
under the session's shared work folder, which takes about the room of the source.  The
other columns follow from a row alone: each job works out those that it reads.  The
customer table and the neighbour table are materialised whole.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.operators import affinity, ledger as ledger_ops, rfm as rfm_ops
from tillroll.operators.segments import SegmentModel, customer_segments
from tillroll.session import work_dir, write_released
from tillroll.sources.tables import read_invoice_lines, read_table, table_path

_CONTEXTS: dict[tuple[int, str, str], "LedgerContext"] = {}


def _stamp(spark: SparkSession, data_dir: str) -> str:
    """Number, size and latest change of the files behind the ledger and the segment model, on any file system.

    Spark lists the files; their rows are not read.
    """
    paths = [table_path(data_dir, table) for table in ("invoice_lines", "segment_centroids", "feature_scaling")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    seen = files.agg(F.count("*"), F.sum("length"), F.max("modificationTime"), F.sum(F.xxhash64("path", "modificationTime").cast("decimal(38,0)")))
    return str(tuple(seen.first()))


def context(spark: SparkSession, data_dir: str) -> "LedgerContext":
    """The cached context of this session for ``data_dir``."""
    stamp = _stamp(spark, data_dir)
    key = (id(spark), data_dir.rstrip("/"), stamp)
    ctx = _CONTEXTS.get(key)
    if ctx is None:
        ctx = LedgerContext(spark, data_dir, stamp=stamp)
        _CONTEXTS[key] = ctx
    return ctx


class LedgerContext:
    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = True, stamp: str = ""):
        self.spark = spark
        self.data_dir = data_dir
        self.materialize = materialize
        self.stamp = stamp
        self._frames: dict[str, DataFrame] = {}
        self._model: SegmentModel | None = None
        self._run_dir: str | None = None

    # ------------------------------------------------------------ helpers
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def run_dir(self) -> str:
        if self._run_dir is None:
            self._run_dir = f"{work_dir(self.spark)}/tillroll-{uuid.uuid4().hex[:12]}"
        return self._run_dir

    def lasting_dir(self, name: str) -> str:
        """A folder that every session finds again for the same data, in the same version."""
        known = hashlib.sha256(f"{self.data_dir.rstrip('/')} {self.stamp}".encode()).hexdigest()[:16]
        return f"{work_dir(self.spark)}/tillroll-{name}-{known}"

    def _stored(self, name: str, build) -> DataFrame:
        if name not in self._frames:
            df = build()
            if self.materialize:
                path = f"{self.run_dir()}/{name}"
                write_released(df, path)
                df = self.spark.read.parquet(path)
            self._frames[name] = df
        return self._frames[name]

    # ------------------------------------------------------------ inputs
    def model(self) -> SegmentModel:
        if self._model is None:
            self._model = SegmentModel.from_tables(self.table("feature_scaling"), self.table("segment_centroids"))
        return self._model

    def marked(self) -> DataFrame:
        """Source lines with their duplicate marks, parsed times and merchandise flag."""
        return self._stored("ledger_marked", lambda: ledger_ops.marked_lines(read_invoice_lines(self.spark, self.data_dir)))

    def enriched(self) -> DataFrame:
        """Ledger without the segment tag."""
        return ledger_ops.described(self.marked())

    def rfm(self) -> DataFrame:
        return self._stored("rfm_customers", lambda: rfm_ops.build_rfm(self.enriched()))

    def rfm_segments(self) -> DataFrame:
        return customer_segments(self.rfm(), self.model())

    def ledger(self) -> DataFrame:
        """Full ledger including customer_segment.

        Not stored separately: it is the stored ledger joined with the (much
        smaller, stored) customer table on customer_key.
        """
        return self.tagged(self.enriched())

    def tagged(self, lines: DataFrame) -> DataFrame:
        """Enriched ledger lines with their customer's segment."""
        return ledger_ops.tag_segments(lines, self.rfm_segments().select("customer_key", "segment"))

    def neighbors(self) -> DataFrame:
        return self._stored("product_neighbors", lambda: affinity.product_neighbors(self.enriched()))
