"""The shared inputs of the jobs follow the data."""

import shutil

from tillroll.plans.context import context


def test_changed_data_is_noticed(spark, small_dir, tmp_path):
    for table in ("invoice_lines", "segment_centroids", "feature_scaling"):
        shutil.copyfile(f"{small_dir}/{table}.parquet", f"{tmp_path}/{table}.parquet")
    before = context(spark, str(tmp_path))
    assert context(spark, f"{tmp_path}/") is before
    spark.read.parquet(f"{small_dir}/feature_scaling.parquet").limit(2).toPandas().to_parquet(
        f"{tmp_path}/new.parquet")
    shutil.copyfile(f"{tmp_path}/new.parquet", f"{tmp_path}/feature_scaling.parquet")
    assert context(spark, str(tmp_path)) is not before


def test_stored_ledger_holds_nothing_that_a_row_tells(spark, small_dir):
    lines = context(spark, small_dir)
    folder = lines.enriched().inputFiles()[0].rsplit("/", 1)[0]
    assert set(spark.read.parquet(folder).columns) - set(lines.table("invoice_lines").columns) == {
        "group_size", "is_duplicate", "duplicate_rank", "is_canonical", "is_merchandise", "invoice_ts"}
