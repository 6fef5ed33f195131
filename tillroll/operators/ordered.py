"""Order-dependent operators that stay distributed under skew.

Spark windows put a whole partition-by group into one task, and a window with no
partition key puts the whole table into one task.  The operators here split a
group into bounded buckets first and carry offsets between buckets, so one hot
group (or the global order) never lands on a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import written


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


#: Rows of one group that a single task may rank.
HOT_GROUP_ROWS = 1 << 20


def _hash_bits(row_hash: Column) -> tuple[Column, Column]:
    """One of 2^20 words for a 64-bit hash, and two bits in it."""
    bit = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(row_hash, n).bitwiseAND(63).cast("int")) for n in (0, 6)]
    return F.shiftrightunsigned(row_hash, 44), bit[0].bitwiseOR(bit[1])


def likely_matches(rows: DataFrame, others: DataFrame, key_cols: list[str]) -> DataFrame:
    """Rows whose keys are probably among those of ``others``; none that are is left out.

    For joins in which few of many rows find a partner: the rest is dropped in place, by a table of at most 2^20 words
    with the bits of the other keys' hashes, and is not shuffled.
    """
    word, bits = _hash_bits(F.col("__hash"))
    words = written(others.select(F.xxhash64(*key_cols).alias("__hash")).groupBy(word.alias("__word")).agg(F.bit_or(bits).alias("__bits")))
    hashed = rows.withColumn("__hash", F.xxhash64(*key_cols)).withColumns({"__word": word, "__own": bits})
    return hashed.join(F.broadcast(words), "__word").where(F.col("__bits").bitwiseAND(F.col("__own")) == F.col("__own")).select(*rows.columns)


def rank_within_groups(df: DataFrame, key_cols: list[str], order_cols: list[str],
                       bucket_cols: list[Column], size_col: str = "group_size",
                       rank_col: str = "group_rank", hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Add the size of each row's group and its 1-based position in ``order_cols`` order.

    Groups compare keys as raw values, null equal to null; ``order_cols`` must be
    a unique key of the rows.  Rows without a like stay where they are, so a table
    with few copies is not shuffled:

    1. hashes of the keys are counted, and the repeated ones set bits in a table of
       at most 2^20 words, which every task gets;
    2. a row whose bits are not set is alone in its group;
    3. the others, among them a few that are alone, are ranked by their keys.

    The table of bits is stored first, so that the shuffled hashes are gone before any row is written.

    Groups of over ``hot_rows`` rows are ranked in pieces: ``bucket_cols`` cut the order
    into consecutive ranges (for example ``floor(line_no / 2^20)``).
    """
    word, bits = _hash_bits(F.col("__hash"))
    hashed = df.withColumn("__hash", F.xxhash64(*key_cols))
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > 1)
    words = repeated.groupBy(word.alias("__word")).agg(F.bit_or(bits).alias("__bits"), (F.max("__rows") > hot_rows).alias("__hot"))
    words = written(words)
    rows = hashed.withColumns({"__word": word, "__own": bits}).join(F.broadcast(words), "__word", "left")
    alike = F.coalesce(F.col("__bits").bitwiseAND(F.col("__own")) == F.col("__own"), F.lit(False))

    alone = rows.where(~alike).select(*df.columns, F.lit(1).cast("bigint").alias(size_col), F.lit(1).alias(rank_col))
    group = Window.partitionBy(*key_cols)
    ranked = rows.where(alike & ~F.col("__hot")).select(*df.columns).select(
        "*", F.count(F.lit(1)).over(group).alias(size_col), F.row_number().over(group.orderBy(*order_cols)).alias(rank_col))
    hot = _rank_in_pieces(rows.where(alike & F.col("__hot")).select(*df.columns), key_cols, order_cols, bucket_cols, size_col, rank_col)
    return alone.unionByName(ranked).unionByName(hot)


def _rank_in_pieces(df: DataFrame, key_cols: list[str], order_cols: list[str], bucket_cols: list[Column],
                    size_col: str, rank_col: str) -> DataFrame:
    """Sizes and ranks of groups too large for one task.

    Rows are ranked inside (group, bucket), each bucket adds the row count of the earlier buckets of its
    group, and the resulting (order key, rank) table is joined back to the rows.
    """
    sizes = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(size_col))
    left, right = df.alias("_rows"), sizes.alias("_sizes")
    sized = left.join(right, _null_safe_on(left, right, key_cols)).select("_rows.*", f"_sizes.{size_col}")

    bucket_names = [f"__bucket{i}" for i in range(len(bucket_cols))]
    multi = df.select(*key_cols, *order_cols)
    for name, expr in zip(bucket_names, bucket_cols):
        multi = multi.withColumn(name, expr)
    piece = Window.partitionBy(*key_cols, *bucket_names)
    multi = (multi
             .withColumn("__piece_rank", F.row_number().over(piece.orderBy(*order_cols)))
             .withColumn("__piece_rows", F.count(F.lit(1)).over(piece)))
    pieces = multi.where(F.col("__piece_rank") == 1).select(*key_cols, *bucket_names, "__piece_rows")
    earlier = (Window.partitionBy(*key_cols).orderBy(*bucket_names)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = pieces.withColumn("__offset", F.coalesce(F.sum("__piece_rows").over(earlier), F.lit(0)))
    ml, mr = multi.alias("_m"), offsets.alias("_o")
    ranks = (ml.join(mr, _null_safe_on(ml, mr, key_cols + bucket_names), "inner")
             .select(*[F.col(f"_m.{c}") for c in order_cols],
                     (F.col("_m.__piece_rank") + F.col("_o.__offset")).cast("int").alias(rank_col)))
    return sized.join(ranks, order_cols)


def global_rank(df: DataFrame, order_cols: list[Column], value_col: str | None = None,
                rank_col: str = "global_rank", running_col: str = "running_total",
                partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, plus an optional running sum.

    Instead of a window over the whole table (which Spark runs in one task), the
    rows are range-partitioned by the order, ranked inside each range, and each
    range adds the row count and value sum of the ranges before it.  The per-range
    totals are one row per partition, so the only data that meets in one place is
    that small table.  ``order_cols`` must make the order total (add a key column
    as tie-break).
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id())
    # Partition ids are only stable for one physical plan: store the rows here so the
    # per-partition totals and the rows read the same partitioning.
    ranged = written(ranged)
    local = Window.partitionBy("_part").orderBy(*order_cols)
    ranged = ranged.withColumn("_local_rank", F.row_number().over(local))
    aggs = [F.count(F.lit(1)).alias("_part_rows")]
    if value_col:
        ranged = ranged.withColumn("_local_sum", F.sum(value_col).over(
            local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        aggs.append(F.sum(value_col).alias("_part_sum"))
    totals = ranged.groupBy("_part").agg(*aggs)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_rows_before", F.coalesce(F.sum("_part_rows").over(before), F.lit(0)))
    if value_col:
        totals = totals.withColumn("_sum_before", F.coalesce(F.sum("_part_sum").over(before),
                                                             F.lit(0).cast(df.schema[value_col].dataType)))
    totals = totals.drop("_part_rows", "_part_sum")
    # one row per partition: a bounded table, safe to broadcast
    out = ranged.join(F.broadcast(totals), "_part")
    out = out.withColumn(rank_col, (F.col("_local_rank") + F.col("_rows_before")).cast("bigint"))
    if value_col:
        out = out.withColumn(running_col, F.col("_local_sum") + F.col("_sum_before"))
    return out.drop("_part", "_local_rank", "_rows_before", "_local_sum", "_sum_before")


def first_n_per_group(df: DataFrame, group_cols: list[str], order_col: str, n: int,
                      bucket_rows: int = 1 << 16) -> DataFrame:
    """Rows with the ``n`` smallest ``order_col`` (a unique long) per group.

    A group may hold most of the table, so no window sees a whole group:
    rows are counted per (group, order bucket); buckets fully inside the first
    ``n`` are kept whole, and only the one boundary bucket per group is ranked.
    """
    bucketed = df.withColumn("_nb", F.floor(F.col(order_col) / F.lit(bucket_rows)))
    counts = bucketed.groupBy(*group_cols, "_nb").agg(F.count(F.lit(1)).alias("_bn"))
    running = Window.partitionBy(*group_cols).orderBy("_nb").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_bn").over(running), F.lit(0)))
    counts = counts.where(F.col("_before") < n).select(*group_cols, "_nb", "_before")
    left, right = bucketed.alias("_rows"), counts.alias("_counts")
    kept = left.join(right, _null_safe_on(left, right, [*group_cols, "_nb"])).select(
        "_rows.*", F.col("_counts._before"))
    local = Window.partitionBy(*group_cols, "_nb").orderBy(order_col)
    kept = kept.withColumn("_r", F.row_number().over(local))
    return kept.where(F.col("_r") + F.col("_before") <= n).drop("_nb", "_before", "_r")
