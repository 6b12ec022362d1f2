"""Ordering helpers that keep large results distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_globally(df: DataFrame, order: list[Column], rank_name: str, limit: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in a total order, optionally keeping the first ``limit``.

    With a limit, Spark takes the top rows per partition before merging
    (``TakeOrderedAndProject``), so only ``limit`` rows per task reach the final
    sort. Without one, rows are range-partitioned on the order, numbered within
    each partition, and shifted by the sizes of the partitions before them; a
    window without partitioning would put every row in one task instead. The
    numbered rows are written once, since a second run of the same shuffle may
    draw other range boundaries.
    ``order`` must be total (end in a unique key) for the numbering to be stable.
    """
    if limit is not None:
        top = df.orderBy(*order).limit(limit)
        return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    parts = df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id())
    numbered = materialize(parts.withColumn("_n", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))))
    sizes = numbered.groupBy("_pid").agg(F.max("_n").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_offset")
    # one row per partition: a size bound known before the job runs
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.withColumn(rank_name, (F.col("_n") + F.col("_offset")).cast("int")).drop("_pid", "_n", "_offset")


def top_per_key(df: DataFrame, keys: list[str], order: list[Column], bound: int, rank_name: str = "rn") -> DataFrame:
    """Row number within each key, keeping rows numbered up to ``bound``.

    A ``row_number() <= literal`` filter lets Spark trim each key to ``bound``
    rows on the map side before the shuffle, so a hot key costs no more than a
    cold one downstream.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= bound)


def empty_like(spark, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """Put single-row aggregates side by side without a join.

    Each input holds exactly one row with its own column names; a union of them
    folded by ``first(ignorenulls)`` gives that one combined row.
    """
    out = one_row[0]
    for df in one_row[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.agg(*[F.first(c, ignorenulls=True).alias(c) for c in out.columns])


def attach_scalars(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to a small result.

    ``rows`` must be bounded (a top-k result): the two meet in one window over
    ``rows`` plus one, so no join is planned.
    """
    extra = [c for c in one_row.columns]
    both = rows.withColumn("_scalar_row", F.lit(False)).unionByName(
        one_row.withColumn("_scalar_row", F.lit(True)), allowMissingColumns=True
    )
    w = Window.partitionBy()
    for c in extra:
        both = both.withColumn(c, F.first(F.col(c), ignorenulls=True).over(w))
    return both.where(~F.col("_scalar_row")).drop("_scalar_row")


def computed_once(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns so that each is computed once a row, however often it is used later.

    Spark puts an expression in place of its name wherever a later filter or
    column uses it, and repeats costly ones that way. It doesn't look into the
    rows that a generator makes, here exactly one for each row.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    Used where one result feeds several branches of a plan: the branches read
    the written copy instead of recomputing it, and the plan (and its lineage)
    starts again from there, so a lost executor never replays the steps before
    it. The copy is columnar Parquet under ``spark.checkpoint.dir``.
    """
    import uuid

    from acctscope.session import work_dir

    spark = df.sparkSession
    path = f"{work_dir(spark)}/intermediate/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
