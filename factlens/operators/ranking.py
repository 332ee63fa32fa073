"""Cohort ranking and tie-aware top/bottom lists.

Both helpers avoid sorting a whole cohort inside one task:

* ``value_ranks`` ranks the *distinct values* of each cohort (a pre-aggregated,
  much smaller table) and joins the ranks back, so a cohort holding a third of
  all rows is spread over many tasks. Cohorts with many values are ranked band by
  band; only the bands' sizes, a few thousand rows, are then added up as a whole.
* ``top_bottom`` deals each cohort to parts, keeps both ends of every part in
  one pass, and ranks what is left. Opposite-end ranks of the kept rows are
  derived from counts instead of a full ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factlens.session import checkpointed


#: Bands per factor e of a value. A band of whole numbers around v has v / 512 values at most.
BANDS = 512


def _band(value: Column) -> Column:
    """A number that never falls as ``value`` grows, and that neighbouring values share."""
    v = value.cast("double")
    return F.when(F.isnan(v), F.lit(float("inf"))).otherwise(F.signum(v) * F.floor(F.log1p(F.abs(v)) * BANDS))


def _band_starts(distinct: DataFrame) -> DataFrame:
    """``distinct`` values with what stands above their band and the totals of their cohort."""
    bands = distinct.groupBy("_cohort", "_band").agg(
        F.count(F.lit(1)).alias("_values"), F.sum("_n").alias("_rows"), F.min("_value").alias("_low"), F.max("_value").alias("_high"))
    whole = Window.partitionBy("_cohort")
    above = whole.orderBy(F.col("_band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return distinct.join(bands.select(
        "_cohort", "_band", F.coalesce(F.sum("_values").over(above), F.lit(0)).alias("_values_above"),
        F.coalesce(F.sum("_rows").over(above), F.lit(0)).alias("_rows_above"), F.sum("_rows").over(whole).alias("_count"),
        F.min("_low").over(whole).alias("_min"), F.max("_high").over(whole).alias("_max")), ["_cohort", "_band"])


def value_ranks(df: DataFrame, cohort: Sequence[str], value: str, *, dense: str | None = "dense_rank",
                rank: str | None = None, count: str | None = None, min_value: str | None = None,
                max_value: str | None = None, value_count: str | None = None, many_values: bool = False) -> DataFrame:
    """Attach ranks (by the number ``value`` descending) and cohort statistics to every row.

    Rows with a NULL value are dropped; NULL in a cohort key is a cohort of its own. ``dense`` -> dense rank, ``rank`` ->
    rank with gaps, ``count`` -> rows in the cohort, ``min_value``/``max_value``
    -> cohort extremes, ``value_count`` -> rows sharing the row's value.

    A cohort's different values are sorted by one task. Where their number grows
    with the data, as that of prices or vote counts does, set ``many_values``: they
    are then sorted band by band, in a few more steps.
    """
    cohort = list(cohort)
    rows = df.where(F.col(value).isNotNull())
    # The key is a struct, in which NULL equals NULL.
    distinct = (rows.groupBy(*cohort, value).agg(F.count(F.lit(1)).alias("_n"))
                .select(F.struct(*cohort).alias("_cohort"), F.col(value).alias("_value"), "_n"))
    if many_values:
        placed, part = _band_starts(distinct.withColumn("_band", _band(F.col("_value")))), ["_cohort", "_band"]
    else:
        whole, part = Window.partitionBy("_cohort"), ["_cohort"]
        totals = {"_count": F.sum("_n").over(whole), "_min": F.min("_value").over(whole), "_max": F.max("_value").over(whole)}
        placed = distinct.withColumns({"_values_above": F.lit(0), "_rows_above": F.lit(0)} | totals)
    down = Window.partitionBy(*part).orderBy(F.col("_value").desc())
    before = F.coalesce(F.sum("_n").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = {dense: (F.col("_values_above") + F.dense_rank().over(down)).cast("int"),
              rank: (F.col("_rows_above") + before + 1).cast("int"), count: F.col("_count").cast("bigint"),
              min_value: F.col("_min"), max_value: F.col("_max"), value_count: F.col("_n").cast("bigint")}
    added = {name: column for name, column in wanted.items() if name}
    ranks = placed.select("_cohort", "_value", *[c.alias(n) for n, c in added.items()])
    payload = [c for c in rows.columns if c not in (*cohort, value)]
    return rows.join(ranks, (F.struct(*cohort) == F.col("_cohort")) & (F.col(value) == F.col("_value"))) \
        .select(*cohort, value, *payload, *added)


#: Parts that a cohort is dealt to before its ends are ranked.
PARTS = 32


def top_bottom(df: DataFrame, cohort: Sequence[str], value: str, k: int, keys: Sequence[str],
               count_col: str | None = "objects_count") -> DataFrame:
    """Top and bottom ``k`` rows of each cohort by ``value``, ties included.

    ``top_rank`` is ``rank()`` by value descending and ``bottom_rank`` by value
    ascending (ties share a rank and skip). A row is kept when either rank is
    at most k; ``top_bottom`` is ``TOP`` when ``top_rank <= k``. NULL values are
    dropped first; ``objects_count`` is the number of ranked rows per cohort.
    ``keys`` identify a row inside its cohort (NULL keys are allowed).
    """
    cohort = list(cohort)
    columns = [*cohort, *keys, *(c for c in df.columns if c not in {*cohort, *keys})]
    frame = (Window.unboundedPreceding, Window.currentRow)

    def ends(by: Sequence[str]):
        return (Window.partitionBy(*by).orderBy(F.col(value).desc()), Window.partitionBy(*by).orderBy(F.col(value).asc()))

    # Each part keeps the ends of its own rows; one of them carries the part's size.
    down, up = ends([*cohort, "_part"])
    dealt = df.where(F.col(value).isNotNull()).withColumn("_part", F.pmod(F.xxhash64(*keys), F.lit(PARTS)))
    left = (dealt.select("*", F.rank().over(down).alias("_top"), F.row_number().over(down).alias("_row"),
                         F.count(F.lit(1)).over(Window.partitionBy(*cohort, "_part")).alias("_n"),
                         F.rank().over(up).alias("_bottom"))
            .where((F.col("_top") <= k) | (F.col("_bottom") <= k)))
    # What is left holds both ends of the whole cohort, so ranks counted from the near end are right.
    down, up = ends(cohort)
    one = F.lit(1)
    ranked = left.select(*columns, F.rank().over(down).alias("_top"), F.count(one).over(down.rangeBetween(*frame)).alias("_ge"),
                         F.sum(F.when(F.col("_row") == 1, F.col("_n"))).over(Window.partitionBy(*cohort)).alias("_size"),
                         F.rank().over(up).alias("_bottom"), F.count(one).over(up.rangeBetween(*frame)).alias("_le")) \
        .where((F.col("_top") <= k) | (F.col("_bottom") <= k))
    top = F.when(F.col("_top") <= k, F.col("_top")).otherwise(F.col("_size") - F.col("_le") + 1).cast("int")
    bottom = F.when(F.col("_bottom") <= k, F.col("_bottom")).otherwise(F.col("_size") - F.col("_ge") + 1).cast("int")
    return ranked.select(*columns, top.alias("top_rank"), bottom.alias("bottom_rank"),
                         F.when(F.col("_top") <= k, "TOP").otherwise("BOTTOM").alias("top_bottom"),
                         *([F.col("_size").alias(count_col)] if count_col else []))


def ordered_position(df: DataFrame, order: Sequence[str], position: str = "position",
                     size: str | None = None) -> DataFrame:
    """0-based position of every row in a total order, without a one-task sort.

    Rows are range-partitioned and sorted within partitions; the generated id
    carries the partition number (upper bits) and the row's place inside it
    (lower 33 bits). The position is the row's place plus the row counts of
    all earlier partitions; those counts are one row per partition, a table
    bounded by the partition count, so it is broadcast. ``order`` must make
    the order total (add key columns as tie-breaks). ``size`` adds the total
    row count.
    """
    order = list(order)
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_rows.withColumn("_id", F.monotonically_increasing_id()) \
        .withColumn("_part", F.shiftright(F.col("_id"), 33)) \
        .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    tagged = checkpointed(tagged)  # counts and rows must see one and the same partitioning
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_cnt").over(Window.partitionBy()).alias("_total"))
    out = tagged.join(F.broadcast(offsets), on="_part", how="inner") \
        .withColumn(position, (F.col("_offset") + F.col("_local")).cast("bigint"))
    if size:
        out = out.withColumn(size, F.col("_total").cast("bigint"))
    return out.drop("_id", "_part", "_local", "_offset", "_cnt", "_total")
