"""What moved from one month to the next: revenue by its causes, and the values of each column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType

from tripmart.functions import round_half_up
from tripmart.schemas import RAW_TRIPS

_MONEY = DecimalType(38, 12)

NUMBER_COLUMNS = [f.name for f in RAW_TRIPS.fields if isinstance(f.dataType, (IntegerType, DoubleType))]


def revenue_change_drivers(fact: DataFrame) -> DataFrame:
    """Each month's revenue change against the month before it, split into four parts that add up to it.

    ``calendar`` is the effect of more or fewer days, ``demand`` that of trips per day, ``price`` that
    of the mean total per trip in zones with trips in both months, and ``mix`` the rest: where trips
    start. The fact is read once and reduced to a row per month and zone; the windows see only those.
    """
    c = F.col
    # A trip lies in its file's month, so the day of the month tells dates apart.
    day = F.expr("shiftleft(1L, dayofmonth(pickup_date))")
    zones = (fact.groupBy("source_month", "pickup_zone_id")
             .agg(F.count(F.lit(1)).alias("trips"), F.sum(c("total_amount").try_cast(_MONEY)).alias("revenue"), F.bit_or(day).alias("days"))
             .withColumn("number", F.dense_rank().over(Window.orderBy("source_month")))
             .withColumn("mean", c("revenue").cast("double") / c("trips")))
    in_zone = Window.partitionBy("pickup_zone_id").orderBy("number")
    dearer = F.when(F.lag("number").over(in_zone) == c("number") - 1, c("trips") * (c("mean") - F.lag("mean").over(in_zone)))
    months = (zones.withColumn("dearer", dearer).groupBy("source_month")
              .agg(F.sum("trips").alias("n"), F.sum("revenue").cast("double").alias("r"), F.bit_count(F.bit_or("days")).alias("d"),
                   F.coalesce(F.sum("dearer"), F.lit(0.0)).alias("price")))
    in_order = Window.orderBy("source_month")
    parts = (months.withColumns({f"{name}0": F.lag(name).over(in_order) for name in ("n", "r", "d")}).where("n0 IS NOT NULL")
             .withColumn("revenue_change", c("r") - c("r0"))
             .withColumn("calendar", (c("d") - c("d0")) * c("r0") / c("d0"))
             .withColumn("demand", c("d") * (c("n") / c("d") - c("n0") / c("d0")) * c("r0") / c("n0"))
             .withColumn("mix", c("revenue_change") - c("calendar") - c("demand") - c("price")))
    return parts.select("source_month", *(round_half_up(name, 2).alias(name) for name in ("revenue_change", "calendar", "demand", "price", "mix")))


def column_values(raw: DataFrame) -> DataFrame:
    """How many raw trips of each month have each value, NULL included, in each number column."""
    cells = F.array(*(F.struct(F.lit(name).alias("column_name"), F.col(name).cast("double").alias("value")) for name in NUMBER_COLUMNS))
    return (raw.select("source_month", F.explode(cells).alias("cell")).groupBy("source_month", "cell.column_name", "cell.value")
            .agg(F.count(F.lit(1)).alias("rows")))


def monthly_column_drift(values: DataFrame) -> DataFrame:
    """Per month and column, the share of NULLs and the greatest gap between its distribution and the month before's.

    ``values`` is :func:`column_values`, stored, as it is read several times. The gap is the two-sample
    Kolmogorov-Smirnov distance: 0 for equal distributions, 1 if all values moved past all earlier ones,
    NULL if a month has only NULLs. Rows are counted up to each whole number first and
    then within it, so that no task orders all values of a column.
    """
    c = F.col
    pairs = (values.select("source_month").distinct().withColumn("before", F.lag("source_month").over(Window.orderBy("source_month")))
             .where("before IS NOT NULL").select(c("source_month").alias("month"), F.explode(F.array(
                 F.struct("source_month", F.lit(True).alias("later")), F.struct(c("before").alias("source_month"), F.lit(False).alias("later")))).alias("side"))
             .select("month", "side.*"))
    key = ["month", "column_name"]
    count = lambda condition, name: F.coalesce(F.sum(F.when(condition, c("rows"))), F.lit(0)).alias(name)
    compared = (values.join(pairs, "source_month").groupBy(*key, F.floor("value").alias("whole"), "value")
                .agg(count(c("later"), "now"), count(~c("later"), "then")))
    wholes = compared.groupBy(*key, "whole").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    filled = wholes.where("whole IS NOT NULL")
    earlier = Window.partitionBy(*key).orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    below = filled.select(*key, "whole", *(F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_below") for s in ("now", "then")),
                          *(F.sum(s).over(Window.partitionBy(*key)).alias(f"{s}_all") for s in ("now", "then")))
    within = Window.partitionBy(*key, "whole").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda s: F.try_divide(c(f"{s}_below") + c(f"{s}_so_far"), c(f"{s}_all"))
    gaps = (compared.where("value IS NOT NULL").withColumns({f"{s}_so_far": F.sum(s).over(within) for s in ("now", "then")})
            .join(below, [*key, "whole"]).groupBy(*key).agg(F.max(F.abs(share("now") - share("then"))).alias("shift")))
    null_share = lambda s: F.sum(F.when(c("whole").isNull(), c(s)).otherwise(0)) / F.sum(s)
    nulls = wholes.groupBy(*key).agg(null_share("now").alias("null_share"), null_share("then").alias("null_share_before"))
    return nulls.join(gaps, key, "left").select(c("month").alias("source_month"), "column_name", "null_share", "null_share_before", "shift")
