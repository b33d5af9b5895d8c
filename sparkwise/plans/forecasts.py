"""Day-ahead forecasts of station load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..operators.linear import ols_from_moments
from ..operators.moments import grouped_moments
from ..operators.ranking import positions
from ..operators.readings import clean_readings
from ..session import shared_dir
from ..sources.tables import read_table

LAGS = {"day_before": 24, "two_days_before": 48}
LEAST_TRAIN_HOURS = 30


def load_history(clean: DataFrame) -> DataFrame:
    """Hours with a known load and the same station's loads 24 and 48 hours earlier.

    An hour's load is sent on to the hours that need it, so one aggregation by
    station and hour finds all three.
    """
    known = clean.where("load_actual is not null").select("station_id", "utc_timestamp", "area_code", "load_actual")
    sent = F.array(*(F.struct(F.lit(hours).alias("lag"), (F.col("utc_timestamp") + F.expr(f"interval {hours} hours")).alias("hour")) for hours in (0, *LAGS.values())))
    moved = known.select("station_id", "area_code", "load_actual", F.inline(sent))
    of_lag = lambda column, hours: F.max(F.when(F.col("lag") == hours, F.col(column)))
    hours = moved.groupBy("station_id", F.col("hour").alias("utc_timestamp")).agg(
        of_lag("area_code", 0).alias("area_code"), of_lag("load_actual", 0).alias("load_actual"),
        *[of_lag("load_actual", hours).alias(name) for name, hours in LAGS.items()],
    )
    return hours.na.drop(subset=["load_actual", *LAGS])


def load_forecast_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of two day-ahead load forecasts by area: yesterday's load, and least squares on the last two days.

    The last fifth of each station's hours is held out; its forecasts are written.
    """
    history = load_history(clean_readings(read_table(spark, data_dir, "power_readings")))
    placed = positions(history, ["station_id"], ["utc_timestamp"])
    placed = placed.withColumn("is_test", F.col("_pos") > F.col("_n") - F.floor(F.col("_n") / 5)).drop("_pos", "_n").persist()
    moments = grouped_moments(placed.where("not is_test"), "area_code", [*LAGS, "load_actual"])
    fits = [
        (area, *(value for _, value in ols_from_moments(m, list(LAGS), "load_actual").terms())) for area, m in moments.items() if m.n >= LEAST_TRAIN_HOURS
    ]
    fitted = broadcast_if_small(spark.createDataFrame(fits, "area_code string, a double, b double, c double"))
    test = placed.where("is_test").join(fitted, "area_code", "left")
    linear = F.col("a") + F.col("b") * F.col("day_before") + F.col("c") * F.col("two_days_before")
    path = shared_dir(spark, "load-forecasts")
    test.select("station_id", "utc_timestamp", "area_code", "load_actual", F.col("day_before").alias("yesterday"), linear.alias("linear")).write.parquet(path)
    placed.unpersist()
    forecasts = spark.read.parquet(path).unpivot(["area_code", "load_actual"], ["yesterday", "linear"], "method", "forecast").where("forecast is not null")
    off = F.col("forecast") - F.col("load_actual")
    return forecasts.groupBy("area_code", "method").agg(F.count("*").alias("n_test"), F.avg(F.abs(off)).alias("mae"), F.sqrt(F.avg(off * off)).alias("rmse"))
