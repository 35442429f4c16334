"""Least-squares model of hourly demand on weather and time of week."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

WEATHER_TERMS = ["temperature_c", "precipitation_mm", "snowfall_cm", "wind_speed_kmh"]


def hourly_model_rows(fact: DataFrame, weather: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per pickup hour with trips and complete weather: trips, measures, time-of-week slot.

    ``slot`` numbers the (day type, hour of day) pairs 0 to 47, weekday hours first.
    """
    hourly = fact.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("trips"))
    complete = weather
    for term in WEATHER_TERMS:
        complete = complete.where(F.col(term).isNotNull())
    joined = hourly.join(complete.select("weather_hour", *WEATHER_TERMS),
                         F.col("pickup_hour") == F.col("weather_hour"), "inner")
    joined = joined.withColumn("_day", F.to_date("pickup_hour"))
    joined = joined.join(F.broadcast(dates.select("date_id", "is_weekend")),
                         F.col("_day") == F.col("date_id"), "inner")
    slot = F.col("is_weekend").cast("int") * 24 + F.hour("pickup_hour")
    return joined.select(F.col("trips").cast("double").alias("trips"), *WEATHER_TERMS, slot.alias("slot"))


def weather_demand_regression(rows: DataFrame) -> DataFrame:
    """Ordinary least squares of hourly trips on weather and a time-of-week indicator set.

    Features are the four weather measures and one indicator per slot except
    slot 0 (weekday midnight), with an intercept. Spark ML solves the normal
    equations from distributed sums of products, so only the small feature
    cross-product matrix reaches the driver. Returns one row per weather term.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    indicators = [F.when(F.col("slot") == s, 1.0).otherwise(0.0).alias(f"_slot_{s}") for s in range(1, 48)]
    data = rows.select("trips", *WEATHER_TERMS, *indicators)
    features = WEATHER_TERMS + [f"_slot_{s}" for s in range(1, 48)]
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(data)
    model = LinearRegression(featuresCol="features", labelCol="trips", fitIntercept=True,
                             regParam=0.0, elasticNetParam=0.0, standardization=False,
                             solver="normal").fit(assembled)
    hours = model.summary.numInstances
    spark = rows.sparkSession
    coefficients = [(term, float(model.coefficients[i]), int(hours)) for i, term in enumerate(WEATHER_TERMS)]
    return spark.createDataFrame(coefficients, "term string, coefficient double, hours bigint")
