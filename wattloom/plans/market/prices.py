"""Day-ahead spot prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.times import utc_to_local
from wattloom.sources.tables import read_table
from wattloom.sources.uploads import SPOT_PRICES, get_latest_measures

# First and last local hour (inclusive) of the peak-load product, which covers Monday to Friday.
PEAK_HOURS = (8, 19)


def summarize_daily_prices(prices: DataFrame) -> DataFrame:
    """Aggregate spot prices from ``get_latest_measures`` per area and local day."""
    local_time = F.col("local_time")
    is_peak = F.hour(local_time).between(*PEAK_HOURS) & (F.weekday(local_time) < 5)
    return (
        prices.filter("measure is not null")
        .withColumn("local_time", utc_to_local(F.col("time")))
        .groupBy(
            F.col("name").alias("area"), local_time.cast("date").alias("local_day")
        )
        .agg(
            F.count("*").alias("n_prices"),
            F.avg("measure").alias("base_price"),
            F.avg(F.when(is_peak, F.col("measure"))).alias("peak_price"),
            F.min("measure").alias("min_price"),
            F.max("measure").alias("max_price"),
            F.count_if(F.col("measure") < 0).alias("n_negative"),
        )
    )


def spot_price_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report base, peak, min and max price and negative-price count per area and local day, from the latest uploads."""
    return summarize_daily_prices(
        get_latest_measures(read_table(spark, data_dir, "source_files"), SPOT_PRICES)
    )
