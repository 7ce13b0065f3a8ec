"""Congestion rent: hourly income from the capacity sold on each border."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.defaults import AS_OF
from wattloom.errors import require_no_violations
from wattloom.functions.codes import reverse_corridor
from wattloom.functions.numbers import round_half_even, total
from wattloom.functions.times import (
    HOUR,
    ISO_MINUTES,
    list_closed_months,
    date_array_lit,
    format_time,
    intervals_between,
)
from wattloom.operators.aggregates import monthly_mean, year_end_value
from wattloom.operators.partitioning import repartition_across_tasks
from wattloom.plans.market.auctions import (
    FIRST_DELIVERY_DATE,
    select_first_usable_polls,
    get_distinct_borders,
    months_in_period,
)
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.tables import read_table
from wattloom.workspace import checkpoint, resolve_job_folder

# The four auctions that determine a border's hourly rent, as column prefix -> (horizon, direction).
AUCTION_LEGS = {
    "month_exp": ("monthly", "export"),
    "month_imp": ("monthly", "import"),
    "year_exp": ("yearly", "export"),
    "year_imp": ("yearly", "import"),
}
RATE_COLUMNS = ["rate_year_end", "rate_mean"]
SPAN_COLUMNS = ["border", "month_start", "first_hour", "n_hours"]


def build_monthly_terms(
    auctions: DataFrame, rates: DataFrame, borders: DataFrame, months: list[date]
) -> DataFrame:
    """Build one row per border and month with the rent inputs: four auction structs and two exchange rates.

    Borders are named by their export direction. All joins happen here, at monthly grain, where there are about 700
    times fewer rows than in the hourly result.
    """
    last_month = F.add_months("delivery_start", months_in_period() - 1)
    delivery_months = F.filter(
        date_array_lit(months),
        lambda month: month.between(F.col("delivery_start"), last_month),
    )
    border_by_direction = F.create_map(
        F.lit("export"),
        "corridor",
        F.lit("import"),
        reverse_corridor(F.col("corridor")),
    )
    offers = (
        select_first_usable_polls(auctions)
        .withColumn("month_start", F.explode(delivery_months))
        .select("*", F.explode(border_by_direction).alias("direction", "border"))
    )
    offer = F.struct(
        "capacity", "price", "reduced_capacity", "reduced_from", "reduced_through"
    )
    legs = offers.groupBy("border", "month_start").agg(
        *(
            F.max(
                F.when(
                    (F.col("horizon") == horizon) & (F.col("direction") == direction),
                    offer,
                )
            ).alias(leg)
            for leg, (horizon, direction) in AUCTION_LEGS.items()
        )
    )

    # Safe to broadcast: one row per calendar month or year, regardless of the number of quotes.
    mean_rates = monthly_mean(rates, "rate_date", "eur").withColumnRenamed(
        "eur", "rate_mean"
    )
    year_end_rates = year_end_value(rates, "rate_date", "eur").withColumnRenamed(
        "eur", "rate_year_end"
    )
    return (
        borders.withColumn("month_start", F.explode(date_array_lit(months)))
        .join(legs, ["border", "month_start"], "left")
        .join(F.broadcast(mean_rates), "month_start", "left")
        .join(
            F.broadcast(year_end_rates),
            F.year("month_start") - 1 == F.col("year"),
            "left",
        )
        .select("border", "month_start", *AUCTION_LEGS, *RATE_COLUMNS)
    )


def compute_rent_spans(terms: DataFrame) -> DataFrame:
    """Split the output of ``build_monthly_terms`` into spans of constant rent and compute their per-hour values.

    Within a month, values change only when a maintenance window starts or ends, so there are at most nine spans. A
    span starts ``first_hour`` hours into its month and lasts ``n_hours``.
    """
    hours_in_month = 24 * F.day(F.last_day("month_start"))
    change_points = [F.lit(0), hours_in_month]
    for offer in map(F.col, AUCTION_LEGS):
        change_points += [
            _hour_of_month(offer["reduced_from"]),
            _hour_of_month(offer["reduced_through"]) + 1,
        ]
    boundaries = F.sort_array(
        F.array_distinct(
            F.filter(
                F.array(*change_points), lambda hour: hour.between(0, hours_in_month)
            )
        )
    )
    spans = (
        terms.withColumn("cuts", boundaries)
        .select("*", F.posexplode_outer("cuts").alias("index", "first_hour"))
        .withColumn("n_hours", F.get("cuts", F.col("index") + 1) - F.col("first_hour"))
        .filter("n_hours is not null")
    )

    leg_cols = {}
    for leg in AUCTION_LEGS:
        offer = F.col(leg)
        is_reduced = _hour_to_timestamp(F.col("first_hour")).between(
            offer["reduced_from"], offer["reduced_through"]
        )
        leg_cols[f"{leg}_cap"] = F.when(
            is_reduced, offer["reduced_capacity"]
        ).otherwise(offer["capacity"])
        leg_cols[f"{leg}_price"] = offer["price"]

    rent_eur = spans.withColumns(leg_cols).selectExpr(
        *SPAN_COLUMNS,
        *leg_cols,
        "-(month_exp_cap + year_exp_cap) as export_capacity",
        "month_imp_cap + year_imp_cap as import_capacity",
        *RATE_COLUMNS,
        "month_exp_cap * month_exp_price + month_imp_cap * month_imp_price as monthly_rent_eur",
        "year_exp_cap * year_exp_price + year_imp_cap * year_imp_price as yearly_rent_eur",
    )
    return rent_eur.withColumns(
        {
            "monthly_rent_dkk": convert_currency(
                F.col("monthly_rent_eur"), F.col("rate_mean")
            ),
            "yearly_rent_dkk": convert_currency(
                F.col("yearly_rent_eur"), F.col("rate_year_end")
            ),
        }
    )


def expand_to_hourly_rent(spans: DataFrame) -> DataFrame:
    """Explode the output of ``compute_rent_spans`` into one row per border and UTC hour."""
    hourly = spans.withColumn(
        "hour", F.explode(F.expr("sequence(first_hour, first_hour + n_hours - 1)"))
    )
    return hourly.select(
        "border",
        _hour_to_timestamp(F.col("hour")).alias("hour_utc"),
        *spans.drop(*SPAN_COLUMNS).columns,
    )


def _hour_of_month(timestamp: Column) -> Column:
    return intervals_between(
        F.col("month_start").cast("timestamp_ntz"), timestamp, HOUR
    )


def _hour_to_timestamp(hour: Column) -> Column:
    return F.col("month_start").cast("timestamp_ntz") + F.lit(HOUR) * hour


def convert_currency(amount: Column, rate: Column) -> Column:
    """Convert an amount at an exchange rate quoted per 100 units, rounding to two decimal places."""
    return round_half_even(amount * rate / 100)


def build_monthly_statement(spans: DataFrame) -> DataFrame:
    """Aggregate rent spans per border and month, with a count of incomplete hours and a year-to-date total."""

    def sum_over_hours(hourly_expr: str) -> Column:
        return total(F.col("n_hours") * F.expr(hourly_expr))

    monthly_totals = spans.groupBy("border", "month_start").agg(
        F.sum("n_hours").alias("n_hours"),
        sum_over_hours(
            "int(monthly_rent_dkk is null or yearly_rent_dkk is null)"
        ).alias("n_incomplete"),
        (sum_over_hours("monthly_rent_eur") + sum_over_hours("yearly_rent_eur")).alias(
            "rent_eur"
        ),
        (sum_over_hours("monthly_rent_dkk") + sum_over_hours("yearly_rent_dkk")).alias(
            "rent_dkk"
        ),
    )
    ytd_window = Window.partitionBy("border", F.year("month_start")).orderBy(
        "month_start"
    )
    return monthly_totals.withColumn("ytd_rent_dkk", F.sum("rent_dkk").over(ytd_window))


def _read_terms(
    spark: SparkSession, data_dir: str, months: list[date], borders: list[str] | None
) -> DataFrame:
    auctions = read_table(spark, data_dir, "auctions")
    if borders is None:
        borders_df = get_distinct_borders(auctions)
    else:
        borders_df = spark.createDataFrame(
            [(border,) for border in set(borders)], "border string"
        )
        borders_df = borders_df.filter(reverse_corridor(F.col("border")).isNotNull())
    return build_monthly_terms(
        auctions, read_table(spark, data_dir, "currency_rates"), borders_df, months
    )


def congestion_rent_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = FIRST_DELIVERY_DATE,
    as_of: datetime = AS_OF,
    borders: list[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish each border's hourly sold capacity and auction income, in EUR and DKK, for all closed months.

    Every run recomputes the full history from ``start``, so that corrected auctions and rates take effect.
    ``borders`` defaults to all borders in the auctions. A missing auction or rate produces nulls or, if ``strict``
    is set, fails the job before anything is written.
    """
    terms = _read_terms(spark, data_dir, list_closed_months(start, as_of), borders)
    if strict:
        missing = F.array_compact(
            F.array(
                *(
                    F.when(F.col(name).isNull(), name)
                    for name in [*AUCTION_LEGS, *RATE_COLUMNS]
                )
            )
        )
        gaps = terms.select("border", "month_start", missing.alias("missing")).filter(
            "size(missing) > 0"
        )
        require_no_violations(gaps, "auctions or rates are missing")

    # Repartition the spans by output partition before exploding them, to avoid shuffling the hourly rows.
    hourly = expand_to_hourly_rent(
        checkpoint(
            repartition_across_tasks(
                compute_rent_spans(terms), ["border", "month_start"]
            )
        )
    )
    output_df = hourly.withColumn(
        "utc_time", format_time(F.col("hour_utc"), ISO_MINUTES)
    )
    path = resolve_job_folder(spark, out_dir, "congestion_rent")
    dataset = Dataset(
        path, output_df.schema, "hour_utc", Resolution.MONTH, sub_keys=["border"]
    )
    dataset.replace_partitions(output_df, clustered=True)
    return hourly


def congestion_rent_monthly_statement(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FIRST_DELIVERY_DATE,
    as_of: datetime = AS_OF,
    borders: list[str] | None = None,
) -> DataFrame:
    """Sum congestion rent into a monthly statement per border, with incomplete hours and year-to-date income."""
    return build_monthly_statement(
        compute_rent_spans(
            _read_terms(spark, data_dir, list_closed_months(start, as_of), borders)
        )
    )
