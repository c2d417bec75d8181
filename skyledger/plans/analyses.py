"""Analytics jobs over stored readings, i.e. facts with a finite value, a known variable and a valid date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.dates import DateRange
from skyledger.operators import climate, comparisons, sketches, smoothing
from skyledger.sources.inputs import read_star


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each series' statistics by month, quarter, year and all time, for calendar drill-down."""
    return comparisons.calendar_rollup(read_star(spark, data_dir))


def compare_periods(
    spark: SparkSession,
    data_dir: str,
    base_since: date = date(2020, 1, 1),
    base_until: date = date(2023, 12, 31),
    since: date = date(2024, 1, 1),
    until: date = date(2024, 12, 31),
) -> DataFrame:
    """Compute the change in each series' mean and rank between a base period and the current period."""
    base_period = DateRange(base_since, base_until)
    current_period = DateRange(since, until)
    return comparisons.compare_periods(
        read_star(spark, data_dir), base_period, current_period
    )


def compare_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's monthly mean and spread across locations, and its deviation from the overall mean."""
    return comparisons.compare_countries(read_star(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each monthly mean with the previous month and the same month of the previous year."""
    return comparisons.year_over_year(read_star(spark, data_dir))


def monthly_top_locations(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the locations with the highest and lowest means for each variable and month."""
    return comparisons.monthly_top_locations(read_star(spark, data_dir), places)


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the days of the week, and weekends with working days, per country and variable."""
    return comparisons.weekday_profile(read_star(spark, data_dir))


def rolling_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add trailing 7-day and 30-day moving averages and a year-to-date total to each series."""
    return smoothing.add_rolling_metrics(read_star(spark, data_dir))


def downsample_series(
    spark: SparkSession, data_dir: str, buckets: int = 100
) -> DataFrame:
    """Downsample long series to about two points per bucket for the line chart, preserving peaks and troughs."""
    return smoothing.downsample(read_star(spark, data_dir), buckets)


def fill_short_gaps(
    spark: SparkSession,
    data_dir: str,
    category: str = "temperature",
    longest_bridge: int = 3,
) -> DataFrame:
    """Make series continuous for charts and models by filling short gaps and flagging the remaining ones."""
    return smoothing.fill_gaps(read_star(spark, data_dir), category, longest_bridge)


def variable_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations between variables at each location."""
    return climate.compute_correlations(read_star(spark, data_dir))


def monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute climate normals: the mean, spread and median per location, variable and month of the year."""
    return climate.monthly_normals(read_star(spark, data_dir))


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's deviation from its location's normal, so that different climates can be compared."""
    return climate.compute_anomalies(read_star(spark, data_dir))


def heat_waves(
    spark: SparkSession, data_dir: str, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find heat waves: runs of consecutive days that are unusually hot for their location."""
    return climate.heat_waves(read_star(spark, data_dir), percentile, min_days)


def annual_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual indices per location: frost, hot and wet days, the longest dry spell and degree days."""
    return climate.compute_annual_indices(read_star(spark, data_dir))


def record_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a location set a new record high or low, along with the previous record."""
    return climate.record_days(read_star(spark, data_dir))


def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each variable across all locations, per month and for all time."""
    return sketches.value_percentiles(read_star(spark, data_dir))
