"""Jobs that produce the dashboard's data: catalogs, series, statistics, KPIs and rankings.

City matching is case-insensitive, variable codes must match exactly, and date ranges are inclusive. An
empty filter selects everything.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import catalogs, requests, series, stats
from skyledger.operators.star import FactFilter
from skyledger.scratch import materialize, new_run_path
from skyledger.sources.inputs import read_dimensions, read_input, read_star
from skyledger.variables import MEAN_TEMPERATURE

# Filters for the dashboard's default view.
DEFAULT_CITIES = ("São Velmar", "New Tarwick", "Kiyozume", "Rökkvavik")
DEFAULT_VARIABLE = MEAN_TEMPERATURE
DEFAULT_SINCE = date(2020, 1, 1)
DEFAULT_UNTIL = date(2024, 12, 31)


def list_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations in display order, with their labels for the city filter."""
    return catalogs.build_location_catalog(read_dimensions(spark, data_dir).locations)


def list_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variables with their names and units, ordered by category and code."""
    return catalogs.build_variable_catalog(read_dimensions(spark, data_dir).variables)


def variable_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the variables in display order, grouped by category."""
    return catalogs.build_variable_menu(
        read_dimensions(spark, data_dir).variables, DEFAULT_VARIABLE
    )


def daily_series(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = (),
    variables: Sequence[str] = (),
    since: date | None = None,
    until: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the daily series per city name and variable as nested records, and write them as JSON."""
    star = read_star(spark, data_dir).select(
        FactFilter(cities, variables, since, until)
    )
    records = materialize(
        series.nest_points(series.build_points(star, series.DAILY), star)
    )
    _write_json(
        records.orderBy("city", "variable"),
        new_run_path(spark, output_dir, "daily-series"),
    )
    return records


def monthly_series(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = (),
    variables: Sequence[str] = (),
    since: date | None = None,
    until: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the monthly means per location and variable, and write them as JSON nested by city name."""
    star = read_star(spark, data_dir).select(
        FactFilter(cities, variables, since, until)
    )
    points = materialize(series.build_points(star, series.MONTHLY))
    records = series.nest_points(points, star).orderBy("city", "variable")
    _write_json(records, new_run_path(spark, output_dir, "monthly-series"))
    return series.add_series_labels(points, star)


def default_view_series(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = DEFAULT_CITIES,
    variables: Sequence[str] = (DEFAULT_VARIABLE,),
    since: date | None = DEFAULT_SINCE,
    until: date | None = DEFAULT_UNTIL,
    resolution: str = series.MONTHLY,
) -> DataFrame:
    """Return line chart points in plotting order. The defaults match the dashboard's default view."""
    star = read_star(spark, data_dir).select(
        FactFilter(cities, variables, since, until)
    )
    return series.flatten_chart_points(
        series.nest_points(series.build_points(star, resolution), star)
    )


def city_stats(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = (),
    variables: Sequence[str] = (),
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Compute the min, max, mean and count per city name and variable, numbered in display order."""
    star = read_star(spark, data_dir).select(
        FactFilter(cities, variables, since, until)
    )
    return stats.add_display_position(stats.city_statistics(star))


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = (),
    variables: Sequence[str] = (),
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Compute the KPIs for each variable: min and max with their cities, weighted mean and measurement count."""
    star = read_star(spark, data_dir).select(
        FactFilter(cities, variables, since, until)
    )
    return stats.compute_kpis(stats.city_statistics(star))


def rank_cities(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = (),
    variables: Sequence[str] = (),
    since: date | None = DEFAULT_SINCE,
    until: date | None = DEFAULT_UNTIL,
) -> DataFrame:
    """Rank cities by their mean for each variable, as shown in the comparison chart."""
    star = read_star(spark, data_dir).select(
        FactFilter(cities, variables, since, until)
    )
    return stats.rank_by_mean(stats.city_statistics(star))


def answer_series_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the responses to all series requests, with one row per point.

    In ``output_dir``, the responses are written to ``answers`` as nested JSON, and requests with an unknown
    aggregation are written to ``rejected``.
    """
    run_path = new_run_path(spark, output_dir, "series-answers")
    star = read_star(spark, data_dir)
    dashboard_requests = read_input(spark, data_dir, "dashboard_requests")
    chunks = materialize(requests.build_series_chunks(dashboard_requests, star))
    _write_json(
        requests.find_rejected_requests(dashboard_requests), f"{run_path}/rejected"
    )
    _write_json(requests.build_nested_responses(chunks, star), f"{run_path}/answers")
    return requests.build_flat_responses(chunks, star)


def answer_stats_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the responses to all statistics requests, with one row per selected city name and variable."""
    return requests.build_statistics_responses(
        read_input(spark, data_dir, "dashboard_requests"), read_star(spark, data_dir)
    )


def dashboard_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page data for each request: title labels, KPIs, and series and point counts."""
    return requests.build_page_views(
        read_input(spark, data_dir, "dashboard_requests"), read_star(spark, data_dir)
    )


def _write_json(df: DataFrame, path: str) -> None:
    df.write.json(path, ignoreNullFields=False)
