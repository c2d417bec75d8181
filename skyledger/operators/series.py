"""The dashboard's time series, as flat points or nested per city and variable."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import alphabetical_sort_keys
from skyledger.operators.ordering import add_row_number
from skyledger.operators.star import Dimensions, Star
from skyledger.schemas import PLACE_KEY, SERIES_KEY

DAILY = "daily"
MONTHLY = "monthly"
RESOLUTIONS = (DAILY, MONTHLY)

SERIES_LABELS = (*PLACE_KEY, "variable", "variable_name", "unit")


def build_points(star: Star, resolution: str = DAILY) -> DataFrame:
    """Return one ``date`` and ``value`` per series and day, or per series and month.

    A monthly point is the mean of the available days, even for variables that are daily sums, and is dated
    the first of the month. Gaps are not filled.
    """
    if resolution not in RESOLUTIONS:
        raise ValueError(
            f"The resolution must be {DAILY} or {MONTHLY}, not {resolution!r}"
        )
    facts = star.dated_facts()
    if resolution == DAILY:
        return facts.select(*SERIES_KEY, "date", "value")
    return facts.groupBy(*SERIES_KEY, F.col("month").alias("date")).agg(
        F.avg("value").alias("value")
    )


def add_series_labels(series_points: DataFrame, dims: Dimensions) -> DataFrame:
    """Replace each point's location and variable ids with their dimension labels."""
    return (
        series_points.transform(dims.with_location, *PLACE_KEY)
        .transform(dims.with_variable, "variable_name", "unit")
        .select(*SERIES_LABELS, "date", "value")
    )


def nest_points(series_points: DataFrame, dims: Dimensions) -> DataFrame:
    """Return one row per city name and variable, with its points in ``data``."""
    chunks = series_points.groupBy(*SERIES_KEY).agg(
        collect_sorted_points().alias("data")
    )
    return merge_series_chunks(dims.with_location(chunks, *PLACE_KEY), dims)


def collect_sorted_points() -> Column:
    """Return an aggregate expression that collects a group's points into an array sorted by date."""
    return F.sort_array(F.collect_list(F.struct("date", "value")))


def merge_series_chunks(
    chunks: DataFrame, dims: Dimensions, per: Sequence[str] = ()
) -> DataFrame:
    """Concatenate arrays of points into one series per city name and variable (and ``per`` columns).

    Locations that share a name are merged, so dates may repeat; ties are ordered by value, nulls last.
    The series is labelled with the minimum ``country`` among those with a point on its first date. Its length
    is bounded by the number of calendar days times the number of countries.
    """
    first_date = F.get("data", 0)["date"]
    merged = chunks.groupBy(*per, "city", "variable_id").agg(
        F.min_by("country", F.struct(first_date, "country")).alias("country"),
        (F.min("location_id") != F.max("location_id")).alias("shared"),
        F.flatten(F.collect_list("data")).alias("data"),
    )
    data = F.when(F.col("shared"), _sort_nulls_last(F.col("data"))).otherwise(
        F.sort_array("data")
    )
    return dims.with_variable(merged, "variable_name", "unit").select(
        *per, *SERIES_LABELS, data.alias("data")
    )


def flatten_chart_points(series: DataFrame) -> DataFrame:
    """Flatten nested series in plotting order: ``series_no`` by city and code, ``point_no`` by date."""
    return (
        add_row_number(
            series, [*alphabetical_sort_keys("city"), "variable"], name="series_no"
        )
        .select("*", F.posexplode("data"))
        .select(
            F.col("series_no").cast("int"),
            (F.col("pos") + 1).alias("point_no"),
            *SERIES_LABELS,
            "col.*",
        )
    )


def count_series_and_points(series: DataFrame) -> DataFrame:
    """Count the nested series and their points for a chart's status line."""
    return series.agg(
        F.count("*").alias("series_count"),
        F.coalesce(F.sum(F.size("data")), F.lit(0)).alias("point_count"),
    )


def _sort_nulls_last(points: Column) -> Column:
    def add_null_flag(point: Column) -> Column:
        value = point["value"]
        return F.struct(
            point["date"].alias("date"),
            value.isNull().alias("missing"),
            value.alias("value"),
        )

    return F.transform(
        F.sort_array(F.transform(points, add_null_flag)),
        lambda point: point.dropFields("missing"),
    )
