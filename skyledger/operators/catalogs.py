"""Location and variable catalogs for the dashboard filters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.text import alphabetical_sort_keys, place_label
from skyledger.operators import stats
from skyledger.operators.ordering import add_row_number
from skyledger.operators.star import Star
from skyledger.schemas import PLACE_KEY, SERIES_KEY

# Portuguese menu headings. Unlisted categories fall back to the category name.
CATEGORY_LABELS = {
    "temperature": "Temperatura",
    "precipitation": "Precipitação",
    "wind": "Vento",
    "radiation": "Radiação",
}


def build_location_catalog(locations: DataFrame) -> DataFrame:
    """Return every location with its ``label`` and its alphabetical ``position`` by city, then country."""
    catalog = locations.select(
        "location_id",
        *PLACE_KEY,
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        "timezone",
        place_label().alias("label"),
    )
    return add_row_number(
        catalog, [*alphabetical_sort_keys("city"), *alphabetical_sort_keys("country")]
    )


def build_variable_catalog(variables: DataFrame) -> DataFrame:
    """Return every variable without its ID, ordered by category, then code."""
    return variables.select("code", "name", "unit", "category", "description").orderBy(
        "category", "code"
    )


def build_variable_menu(variables: DataFrame, default_code: str) -> DataFrame:
    """Return the variable catalog with positions and labels for a menu grouped by category.

    The catalog is small, so an unpartitioned window is safe.
    """
    labels = F.map_from_arrays(
        F.lit(list(CATEGORY_LABELS)), F.lit(list(CATEGORY_LABELS.values()))
    )
    return build_variable_catalog(variables).withColumns(
        {
            "position": F.row_number().over(Window.orderBy("category", "code")),
            "group_no": F.dense_rank().over(Window.orderBy("category")),
            "position_in_group": F.row_number().over(
                Window.partitionBy("category").orderBy("code")
            ),
            "group_label": F.coalesce(F.try_element_at(labels, "category"), "category"),
            "option_label": F.format_string("%s (%s)", "name", "unit"),
            "is_default": F.col("code") == default_code,
        }
    )


def compute_variable_stats(star: Star) -> DataFrame:
    """Return the variable catalog with each variable's location count, measurement count and summary statistics."""
    fact_stats = (
        star.facts.groupBy(*SERIES_KEY)
        .agg(*stats.partial_aggregates())
        .groupBy("variable_id")
        .agg(F.count("*").alias("locations"), *stats.merge_partial_aggregates())
    )
    return star.variables.join(fact_stats, "variable_id", "left").select(
        *build_variable_catalog(star.variables).columns,
        F.coalesce("locations", F.lit(0)).alias("locations"),
        F.coalesce("row_count", F.lit(0)).alias("measurements"),
        "min_value",
        "max_value",
        stats.finalize_mean().alias("avg_value"),
    )


def count_rows(star: Star) -> DataFrame:
    """Return a single row with the location, variable and measurement counts."""
    tables = {
        "locations": star.locations,
        "variables": star.variables,
        "measurements": star.facts,
    }
    counts = [df.agg(F.count("*")).scalar().alias(name) for name, df in tables.items()]
    return star.facts.sparkSession.range(0, 1, numPartitions=1).select(*counts)
