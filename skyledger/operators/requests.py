"""Batch processing of a table of dashboard requests.

Four optimizations keep this cheap when many requests target the same few cities:

- Identical requests are deduplicated into a bundle with a bounded list of ``request_ids`` and computed once.
- Facts are prefiltered to those that some request may need. Variable and date predicates are pushed down to the
  scan, followed by a filter of bounded size.
- Facts are pre-aggregated per series and month before the shuffle. Daily values are shuffled only for daily
  series, and for months that some date range covers partially.
- Requests are joined to the aggregates on location, variable and year, which spreads a hot city over many tasks.
  Both sides of that join come directly from a shuffle, so adaptive execution can split it further. Neither is
  ever broadcast: their in-memory size is many times the file size that Spark uses as its estimate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import hash_bucket
from skyledger.operators import series, stats
from skyledger.operators.star import Dimensions, FactFilter, Star
from skyledger.schemas import PLACE_KEY, SERIES_KEY
from skyledger.scratch import materialize

_BUNDLE_ID_BITS = 10
_LOCATION_SHARDS = 1024
_SERIES_SLOTS = 65_536
_MAX_PUSHED_VARIABLES = 200
_FILTER_COLUMNS = ("cities", "codes", "first_day", "last_day", "resolution")


def find_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with an unknown resolution, each with a rejection ``reason``."""
    reason = F.concat(F.lit("unknown aggregation: "), "aggregation")
    return requests.where(~_has_known_resolution()).withColumn("reason", reason)


def build_series_chunks(requests: DataFrame, star: Star) -> DataFrame:
    """Compute the results of series requests as an array of points (``data``) per bundle, series and month."""
    selected = _resolve_requested_series(
        _bundle_requests(requests.where(_has_known_resolution()), star), star
    )
    key = ("request_ids", *SERIES_KEY, *PLACE_KEY)
    is_monthly = F.col("resolution") == series.MONTHLY
    monthly_point = F.struct(
        F.col("month").alias("date"), stats.finalize_mean().alias("value")
    )
    monthly = (
        _get_selected_partial_aggregates(selected.where(is_monthly), star)
        .groupBy(*key, "month")
        .agg(*stats.merge_partial_aggregates())
    )
    daily = _get_selected_points(selected.where(~is_monthly), star)
    return daily.select(*key, "data").union(
        monthly.select(*key, F.array(monthly_point))
    )


def build_flat_responses(chunks: DataFrame, dims: Dimensions) -> DataFrame:
    """Flatten the output of ``build_series_chunks`` to one row per request and point."""
    labelled = _explode_request_ids(dims.with_variable(chunks, "variable_name", "unit"))
    return labelled.select("request_id", *series.SERIES_LABELS, F.inline("data"))


def build_nested_responses(chunks: DataFrame, dims: Dimensions) -> DataFrame:
    """Merge series chunks into one row per request, city name and variable, with the points in ``data``."""
    return _explode_request_ids(
        series.merge_series_chunks(chunks, dims, per=["request_ids"])
    )


def build_statistics_responses(requests: DataFrame, star: Star) -> DataFrame:
    """Compute statistics per request, city name and variable. The requested resolution is ignored."""
    bundles = _bundle_requests(
        requests.withColumn("aggregation", F.lit(series.DAILY)), star
    )
    return (
        _get_selected_partial_aggregates(_resolve_requested_series(bundles, star), star)
        .groupBy("request_ids", "city", "variable_id")
        .agg(*stats.merge_partial_aggregates())
        .select("request_ids", "city", "variable_id", *stats.finalize_statistics())
        .transform(star.with_variable, "variable_name", "unit")
        .transform(_explode_request_ids)
    )


def build_page_views(requests: DataFrame, star: Star) -> DataFrame:
    """Compute the page's labels and KPIs for each valid request with at least one city and a variable.

    Only a request's first variable is used. A request that matches no facts still produces a row.
    """
    first_code = F.get("variables", 0)
    valid_requests = requests.where(
        _has_known_resolution() & (F.size("locations") > 0) & first_code.isNotNull()
    )
    bundles = _bundle_requests(
        valid_requests.withColumn("variables", F.array(first_code)), star
    )
    partial_month = F.when(F.col("day").isNotNull(), F.col("month"))
    num_partial_months = F.size(
        F.array_compact(
            F.array_distinct(F.array(F.min(partial_month), F.max(partial_month)))
        )
    )
    num_points = F.when(
        F.col("resolution") == series.MONTHLY, F.col("months")
    ).otherwise(F.col("row_count"))
    counts = {
        "series_count": F.count("*"),
        "point_count": F.sum("points"),
        "measurements": F.sum("row_count"),
    }
    kpis = (
        _get_selected_partial_aggregates(_resolve_requested_series(bundles, star), star)
        .groupBy("request_ids", "resolution", "city", "location_id")
        .agg(
            *stats.merge_partial_aggregates(),
            (F.count_if(F.col("day").isNull()) + num_partial_months).alias("months"),
        )
        .groupBy("request_ids", "city")
        .agg(*stats.merge_partial_aggregates(), F.sum(num_points).alias("points"))
        .withColumn("avg_value", stats.finalize_mean())
        .groupBy("request_ids")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            *stats.kpi_extremes(),
            stats.kpi_weighted_mean(),
        )
    )
    labels = add_variable_labels(
        valid_requests.select("request_id", first_code.alias("code")), star.variables
    ).drop("code")
    return labels.join(_explode_request_ids(kpis), "request_id", "left").fillna(
        0, list(counts)
    )


def add_variable_labels(df: DataFrame, variables: DataFrame) -> DataFrame:
    """Add ``variable_name`` and ``unit`` for each ``code``, defaulting to the code itself and an empty unit."""
    return df.join(variables.select("code", "name", "unit"), "code", "left").select(
        *df.columns,
        F.coalesce("name", "code").alias("variable_name"),
        F.coalesce("unit", F.lit("")).alias("unit"),
    )


def _resolution_or_default() -> Column:
    return F.coalesce("aggregation", F.lit(series.DAILY))


def _has_known_resolution() -> Column:
    return _resolution_or_default().isin(*series.RESOLUTIONS)


def _bundle_requests(requests: DataFrame, dims: Dimensions) -> DataFrame:
    """Group requests with identical filters and nearby ids. A null list of cities or codes means no filter."""

    def normalize_filter(names: Column) -> Column:
        return F.when(
            F.size(names) > 0, F.sort_array(F.array_distinct(F.array_compact(names)))
        )

    return (
        requests.select(
            "request_id",
            normalize_filter(
                F.transform("locations", lambda city: F.lower(city))
            ).alias("cities"),
            normalize_filter(F.col("variables")).alias("codes"),
            F.greatest("start_date", F.lit(dims.calendar.start)).alias("first_day"),
            F.least("end_date", F.lit(dims.calendar.end)).alias("last_day"),
            _resolution_or_default().alias("resolution"),
        )
        .where(F.col("first_day") <= F.col("last_day"))
        .groupBy(*_FILTER_COLUMNS, F.shiftright("request_id", _BUNDLE_ID_BITS))
        .agg(F.sort_array(F.collect_list("request_id")).alias("request_ids"))
        .select("request_ids", *_FILTER_COLUMNS)
    )


def _explode_request_ids(answers: DataFrame) -> DataFrame:
    return answers.select(F.explode("request_ids").alias("request_id"), "*").drop(
        "request_ids"
    )


def _resolve_requested_series(bundles: DataFrame, dims: Dimensions) -> DataFrame:
    """Return one row per bundle and requested series.

    A bundle without a city filter is replicated to every location shard, so no single key or task gets all locations.
    """
    locations = dims.locations.select("location_id", *PLACE_KEY)
    bundles = _join_requested_variables(bundles, dims)
    city_bundles = bundles.withColumn("name", F.explode("cities"))
    by_name = city_bundles.join(
        locations.withColumn("name", F.lower("city")), "name"
    ).drop("name")
    shard_ids = F.sequence(F.lit(0), F.lit(_LOCATION_SHARDS - 1))
    replicated = bundles.where(F.col("cities").isNull()).withColumn(
        "shard", F.explode(shard_ids)
    )
    by_shard = replicated.join(
        locations.withColumn("shard", hash_bucket(_LOCATION_SHARDS, "location_id")),
        "shard",
    )
    return materialize(by_name.unionByName(by_shard.drop("shard")).drop("cities"))


def _join_requested_variables(bundles: DataFrame, dims: Dimensions) -> DataFrame:
    """Return one row per bundle and requested variable, dropping unknown codes."""
    by_code = bundles.withColumn("code", F.explode("codes")).join(
        dims.variables.select("code", "variable_id"), "code"
    )
    unfiltered = dims.with_every_variable(
        bundles.where(F.col("codes").isNull()), spread_by="request_ids"
    )
    return by_code.drop("code").unionByName(unfiltered).drop("codes")


def _get_selected_partial_aggregates(selected: DataFrame, star: Star) -> DataFrame:
    """Join each selected series to its partial aggregates: full months (``day`` is null) and single days."""
    month = F.col("month")
    day = F.col("day")
    value = F.col("value")
    facts = _prefilter_facts(selected, star)
    monthly = facts.groupBy(*SERIES_KEY, "month").agg(*stats.partial_aggregates())
    # There is one fact per series and day, so grouping by day would use task memory without reducing rows.
    daily = facts.where(F.array_contains("cut_months", month)).select(
        *SERIES_KEY,
        "month",
        F.col("date").alias("day"),
        *stats.single_row_aggregates(value),
    )
    period = F.when(day.isNull(), F.year(month)).otherwise(_year_month_key(month))
    partial_aggregates = monthly.unionByName(
        daily, allowMissingColumns=True
    ).withColumn("period", period)
    periods = F.concat(
        _years_in_range(), F.transform(_partial_months(), _year_month_key)
    )
    return (
        selected.withColumn("period", F.explode(periods))
        .join(partial_aggregates.hint("merge"), [*SERIES_KEY, "period"])
        .where(F.col("first_day") <= F.coalesce(day, month))
        .where(F.coalesce(day, F.last_day(month)) <= F.col("last_day"))
    )


def _get_selected_points(selected: DataFrame, star: Star) -> DataFrame:
    """Join each selected series to its daily points, collected into one ``data`` array per month."""
    month = F.col("month")
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    chunks = (
        _prefilter_facts(selected, star)
        .groupBy(*SERIES_KEY, "month")
        .agg(series.collect_sorted_points().alias("data"))
    )
    is_full_month = (first_day <= month) & (F.last_day(month) <= last_day)
    points_in_range = F.filter(
        "data", lambda point: point["date"].between(first_day, last_day)
    )
    return (
        selected.withColumn("year", F.explode(_years_in_range()))
        .join(
            chunks.withColumn("year", F.year(month)).hint("merge"),
            [*SERIES_KEY, "year"],
        )
        .where((month <= last_day) & (F.last_day(month) >= first_day))
        .withColumn(
            "data", F.when(is_full_month, F.col("data")).otherwise(points_in_range)
        )
        .where(F.size("data") > 0)
    )


def _prefilter_facts(selected: DataFrame, star: Star) -> DataFrame:
    """Return a superset of the requested dated facts, with partially covered months in ``cut_months``.

    The selected series are summarized per hash slot. The slot count and the calendar bound the size of that
    summary, so it can be broadcast regardless of the number of requests.
    """
    first_day = F.min("first_day").alias("first_day")
    last_day = F.max("last_day").alias("last_day")
    variable_id = F.col("variable_id")
    lowest_ids = F.slice(
        F.sort_array(F.collect_set(variable_id)), 1, _MAX_PUSHED_VARIABLES + 1
    )
    start, end, ids, max_id = selected.agg(
        first_day, last_day, lowest_ids, F.max(variable_id)
    ).first()
    slot = hash_bucket(_SERIES_SLOTS, *SERIES_KEY).alias("slot")
    slot_summary = (
        selected.withColumn("cut_month", F.explode_outer(_partial_months()))
        .groupBy(slot)
        .agg(first_day, last_day, F.collect_set("cut_month").alias("cut_months"))
    )
    return (
        star.select(FactFilter(start=start, end=end))
        .dated_facts()
        .where(
            variable_id.isin(ids)
            if len(ids) <= _MAX_PUSHED_VARIABLES
            else variable_id.between(ids[0], max_id)
        )
        .select("*", slot)
        .join(F.broadcast(slot_summary), "slot")
        .where(F.col("date").between(F.col("first_day"), F.col("last_day")))
    )


def _years_in_range() -> Column:
    return F.sequence(F.year("first_day"), F.year("last_day"))


def _partial_months() -> Column:
    """Return the months (at most two) that the date range covers only partially."""
    first_month = F.when(F.dayofmonth("first_day") > 1, F.trunc("first_day", "month"))
    last_month = F.when(
        F.col("last_day") < F.last_day("last_day"), F.trunc("last_day", "month")
    )
    return F.array_distinct(F.array_compact(F.array(first_month, last_month)))


def _year_month_key(month: Column) -> Column:
    return F.year(month) * 100 + F.month(month)
