"""Jobs that repair the stored tables. They write a new data directory, which ``init --take-over`` can import."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import merging
from skyledger.scratch import new_run_path, write_and_read
from skyledger.sources.inputs import read_star


def merge_duplicate_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge locations stored under different spellings, and return all facts remapped to the surviving ids.

    Writes the three tables plus ``location_moves.parquet``, which maps each merged id to its surviving id.
    """
    star = read_star(spark, data_dir)
    run_path = new_run_path(spark, output_dir, "merged-locations")
    id_mapping = write_and_read(
        merging.build_location_id_mapping(star.locations),
        f"{run_path}/location_moves.parquet",
    )
    merging.drop_merged_locations(star.locations, id_mapping).write.parquet(
        f"{run_path}/dim_location.parquet"
    )
    star.variables.write.parquet(f"{run_path}/dim_variable.parquet")
    return write_and_read(
        merging.remap_and_deduplicate_facts(star.facts, id_mapping),
        f"{run_path}/fact_weather_daily.parquet",
    )
