"""Deduplication of locations stored under several spellings of the same city name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import normalize_text
from skyledger.operators.skew import skew_aware_join
from skyledger.scratch import materialize

_LOCATION_DEDUP_KEY = ("folded_name", "country", "latitude", "longitude")
_FACT_KEY = ("location_id", "date_id", "variable_id")


def build_location_id_mapping(locations_df: DataFrame) -> DataFrame:
    """Map each ``former_location_id`` in a group of duplicates to the canonical (lowest) ``location_id``.

    Rows are duplicates if they differ only in the case, accents and surrounding spaces of the city.
    """
    normalized_df = materialize(
        locations_df.withColumn("folded_name", normalize_text(F.col("city"))).select(
            "location_id", *_LOCATION_DEDUP_KEY
        )
    )
    canonical_df = (
        normalized_df.groupBy(*_LOCATION_DEDUP_KEY)
        .agg(F.min("location_id").alias("survivor"), F.count("*").alias("spellings"))
        .where(F.col("spellings") > 1)
    )
    id_mapping_df = skew_aware_join(
        normalized_df,
        materialize(canonical_df),
        _LOCATION_DEDUP_KEY,
        spread_by="location_id",
    )
    return id_mapping_df.select(
        F.col("location_id").alias("former_location_id"),
        F.col("survivor").alias("location_id"),
    )


def drop_merged_locations(
    locations_df: DataFrame, id_mapping_df: DataFrame
) -> DataFrame:
    merged_ids_df = id_mapping_df.where(
        F.col("former_location_id") != F.col("location_id")
    ).select("former_location_id")
    return locations_df.join(
        merged_ids_df.toDF("location_id"), "location_id", "left_anti"
    )


def remap_and_deduplicate_facts(
    facts_df: DataFrame, id_mapping_df: DataFrame
) -> DataFrame:
    """Remap facts to canonical ids and deduplicate them, adding ``former_location_id`` and a ``candidates`` count.

    Conflicts are resolved by preferring a non-null value, then the latest write, then the lowest former id. Only
    facts for locations in ``id_mapping_df``, which must be materialized, are aggregated.
    """
    former_id = F.col("former_location_id")
    facts_df = facts_df.select(
        F.col("location_id").alias("former_location_id"),
        *_FACT_KEY[1:],
        "value",
        "loaded_at"
    )
    priority = F.struct(
        F.col("value").isNotNull(), "loaded_at", F.bitwise_not(former_id)
    )
    deduplicated_df = (
        skew_aware_join(
            facts_df, id_mapping_df, ["former_location_id"], spread_by="date_id"
        )
        .groupBy(*_FACT_KEY)
        .agg(
            F.max_by(F.struct("value", "loaded_at", former_id), priority).alias(
                "winner"
            ),
            F.count("*").alias("candidates"),
        )
        .select(*_FACT_KEY, "winner.*", "candidates")
    )
    unmapped_df = skew_aware_join(
        facts_df,
        id_mapping_df,
        ["former_location_id"],
        spread_by="date_id",
        how="left_anti",
    )
    return deduplicated_df.unionByName(
        unmapped_df.withColumns({"location_id": former_id, "candidates": F.lit(1)})
    )
