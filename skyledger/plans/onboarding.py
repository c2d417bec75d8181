"""Jobs that add variables to a live warehouse. The fact table is in long format, so no schema change is needed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.load_order import SOURCE_PAYLOADS
from skyledger.operators.loads import further_facts, locate
from skyledger.operators.payloads import filter_valid_payloads, parse_raw_payloads
from skyledger.plans.setup import store_variables
from skyledger.sources.inputs import copy_warehouse, read_input
from skyledger.sources.warehouse import Warehouse

_BACKFILL_WATERMARK_KEY = "backfill_variables_above"


def onboard_variables(
    warehouse: Warehouse, catalog: DataFrame, payloads: DataFrame
) -> list[str]:
    """Add the catalog's new variables, backfill them from landed payloads, and return their codes.

    The highest existing variable id is first saved as a watermark in the fact table's properties. The commit
    that adds the backfilled facts also clears the watermark, so the next run completes an interrupted one.
    """
    watermark_id = warehouse.facts.properties.get(_BACKFILL_WATERMARK_KEY)
    if watermark_id is None:
        watermark_id = (
            warehouse.variables.read().agg(F.max("variable_id")).first()[0] or 0
        )
        warehouse.facts.set_properties(**{_BACKFILL_WATERMARK_KEY: watermark_id})
    store_variables(warehouse, catalog)
    dimensions = warehouse.dimensions()
    new_variables = dimensions.variables.where(F.col("variable_id") > watermark_id)
    codes = sorted(code for (code,) in new_variables.select("code").collect())
    if not codes:
        warehouse.facts.set_properties(**{_BACKFILL_WATERMARK_KEY: None})
        return codes
    facts = further_facts(
        filter_valid_payloads(
            parse_raw_payloads(locate(payloads, dimensions.locations))
        ),
        codes,
        dimensions,
    )
    max_payload_id = payloads.agg(F.max("payload_id")).first()[0]
    warehouse.store_facts(
        facts,
        SOURCE_PAYLOADS,
        max_payload_id,
        datetime.now(UTC),
        **{_BACKFILL_WATERMARK_KEY: None}
    )
    return codes


def onboard_new_variables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Onboard the catalog's new variables in a copy of the warehouse, and return their facts."""
    warehouse = copy_warehouse(spark, data_dir, output_dir)
    catalog = read_input(spark, data_dir, "variable_catalog")
    codes = onboard_variables(
        warehouse, catalog, read_input(spark, data_dir, "weather_payloads")
    )
    star = warehouse.star()
    new_facts = star.dated_facts().where(star.is_variable(*codes))
    return star.with_variable(
        new_facts.select("location_id", "date", "variable_id", "value")
    )
