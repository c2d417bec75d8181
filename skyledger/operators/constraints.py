"""Checks for unique key, foreign key and not-null constraints, which Parquet does not enforce."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.dimensions import build_date_dimension
from skyledger.operators.star import Star
from skyledger.schemas import MEASUREMENT_KEY, PLACE_KEY

_OPTIONAL_COLUMNS = {"value", "description"}


@dataclass(frozen=True)
class TableCheck:
    """Constraints for one table: a unique ``key``, no nulls in required columns, and foreign keys.

    ``parents`` maps each foreign key rule to its allowed values, with columns named after the referencing key columns.
    """

    name: str
    rows: DataFrame
    key: Sequence[str]
    parents: Mapping[str, DataFrame] = field(default_factory=dict)
    check_nulls: bool = True

    @property
    def rules(self) -> list[str]:
        return [*self.parents, "unique", *(["not_null"] if self.check_nulls else [])]

    def violations(self) -> DataFrame:
        """Return one row per ``key`` (as JSON) and violated ``rule``, with the number of violating rows.

        The table is aggregated by key first, so duplicate keys cannot skew the joins.
        """
        required_cols = [
            name for name in self.rows.columns if name not in _OPTIONAL_COLUMNS
        ]
        has_null = reduce(or_, (F.col(name).isNull() for name in required_cols))
        key_counts = self.rows.groupBy(*self.key).agg(
            F.count("*").alias("copies"), F.count_if(has_null).alias("incomplete")
        )
        violation_counts = {
            "unique": F.col("copies") - 1,
            "not_null": F.col("incomplete"),
        }
        for rule, parent_keys in self.parents.items():
            key_counts = key_counts.join(
                parent_keys.distinct().withColumn(f"has_{rule}", F.lit(True)),
                parent_keys.columns,
                "left",
            )
            violation_counts[rule] = F.when(
                F.col(f"has_{rule}").isNull(), F.col("copies")
            )
        rule_results = [
            F.struct(
                F.lit(rule).alias("rule"), violation_counts[rule].alias("violations")
            )
            for rule in self.rules
        ]
        key_json = F.to_json(F.struct(*self.key))
        return (
            key_counts.where(
                reduce(or_, (violation_counts[rule] > 0 for rule in self.rules))
            )
            .select(*self.key, F.inline(F.array(*rule_results)))
            .where(F.col("violations") > 0)
            .select(
                F.lit(self.name).alias("table_name"),
                "rule",
                key_json.alias("key"),
                "violations",
            )
        )

    def checked_rows(self) -> DataFrame:
        """Return one row per rule with the table's row count."""
        return self.rows.agg(F.count("*").alias("rows_checked")).select(
            F.lit(self.name).alias("table_name"),
            F.explode(F.lit(self.rules)).alias("rule"),
            "rows_checked",
        )


def build_data_checks(
    star: Star, measurement_log: DataFrame, location_list: DataFrame
) -> list[TableCheck]:
    """Build the constraint checks for the fact table and the source data waiting to be loaded."""
    dim_date = build_date_dimension(measurement_log.sparkSession, star.calendar)
    fact_key = ("location_id", "date_id", "variable_id")
    fact_parents = {
        "location": star.locations.select("location_id"),
        "variable": star.variables.select("variable_id"),
        "date": dim_date.select("date_id"),
    }
    log_parents = {
        "location": star.locations.select(*PLACE_KEY),
        "variable": star.variables.select(F.col("code").alias("variable_code")),
        "date": dim_date.select("date"),
    }
    return [
        TableCheck(
            "fact_weather_daily",
            star.facts.select(*fact_key, "loaded_at"),
            fact_key,
            fact_parents,
        ),
        TableCheck("measurement_log", measurement_log, MEASUREMENT_KEY, log_parents),
        TableCheck("location_list", location_list, PLACE_KEY),
    ]


def build_dimension_checks(star: Star) -> list[TableCheck]:
    """Build the constraint checks for the dimensions, each of which has a unique surrogate key and natural key."""
    return [
        TableCheck("dim_location", star.locations, ["location_id"]),
        TableCheck("dim_location", star.locations, PLACE_KEY, check_nulls=False),
        TableCheck("dim_variable", star.variables, ["variable_id"]),
        TableCheck("dim_variable", star.variables, ["code"], check_nulls=False),
    ]


def find_all_violations(checks: Sequence[TableCheck]) -> DataFrame:
    return _union_check_results(checks, TableCheck.violations)


def summarize_violations(
    checks: Sequence[TableCheck], violations: DataFrame
) -> DataFrame:
    """Return the violation count per table and rule in ``checks``, including rules with no violations."""
    totals = violations.groupBy("table_name", "rule").agg(
        F.sum("violations").alias("violations")
    )
    rules = _union_check_results(checks, TableCheck.checked_rows)
    return rules.join(totals, ["table_name", "rule"], "left").fillna(0, ["violations"])


def _union_check_results(
    checks: Sequence[TableCheck], get_result: Callable[[TableCheck], DataFrame]
) -> DataFrame:
    return reduce(DataFrame.unionByName, map(get_result, checks))
