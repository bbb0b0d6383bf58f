"""ZIP-level Census demographics, parsed from JSON arrays whose first row is the header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketheat.functions.cleaning import parse_number
from marketheat.functions.columns import pushdown_barrier
from marketheat.functions.text import parse_json_strict
from marketheat.sources.spreading import explode_and_repartition

# The Census ZIP field, and the mapping from variable codes to output column names.
ZIP_FIELD = "zip code tabulation area"
VARIABLES = {
    "B01003_001E": "population",
    "B19013_001E": "median_household_income",
    "B25064_001E": "median_gross_rent",
    "B25071_001E": "rent_burden_pct",
    "B25003_001E": "occupied_housing_units",
    "B25003_002E": "owner_occupied_units",
}
# Lower values, such as -666666666, are sentinels for "not computed".
MIN_VALID_VALUE = -1_000_000

_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def demographics(payloads: DataFrame) -> DataFrame:
    """Return one cleaned row per payload record, including the homeownership rate.

    Columns are resolved from each payload's own header row. Payloads that are truncated or are
    not a table of scalar values produce no rows.
    """
    table = parse_json_strict(F.col("payload"), "array<array<string>>")
    positions = F.transform(
        F.lit([ZIP_FIELD, *VARIABLES]),
        lambda name: F.array_position(F.get("table", 0), name).cast("int") - 1,
    )
    valid_tables = (
        payloads.select("batch_id", "payload", pushdown_barrier(table).alias("table"))
        .filter(
            (F.size("table") > 1)
            & _has_only_scalar_cells(F.col("payload"), F.col("table"))
        )
        .select("batch_id", "table", positions.alias("positions"))
    )
    records = explode_and_repartition(valid_tables, "batch_id", "table").select(
        "batch_id",
        *(
            F.get("record", F.col("positions")[index]).alias(name)
            for index, name in enumerate(["zip", *VARIABLES.values()])
        ),
    )
    return (
        records.withColumns(
            {name: parse_number(F.col(name)) for name in VARIABLES.values()}
        )
        .withColumns(
            {name: _nullify_sentinel_values(F.col(name)) for name in VARIABLES.values()}
        )
        .withColumn(
            "homeownership_rate",
            F.try_divide("owner_occupied_units", "occupied_housing_units"),
        )
    )


def _nullify_sentinel_values(value: Column) -> Column:
    return F.when(value >= MIN_VALID_VALUE, value)


def _has_only_scalar_cells(payload: Column, table: Column) -> Column:
    """Check that every cell is a string, number or null; Spark coerces other types to strings."""
    without_strings = F.regexp_replace(payload, _JSON_STRING, "")
    return ~F.exists(table, F.isnull) & (
        F.regexp_count(without_strings, F.lit(r"[\[{]|true|false")) == F.size(table) + 1
    )
