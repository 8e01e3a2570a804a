"""Clean customer attributes and remove personally identifiable information (PII)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.functions.cleaning import (
    null_if_no_match,
    fill_unknown,
    null_if_placeholder,
    null_if_out_of_range,
)
from lendwright.functions.parsing import safe_cast
from lendwright.operators.columns import cast_to_schema
from lendwright.sources.schemas import ATTRIBUTES

SILVER_ATTRIBUTES_SCHEMA = ATTRIBUTES | {"age": "int"}
GOLD_ATTRIBUTES_SCHEMA = {
    "customer_id": "string",
    "snapshot_date": "date",
    "age": "int",
    "occupation": "string",
}

# Valid age range, SSN format, and the source placeholder for a missing occupation.
YOUNGEST, OLDEST = 1, 120
SSN_PATTERN = "[0-9]{3}-[0-9]{2}-[0-9]{4}"
OCCUPATION_PLACEHOLDER = "_______"


def apply_attribute_rules(attributes_df: DataFrame) -> DataFrame:
    """Replace invalid age, SSN and occupation values with null, leaving other columns unchanged."""
    return (
        attributes_df.withColumn("age", F.regexp_replace("age", r"_\z", ""))
        .withColumn("age", safe_cast("age", "string", "int"))
        .withColumns(
            {
                "age": null_if_out_of_range("age", YOUNGEST, OLDEST),
                "ssn": null_if_no_match("ssn", SSN_PATTERN),
                "occupation": null_if_placeholder("occupation", OCCUPATION_PLACEHOLDER),
            }
        )
    )


def clean_attributes(attributes_df: DataFrame) -> DataFrame:
    """Build the silver attributes: one row per raw row, with age cast to int and invalid values set to null."""
    return apply_attribute_rules(cast_to_schema(attributes_df, ATTRIBUTES))


def attribute_features(silver_df: DataFrame) -> DataFrame:
    """Build the gold attributes, excluding name and SSN."""
    return silver_df.withColumn("occupation", fill_unknown("occupation")).select(
        *GOLD_ATTRIBUTES_SCHEMA
    )
