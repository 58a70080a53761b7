"""Quantity and money expressions. Arithmetic uses decimals; measures are cast to double only in job output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when
from pyspark.sql.types import DecimalType


def coalesce_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount))


def round_amount(amount: Column | str, scale: int = 2) -> Column:
    """Round half away from zero, replacing null with 0."""
    return coalesce_zero(F.round(amount, scale))


def mean(amount: str) -> Column:
    """Return the mean with enough scale to round again; Spark's ``avg`` adds only four decimal places to its input."""
    return try_divide(F.sum(amount), count(amount))


def base_quantity(quantity_col: str = "product_qty") -> Column:
    """Convert a quantity to the product's base unit. Returns null if ``uom_factor`` is null or 0."""
    # Most rows are in the base unit already, and decimal division is the slowest step of a ledger scan.
    return when(col("uom_factor") == 1, col(quantity_col)).otherwise(
        try_divide(quantity_col, "uom_factor")
    )


def base_unit_price(struct_col: str | None = None) -> Column:
    """Return the price per base unit, reading from the fields of ``struct_col`` if given, else top-level columns."""
    prefix = f"{struct_col}." if struct_col else ""
    return col(f"{prefix}price_unit") * col(f"{prefix}uom_factor")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
