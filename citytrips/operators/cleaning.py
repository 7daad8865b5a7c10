"""Raw-to-silver cleaning: rename, cast and prune columns, and filter out invalid trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, FractionalType, StructField

from citytrips.functions import text
from citytrips.schemas import (
    DOUBLE,
    EXTRA_FEE_COLUMNS,
    INT,
    OVERFLOW_FLAG,
    RAW_NAMES,
    SILVER,
    STRING,
    TIMESTAMP_NTZ,
)

TEXT_PARSERS = {
    INT: text.parse_int,
    DOUBLE: text.parse_double,
    TIMESTAMP_NTZ: text.parse_meter_time,
}


def _resolve_raw_fields(raw: DataFrame) -> dict[str, StructField]:
    """Map each silver column to its raw field, ignoring case because it varies by vendor."""
    fields = {field.name.lower(): field for field in raw.schema}
    missing = [name for name in RAW_NAMES.values() if name not in fields]
    if missing:
        raise ValueError(f"The delivery lacks the columns {', '.join(missing)}")
    return {name: fields[raw_name] for name, raw_name in RAW_NAMES.items()}


def _cast_expr(field: StructField, target_type: DataType) -> str:
    if field.dataType == target_type:
        return field.name
    if field.dataType == STRING:
        return TEXT_PARSERS[target_type](field.name)
    return f"try_cast({field.name} AS {target_type.simpleString()})"


def _overflow_expr(field: StructField) -> str:
    """Build a SQL predicate for 32-bit integer overflow. NaN does not count as overflow."""
    if field.dataType == STRING:
        is_number = text.is_plain_number(field.name)
    elif isinstance(field.dataType, FractionalType):
        is_number = f"nanvl({field.name}, NULL) IS NOT NULL"
    else:
        is_number = f"{field.name} IS NOT NULL"
    return f"({_cast_expr(field, INT)} IS NULL AND {is_number})"


def _silver_select_exprs(fields: dict[str, StructField]) -> list[str]:
    return [f"{_cast_expr(fields[c.name], c.dataType)} AS {c.name}" for c in SILVER]


def cast_to_silver(raw: DataFrame) -> DataFrame:
    """Cast all raw rows to the silver schema. Values that cannot be cast become null.

    Input columns may have any castable type, including string.
    """
    return raw.selectExpr(*_silver_select_exprs(_resolve_raw_fields(raw)))


def add_missing_fee_columns(raw: DataFrame) -> DataFrame:
    """Add null columns for fees that are missing from older versions of the raw schema."""
    raw_columns = {name.lower() for name in raw.columns}
    null_fee_exprs = [
        f"double(NULL) AS {fee}" for fee in EXTRA_FEE_COLUMNS if fee not in raw_columns
    ]
    return raw.selectExpr("*", *null_fee_exprs)


def _is_positive(name: str) -> Column:
    """Check that a column is positive. Null fails and NaN passes, as with a plain ``> 0``.

    A plain comparison would be pushed down to the scan. Most writers omit NaN from Parquet
    statistics, so a row group containing only NaN and non-positive values would be skipped.
    """
    return expr(f"{name} IS NOT NULL AND ({name} > 0 OR isnan({name}))")


def silver_conditions() -> dict[str, Column]:
    """Return the filters applied after casting. NaN passes here but is rejected by the warehouse."""
    return {
        "positive_distance": _is_positive("trip_distance"),
        "positive_total": _is_positive("total_amount"),
    }


def passes_silver_filters() -> Column:
    """Return whether a typed row passes all silver filters. The result is never null."""
    has_positive_distance, has_positive_total = silver_conditions().values()
    return has_positive_distance & has_positive_total


def clean(raw: DataFrame) -> DataFrame:
    """Cast and filter raw rows for the silver layer. Duplicates are preserved."""
    return cast_to_silver(raw).filter(passes_silver_filters())


def clean_and_flag(raw: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return the ``clean`` rows with ``OVERFLOW_FLAG`` for validation and the columns in ``also``."""
    fields = _resolve_raw_fields(raw)
    overflow = " OR ".join(
        _overflow_expr(fields[c.name]) for c in SILVER if c.dataType == INT
    )
    flag = f"({overflow}) IS TRUE AS {OVERFLOW_FLAG}"
    return raw.selectExpr(*_silver_select_exprs(fields), flag, *also).filter(
        passes_silver_filters()
    )
