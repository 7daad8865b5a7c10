"""Column names, types and integrity constraints for all tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to types, as accepted by ``build_schema``."""
    return {field.name: field.dataType for field in schema}


def require_schema(actual: StructType, expected: StructType, target: str) -> None:
    """Raise ``ValueError`` unless the schemas have the same column names, types and order."""
    if actual.simpleString() != expected.simpleString():
        raise ValueError(
            f"{target} takes {expected.simpleString()}, not {actual.simpleString()}"
        )


# Trips

AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)
MEASURE_COLUMNS = ("trip_distance", *AMOUNT_COLUMNS)
EXTRA_FEE_COLUMNS = ("airport_fee", "cbd_congestion_fee")
ROUTE_KEY = ("pu_location_id", "do_location_id")
TRIP_NATURAL_KEY = ("vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE_KEY)
REQUIRED_TRIP_COLUMNS = ("pickup_datetime", "dropoff_datetime", "total_amount")

RAW = build_schema(
    vendorid=BIGINT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    ratecodeid=BIGINT,
    store_and_fwd_flag=STRING,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    **dict.fromkeys(AMOUNT_COLUMNS + EXTRA_FEE_COLUMNS, DOUBLE),
)
RAW_TEXT = build_schema(
    **{name: STRING for name in RAW.names if name not in EXTRA_FEE_COLUMNS}
)


def _trip_columns(key_type: DataType, measure_type: DataType) -> dict[str, DataType]:
    return {
        "vendor_id": key_type,
        "pickup_datetime": TIMESTAMP_NTZ,
        "dropoff_datetime": TIMESTAMP_NTZ,
        "passenger_count": INT,
        "trip_distance": measure_type,
        "rate_code_id": key_type,
        "pu_location_id": key_type,
        "do_location_id": key_type,
        "payment_type_id": key_type,
        **dict.fromkeys(AMOUNT_COLUMNS, measure_type),
    }


SILVER = build_schema(**_trip_columns(INT, DOUBLE))
TRIP_COLUMNS = tuple(SILVER.names)
FACT = build_schema(trip_id=BIGINT, **_trip_columns(BIGINT, MONEY))
QUARANTINE = build_schema(**get_column_types(SILVER), reasons=STRING)

# IDs that overflow 32 bits and missing IDs are both null in silver, but the warehouse accepts only
# missing ones. Silver files store this flag so the fact load does not have to reread the raw data.
OVERFLOW_FLAG = "_integer_overflow"
FLAGGED_SILVER = build_schema(**get_column_types(SILVER), **{OVERFLOW_FLAG: BOOLEAN})

# Maps silver column names to their raw source names.
RAW_NAMES = {name: name for name in TRIP_COLUMNS} | {
    "vendor_id": "vendorid",
    "pickup_datetime": "tpep_pickup_datetime",
    "dropoff_datetime": "tpep_dropoff_datetime",
    "rate_code_id": "ratecodeid",
    "pu_location_id": "pulocationid",
    "do_location_id": "dolocationid",
    "payment_type_id": "payment_type",
}


# Dimensions


@dataclass(frozen=True)
class Dimension:
    """A dimension table with a key, a label and an optional parent dimension."""

    table: str
    key: str
    label: str
    max_length: int
    label_required: bool = True
    parent: Dimension | None = None

    @property
    def schema(self) -> StructType:
        """The table schema: key, label and the foreign key to the parent, if any."""
        foreign_key = {self.parent.key: BIGINT} if self.parent else {}
        return build_schema(**{self.key: BIGINT, self.label: STRING}, **foreign_key)


BOROUGHS = Dimension("boroughs", "borough_id", "name", 50)
VENDORS = Dimension("taxi_vendors", "vendor_id", "name", 100)
PAYMENT_TYPES = Dimension("payment_types", "payment_type_id", "description", 50)
RATE_CODES = Dimension("rate_codes", "rate_code_id", "description", 50)
ZONES = Dimension(
    "taxi_zones", "zone_id", "name", 255, label_required=False, parent=BOROUGHS
)

# Parents come before their children.
DIMENSIONS = (BOROUGHS, VENDORS, PAYMENT_TYPES, RATE_CODES, ZONES)

TRIP_FOREIGN_KEYS = {
    "vendor_id": VENDORS,
    "rate_code_id": RATE_CODES,
    "pu_location_id": ZONES,
    "do_location_id": ZONES,
    "payment_type_id": PAYMENT_TYPES,
}

Dimensions = dict[Dimension, DataFrame]

ZONE_CHANGES = build_schema(
    change_id=BIGINT,
    changed_at=TIMESTAMP_NTZ,
    zone_id=BIGINT,
    name=STRING,
    borough_id=BIGINT,
)


# Price service

FEATURES = (
    "trip_distance",
    *ROUTE_KEY,
    "passenger_count",
    "pickup_hour",
    "pickup_day_of_week",
)
TARGET = "total_amount"

PRICE_REQUESTS = build_schema(
    request_id=BIGINT,
    requested_at=TIMESTAMP_NTZ,
    distance=DOUBLE,
    pu_loc=BIGINT,
    do_loc=BIGINT,
    passengers=INT,
    pickup_time=STRING,
)
QUOTE_FORMS = build_schema(
    form_id=BIGINT,
    submitted_at=TIMESTAMP_NTZ,
    pu_name=STRING,
    do_name=STRING,
    distance=DOUBLE,
    trip_date=DATE,
    trip_time=STRING,
    passengers=INT,
)
MODEL_METRICS = build_schema(
    dataset_rows=BIGINT,
    train_rows=BIGINT,
    test_rows=BIGINT,
    trees=INT,
    rmse=DOUBLE,
    baseline_rmse=DOUBLE,
)
