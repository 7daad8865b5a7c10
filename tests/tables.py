"""Builders for small input tables. All names, trips and corrupted values are synthetic test data."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from citytrips.schemas import MEASURE_COLUMNS, RAW_NAMES, RAW_TEXT
from citytrips.sources.inputs import SCHEMAS

NAN, INF = math.nan, math.inf
MONDAY_NOON = datetime(2025, 11, 3, 12, 0)
# DST transitions in the test time zone make the first time nonexistent and the second ambiguous.
SKIPPED_TIME = datetime(2025, 3, 9, 2, 30)
DOUBLED_TIME = datetime(2025, 11, 2, 1, 30, 0, 123456)

DIMENSION_ROWS = {
    "boroughs": [(1, "North"), (2, "South"), (3, "South"), (4, "Île"), (5, "x" * 51)],
    "taxi_vendors": [(1, "Acme Meters"), (2, "Bolt Meters"), (2**31, "Too far out")],
    "payment_types": [(0, "App"), (1, "Card"), (2, "")],
    "rate_codes": [(1, "Metered"), (2, "\U0001f695" * 50)],
    "taxi_zones": [
        (1, "Harbour", 1),
        (2, "Hill", 2),
        (3, "Hill", 3),
        (4, None, 4),
        (5, "hill", None),
        (6, "Prince's Quay", 9),
        (7, "", 5),
        (10, "Hill", 1),
        (11, "y" * 256, 1),
        (12, "￮", 4),
        (13, "\U0001f695", 4),
    ],
}


def raw_trip(**overrides):
    trip = {
        "vendorid": 1,
        "tpep_pickup_datetime": MONDAY_NOON,
        "tpep_dropoff_datetime": MONDAY_NOON + timedelta(minutes=15),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 1.5,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 13.0,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "cbd_congestion_fee": 0.0,
    }
    assert overrides.keys() <= trip.keys()
    return trip | overrides


def stored_trip(trip_id, **overrides):
    """Build the fact table row for ``raw_trip(**overrides)``."""
    raw = raw_trip(**overrides)
    row = {name: raw[raw_name] for name, raw_name in RAW_NAMES.items()}
    decimals = {
        name: Decimal(f"{row[name]:.2f}")
        for name in MEASURE_COLUMNS
        if row[name] is not None
    }
    return {"trip_id": trip_id} | row | decimals


def text_trip(**overrides):
    return {name: str(raw_trip()[name]) for name in RAW_TEXT.names} | overrides


def make_request(request_id, **overrides):
    defaults = {"requested_at": MONDAY_NOON, "distance": 2.0, "pu_loc": 1, "do_loc": 2}
    return {"request_id": request_id} | defaults | overrides


def make_form(form_id, **overrides):
    defaults = {"submitted_at": MONDAY_NOON, "pu_name": "Harbour", "do_name": "Hill"}
    return {"form_id": form_id} | defaults | overrides


def metered_trips(count, per_mile=3.0, seed=1):
    """Generate ``raw_trip`` overrides for trips priced by distance, with an evening surcharge."""
    rng, trips = random.Random(seed), []
    for _ in range(count):
        pickup = datetime(2025, 10, 10) + timedelta(minutes=rng.randrange(28 * 24 * 60))
        miles = round(rng.uniform(0.3, 20), 2)
        price = 4 + per_mile * miles + 6 * (pickup.hour >= 16) + rng.uniform(-1, 1)
        trips.append(
            {
                "tpep_pickup_datetime": pickup,
                "trip_distance": miles,
                "pulocationid": rng.choice([1, 2, 3, 5]),
                "passenger_count": rng.choice([1, 1, 2, 4]),
                "total_amount": round(price, 2),
            }
        )
    return trips


def _arrow_table(table, rows):
    schema = to_arrow_schema(SCHEMAS[table])
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table, rows):
    """Create a DataFrame with the schema of ``table`` from dicts or tuples."""
    return spark.createDataFrame(_arrow_table(table, rows), SCHEMAS[table])


def add_file(data_dir, table, rows):
    """Atomically add a Parquet file to ``table`` so a running stream never reads a partial file."""
    dataset_dir = Path(data_dir) / f"{table}.parquet"
    staging_path = Path(data_dir) / "upload"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(table, rows), staging_path)
    staging_path.rename(
        dataset_dir / f"part-{len(list(dataset_dir.iterdir())):04d}.parquet"
    )


def write(data_dir, **rows_by_table):
    """Write all input tables; omitted tables default to ``DIMENSION_ROWS`` or are left empty."""
    for table in SCHEMAS:
        add_file(
            data_dir, table, rows_by_table.get(table, DIMENSION_ROWS.get(table, []))
        )
    return str(data_dir)


def make_edge_case_tables(seed=7):
    """Generate rows that randomly mix nulls, duplicates, boundary values and malformed strings."""
    rng = random.Random(seed)

    def sample_overrides(choices, probability):
        return {
            name: rng.choice(values)
            for name, values in choices.items()
            if rng.random() < probability
        }

    timestamps = [
        SKIPPED_TIME,
        DOUBLED_TIME,
        datetime(2025, 10, 31, 23, 59, 59, 999999),
    ]
    timestamps += [
        datetime(2025, 11, 1),
        datetime(1969, 12, 31, 23),
        datetime(2071, 6, 5, 7),
    ]
    zone_ids = [None, 0, 1, 2, 3, 4, 5, 6, 7, 10, 11, 999]
    amounts = [
        None,
        0.0,
        -0.0,
        0.004,
        0.005,
        1.005,
        -1.005,
        2.675,
        1e-9,
        2.49,
        2.5,
        200.0,
        200.01,
    ]
    extreme_amounts = [
        NAN,
        INF,
        -INF,
        99_999_999.994,
        99_999_999.995,
        -99_999_999.995,
        1e300,
    ]
    fact_choices = {
        "vendorid": [None, 2, 3],
        "tpep_pickup_datetime": timestamps,
        "passenger_count": [None, 0, 6, -(2**31)],
        "trip_distance": [
            None,
            0.0,
            -0.01,
            -3.0,
            0.01,
            0.1,
            0.11,
            1.25,
            7.5,
            50.0,
            200.0,
            9e7,
        ],
        "ratecodeid": [None, 2, 7],
        "pulocationid": zone_ids,
        "dolocationid": zone_ids,
        "payment_type": [None, 0, 9],
        "tip_amount": [None, 0.0, 3.0],
        "total_amount": [0.0, -13.0, 0.01, 2.5, 14.5, 40.0, 199.99, 200.0, 5000.0],
    }
    raw_choices = fact_choices | {
        "vendorid": [None, 2, 3, 2**31],
        "tpep_pickup_datetime": [None, *timestamps],
        "tpep_dropoff_datetime": [None, *timestamps],
        "passenger_count": [None, 0, 6, -(2**31), -(2**31) - 1],
        "trip_distance": fact_choices["trip_distance"] + [0.004, 199.99, NAN, INF, 1e9],
        "dolocationid": [*zone_ids, 2**31 - 1, 10**10],
        **dict.fromkeys(
            ["extra", "total_amount", "airport_fee"],
            amounts + extreme_amounts + [-13.0],
        ),
    }
    numeric_strings = [
        None,
        "",
        "  ",
        "N/A",
        " 2 ",
        "2.9",
        "-2.9",
        "-.9",
        "+3.",
        ".",
        "002",
        "1e2",
        "2\n",
    ]
    numeric_strings += [
        "1.25E+01",
        "12,50",
        "$5",
        "NaN",
        "Infinity",
        "1d",
        "\t2",
        "٢",
        "0x10",
    ]
    numeric_strings += [
        "2147483647.9",
        "2147483648",
        "-2147483648.9",
        "0." + "9" * 30,
        "7" * 3000 + "x",
    ]
    timestamp_strings = [
        None,
        "",
        "2025-01-31T23:59:59",
        " 2025-03-09 02:30:00 ",
        "2025-02-29 10:00:00",
    ]
    timestamp_strings += [
        "2024-02-29 10:00:00",
        "2025-01-05",
        "2025-01-05 24:00:00",
        "2025-01-05 10:00",
    ]
    timestamp_strings += [
        "2025-1-5 10:00:00",
        "2025-01-05 10:00:60",
        "2025-01-05 10:00:00Z",
        "01/28/2025",
    ]
    timestamp_strings += [
        "0000-01-01 00:00:00",
        "2025-01-05 10:00:00\n",
        "2025-01-05T07",
    ]
    text_choices = dict.fromkeys(
        ["vendorid", "passenger_count", "trip_distance", "extra"], numeric_strings
    )
    text_choices |= dict.fromkeys(
        ["tpep_pickup_datetime", "tpep_dropoff_datetime"], timestamp_strings
    )
    distances = [
        None,
        NAN,
        INF,
        -INF,
        -1.0,
        -0.0,
        0.09,
        0.1,
        17.0,
        17.01,
        50.0,
        65.0,
        65.01,
    ]
    common_choices = {"distance": distances, "passengers": [0, 1, 6, 7]}
    request_choices = common_choices | {
        "requested_at": timestamps,
        "pickup_time": timestamp_strings,
    }
    request_choices |= dict.fromkeys(["pu_loc", "do_loc"], [*zone_ids, 10**10])
    zone_names = [
        None,
        "",
        "Hill",
        "hill",
        "Hill ",
        "Harbour",
        "Prince's Quay",
        "Nowhere",
    ]
    form_choices = common_choices | {
        "submitted_at": timestamps,
        "pu_name": zone_names,
        "do_name": zone_names,
    }
    form_choices["trip_date"] = [date(2025, 3, 9), date(2026, 1, 26)]
    form_choices["trip_time"] = ["02:30", "00:00", "23:59"]
    form_choices["trip_time"] += ["24:00", "9:05", " 10:00", "10:00\n", "", "7pm"]

    requests = [
        make_request(i, **sample_overrides(request_choices, 0.5)) for i in range(400)
    ]
    return {
        "raw_trips": [
            raw_trip(**sample_overrides(raw_choices, 0.2)) for _ in range(2500)
        ],
        "trip_history": [
            stored_trip(3 * n - 5, **sample_overrides(fact_choices, 0.3))
            for n in range(1200)
        ],
        "text_trips": [
            text_trip(**sample_overrides(text_choices, 0.4)) for _ in range(600)
        ],
        "price_requests": requests + rng.choices(requests, k=100),
        "quote_forms": [
            make_form(i, **sample_overrides(form_choices, 0.4)) for i in range(500)
        ],
        "zone_changes": [
            (
                i,
                rng.choice(timestamps[:2]),
                rng.choice([None, 2**31, *range(1, 25)]),
                rng.choice([*zone_names, "é" * 255, "é" * 256]),
                rng.choice([None, 1, 2, 9]),
            )
            for i in range(80)
        ],
    }
