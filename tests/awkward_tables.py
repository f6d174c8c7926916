"""A full set of small synthetic input tables covering the jobs' boundary conditions.

Values are sampled from short lists, so ties, nulls, duplicates and near duplicates are common.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests import builders
from tripmill.schema import CHARGE_COLUMNS, DROPOFF, PICKUP, TRIP_SCHEMA

ONE_MICROSECOND = timedelta(microseconds=1)
PICKUP_TIMES = [
    datetime(2024, 1, 1),
    datetime(2024, 1, 8, 6),
    datetime(2024, 1, 8, 7, 15),
    datetime(2024, 1, 17, 23, 45),
    datetime(2024, 1, 25),
    datetime(2024, 1, 27, 12),
    datetime(2024, 1, 31, 23),
]
# The last timestamp falls in a daylight saving gap in the test session's time zone.
OUT_OF_RANGE_PICKUP_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2024, 2, 2, 9),
    datetime(2071, 6, 21),
    datetime(2024, 9, 29, 3),
]
OFFSETS = [
    -ONE_MICROSECOND,
    ONE_MICROSECOND,
    *(timedelta(minutes=m) for m in (0, 0, 0.5, 15, 30, 60)),
]
DURATIONS = [
    timedelta(seconds=s) for s in (-60, 0, 0.25, 30, 60, 600, 600, 601.5, 900, 3e5)
]
INGEST_TIMES = [
    datetime(2024, 1, 4),
    datetime(2024, 1, 20) - ONE_MICROSECOND,
    datetime(2024, 1, 20),
    datetime(2024, 1, 28, 2, 0, 0, 250000),
    datetime(2024, 1, 29) - ONE_MICROSECOND,
    datetime(2024, 2, 4),
]
FILES = [
    "/in/a.parquet",
    "/in/B.parquet",
    "/in/é %20.parquet",
    "/in/～",
    "/in/\U0001f695",
]
LOCATIONS = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 999, -1, 2**62, None]
EXTREME_VALUES = [
    {DROPOFF: datetime.max},
    {DROPOFF: datetime.min},
    {PICKUP: datetime(1, 1, 2)},
    {PICKUP: datetime(9999, 12, 20)},
    {"fare_amount": -0.0, "trip_distance": -0.0},
    {"total_amount": 99_999_999_999.99},
    {"vendor_id": -(2**63), "pulocationid": -(2**63), "dolocationid": 2**63 - 1},
    dict.fromkeys(TRIP_SCHEMA.names),
]


def write(output_dir: Path, empty: bool = False, seed: int = 7) -> str:
    """Write every table to `output_dir` as Parquet and return the directory path."""
    for name, table in _tables(random.Random(seed)).items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _tables(rng: random.Random) -> dict[str, pa.Table]:
    raw = _random_trips(rng, 2000) + [
        builders.trip() | overrides for overrides in EXTREME_VALUES
    ]
    monthly = [
        trip | {"month": rng.choice(["2024-01", "2024-02"])}
        for trip in _random_trips(rng, 150)
    ]
    reissued = [
        trip | {"tip_amount": rng.choice([trip["tip_amount"], 9.99])}
        for trip in monthly
        if trip["month"] == "2024-01"
        and (trip[PICKUP] is None or trip[PICKUP].day == 8)
    ]
    reissued.append(monthly[0] | {PICKUP: datetime(2024, 1, 2)})
    return {
        "trips_raw": _build_table(
            raw,
            _ingested_at=[rng.choice(INGEST_TIMES) for _ in raw],
            _source_file=[rng.choice(FILES) for _ in raw],
        ),
        "trips_monthly": _build_table(
            monthly, _source_month=[trip["month"] for trip in monthly]
        ),
        "trips_reissued": _build_table(
            reissued, _source_month=[trip["month"] for trip in reissued]
        ),
        "trips_legacy": _legacy_schema_table(rng),
        "trips_extended": _extended_schema_table(rng),
        **_build_zone_tables(),
    }


def _random_trips(rng: random.Random, min_count: int) -> list[dict]:
    trips = []
    while len(trips) < min_count:
        trip = _random_trip(rng)
        reversal = {
            name: trip[name] and -trip[name] for name in ("fare_amount", "total_amount")
        }
        variants = [
            {},
            {},
            {},
            reversal,
            {"tip_amount": 0.01},
            {"store_and_fwd_flag": "n"},
        ]
        trips += [
            trip,
            *(trip | overrides for overrides in rng.sample(variants, rng.randrange(4))),
        ]
    return trips


def _random_trip(rng: random.Random) -> dict:
    default_pickup = rng.choice(PICKUP_TIMES) + rng.choice(OFFSETS)
    pickup = (
        rng.choice(OUT_OF_RANGE_PICKUP_TIMES) if rng.random() < 0.15 else default_pickup
    )
    trip = {
        "vendor_id": rng.choice([1, 1, 2, None]),
        PICKUP: pickup,
        DROPOFF: (pickup or default_pickup) + rng.choice(DURATIONS),
        "passenger_count": rng.choice([1] * 9 + [0, 5, 2**53 + 1, 2**53]),
        "trip_distance": rng.choice(
            [0.0, 0.99, 1.0, 2.0, 2.01, 5.0, 50.0, 88288.22] * 2 + [-0.01]
        ),
        "rate_code": rng.choice([1, 1, 1, 2, None]),
        "store_and_fwd_flag": rng.choice(["N", "N", "", None]),
        "pulocationid": rng.choice(LOCATIONS),
        "dolocationid": rng.choice(LOCATIONS),
        "payment_type": rng.choice([1, 1, 1, 1, 2, 2, 0, 3, 4, 5, 6, 7, None]),
        "fare_amount": rng.choice(
            [0.0, 0.01, 10.0, 10.01, 10.07, 10.29, 11.15, 7e9] * 2 + [-0.5]
        ),
        "extra": rng.choice([0.0, 0.1, None]),
        "tip_amount": rng.choice([0.0, 0.2, 2.0, 2.01, -2.01, None]),
        "tolls_amount": rng.choice([0.0, 6.15]),
        "congestion_surcharge": rng.choice([2.25, None]),
        "airport_fee": rng.choice([0.0, 1.9, None]),
    }
    total_charges = round(sum(trip[name] or 0 for name in CHARGE_COLUMNS), 2)
    trip["total_amount"] = rng.choice(
        [total_charges, total_charges, round(total_charges + 0.01, 2), -6.0, None]
    )
    if rng.random() < 0.08:
        trip[
            rng.choice([DROPOFF, "passenger_count", "trip_distance", "fare_amount"])
        ] = None
    return trip


def _build_table(trips: list[dict], **columns: list | pa.Array) -> pa.Table:
    table = pa.Table.from_pylist(trips, to_arrow_schema(TRIP_SCHEMA))
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def _legacy_schema_table(rng: random.Random) -> pa.Table:
    # Synthetic timestamps and counts, including deliberately corrupted values.
    timestamp_strings = [
        *("2023-12-01 00:00:00", "2023-12-31T23:59:59", "  2023-11-30 08:00:00 ", None),
        *("0001-01-01 00:00:00", "2024-02-29 12:00:00", "2024-09-29 03:00:00"),
        *(
            "0000-01-01 00:00:00",
            "2023-02-29 12:00:00",
            "2023-12-01 24:00:00",
            "",
            "N/A",
        ),
        *(
            "2023-12-01 10:00:60",
            "2023-12-01 10:00",
            "2023-12-01 10:00:00.5",
            "2023-12-01",
        ),
        *("2023-12-01 10:00:00\n", "\t2023-12-01 10:00:00", "2023-12-01 10:00:00Z"),
    ]
    passenger_counts = [1.0, 0.0, -3.0, 1.5, 1e18, 2.0**63, -(2.0**63), 1e300, None]
    trips = _random_trips(rng, 80)
    table = _build_table(
        trips,
        **{
            column: [rng.choice(timestamp_strings) for _ in trips]
            for column in (PICKUP, DROPOFF)
        },
        passenger_count=[rng.choice(passenger_counts) for _ in trips],
        payment_type=pa.array([trip["payment_type"] for trip in trips], pa.int32()),
        _source_month=["2023-12"] * len(trips),
    )
    return table.drop_columns("airport_fee")


def _extended_schema_table(rng: random.Random) -> pa.Table:
    notes = [None, "", " ", 'a "b"\n\tc', "港" * 20_001]
    trips = _random_trips(rng, 30)
    return _build_table(
        trips,
        access_fee=[rng.choice([None, 0.75]) for _ in trips],
        driver_note=[rng.choice(notes) for _ in trips],
        _source_month=["2024-03"] * len(trips),
    )


def _build_zone_tables() -> dict[str, pa.Table]:
    zones = [
        (1, "North", "Alpha", "Central"),
        (2, "North", "alpha ", "Central"),
        (3, "North", "Alpha", "Outer"),
        (4, "South", "Alpha", None),
        (5, None, 'Bêta, "old"', "Airport"),
        (6, "", None, "Outer"),
        (7, None, None, None),
        (40, "South", "Unused", "Outer"),
    ]
    updates = [
        (4, 1, "North", "Omega", "Central", datetime(2024, 1, 8, 6)),
        (3, 1, "West", "Entered earlier", "Central", datetime(2024, 1, 8, 6)),
        (1, 1, None, "Last", "Central", datetime(2024, 1, 25)),
        (2, 2, "North", "alpha ", "Central", datetime(2023, 12, 1)),
        (5, 7, None, None, None, datetime(2024, 1, 2)),
        (6, 8, "East", "New", "Outer", datetime(2024, 1, 18)),
        (7, 4, "South", "Alpha", "Outer", datetime(2024, 2, 20)),
    ]
    # Synthetic CSV that mixes valid and deliberately malformed lines.
    csv_lines = [
        *(
            '"LocationID","Borough","Zone","service_zone"',
            None,
            "",
            '1,"North",Alpha,"Central"',
        ),
        *(
            '"001",Again,Again,Again',
            '2,"a,b","say ""hi""",c\\',
            '3,"N/A", N/A,#N/A N/A',
            "4,,,",
        ),
        *(
            '5,a"b,c,d',
            '5,"open,c,d',
            '5,"a"b,c,d',
            "5,a,b",
            "5,a,b,c,d",
            '5,"""","",NA',
        ),
        *("-6,a,b,c", " 6,a,b,c", "٦,a,b,c", "9" * 19 + ",a,b,c", "9" * 18 + ",a,b,c"),
        '7,a,"' + 'x""' * 20_000 + '",港区',
    ]
    column_names = ["locationid", "borough", "zone", "service_zone"]
    return {
        "zones": pa.table(list(zip(*zones)), column_names),
        "zone_updates": pa.table(
            list(zip(*updates)), ["update_id", *column_names, "effective_at"]
        ),
        "zone_csv_lines": pa.table(
            {"line_no": range(len(csv_lines), 0, -1), "line_text": csv_lines[::-1]}
        ),
    }
