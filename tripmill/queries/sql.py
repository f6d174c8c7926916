"""DuckDB SQL fragments shared by the reference queries.

Rules and labels are duplicated on purpose to keep the tests independent of the Spark code.
"""

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TRIP = f"""vendor_id, {PICKUP}, {DROPOFF}, passenger_count, trip_distance, rate_code,
    store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, tip_amount,
    tolls_amount, congestion_surcharge, airport_fee, total_amount"""

DAY = f"CAST({PICKUP} AS DATE)"
HOUR = f"CAST(hour({PICKUP}) AS INTEGER)"
DURATION_MICROS = f"(epoch_us({DROPOFF}) - epoch_us({PICKUP}))"
HAS_ROUTE = "pulocationid IS NOT NULL AND dolocationid IS NOT NULL"
PAYMENT_LABEL = """CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash'
    WHEN 3 THEN 'No charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown'
    WHEN 6 THEN 'Voided trip' ELSE 'Other' END"""

IN_MONTH = f"coalesce(year({PICKUP}) = 2024 AND month({PICKUP}) = 1, false)"
IS_VALID = f"""coalesce({DROPOFF} > {PICKUP} AND trip_distance >= 0 AND fare_amount >= 0
    AND passenger_count >= 1, false)"""

PASSING_ROWS = f"(SELECT * FROM trips_raw WHERE {IN_MONTH} AND {IS_VALID})"
CLEAN_TRIPS = f"(SELECT DISTINCT {TRIP} FROM {PASSING_ROWS})"
FIRST_SEEN = (
    f"(SELECT {TRIP}, min(_ingested_at) AS first_seen FROM {PASSING_ROWS} GROUP BY ALL)"
)
LOCATION_DAYS = f"""(
    SELECT grid.*, count(t.pulocationid) AS trip_count,
        CAST(coalesce(sum(CAST(total_amount AS DECIMAL(28, 2))), 0) * 100 AS BIGINT) AS cents
    FROM (SELECT pulocationid, DATE '2024-01-01' + CAST(unnest(range(31)) AS INTEGER) AS trip_date
        FROM {CLEAN_TRIPS} WHERE pulocationid IS NOT NULL GROUP BY pulocationid) grid
    LEFT JOIN {CLEAN_TRIPS} t ON t.pulocationid = grid.pulocationid AND {DAY} = trip_date
    GROUP BY ALL)"""
REVISED_ZONES = """(
    SELECT locationid, borough, zone, service_zone FROM zone_updates
    QUALIFY row_number() OVER (
        PARTITION BY locationid ORDER BY effective_at DESC, update_id DESC) = 1
    UNION ALL SELECT * FROM zones WHERE locationid NOT IN (SELECT locationid FROM zone_updates))"""


def with_zone_names(trips: str = CLEAN_TRIPS, zones: str = "zones") -> str:
    """Return a subquery that adds pickup and dropoff borough and zone names to trips."""
    return f"""(SELECT t.*, p.borough AS pickup_borough, p.zone AS pickup_zone,
        d.borough AS dropoff_borough, d.zone AS dropoff_zone
        FROM {trips} t LEFT JOIN {zones} p ON p.locationid = t.pulocationid
        LEFT JOIN {zones} d ON d.locationid = t.dolocationid)"""


def is_reissued(alias: str) -> str:
    """Return a predicate matching monthly rows whose source month and pickup date were reissued."""
    return f"""EXISTS (SELECT 1 FROM trips_reissued r WHERE r._source_month = {alias}._source_month
        AND CAST(r.{PICKUP} AS DATE) IS NOT DISTINCT FROM CAST({alias}.{PICKUP} AS DATE))"""


def to_cents(amount: str) -> str:
    """Return SQL that converts an amount to integer cents (hundredths)."""
    return f"CAST(CAST({amount} AS DECIMAL(28, 2)) * 100 AS HUGEINT)"


def total(amount: str = "total_amount") -> str:
    """Return SQL for the sum of an amount, exact to the cent."""
    return f"(CAST(sum({to_cents(amount)}) AS DOUBLE) / 100)"


def mean(amount: str) -> str:
    """Return SQL for the mean to two decimal places, rounding half away from zero."""
    sum_cents = f"sum({to_cents(amount)})"
    count = f"count({amount})"
    mean_cents = (
        f"sign({sum_cents}) * ((2 * abs({sum_cents}) + {count}) // (2 * {count}))"
    )
    return f"(CAST({mean_cents} AS DOUBLE) / 100)"


def nearest_rank(expr: str, percentile: int) -> str:
    """Return SQL for the nearest-rank percentile of a group's non-null values."""
    return f"list({expr} ORDER BY {expr} NULLS LAST)[(count({expr}) * {percentile} + 99) // 100]"


def timestamp_from_text(text: str) -> str:
    """Return SQL that parses a timestamp string, yielding null if it is incomplete or invalid."""
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    trimmed = f"trim({text}, ' ')"
    return f"""CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {trimmed} NOT LIKE '0000%'
        THEN TRY_CAST({trimmed} AS TIMESTAMP) END"""


def column_types(table: str) -> str:
    """Return a subquery listing each `column_name` in a table with its Spark type as `kind`."""
    return f"""(SELECT lower(column_name) AS column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS kind
        FROM (DESCRIBE {table}))"""
