"""Column expressions for derived trip attributes."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.clock import MICROS_PER_SECOND, micros_between
from tripmill.schema import DESTINATION, DROPOFF, INGESTED_AT, ORIGIN, PICKUP

# Source payment codes mapped to their report labels.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
OTHER_PAYMENT = "Other"
CARD, CASH, UNKNOWN_PAYMENT = 1, 2, 5
METERED_RATE = 1


def trip_date() -> Column:
    """Return the pickup date."""
    return F.expr(f"to_date({PICKUP}) AS trip_date")


def pickup_hour() -> Column:
    """Return the pickup hour, 0 to 23."""
    return F.expr(f"hour({PICKUP}) AS pickup_hour")


def period_start() -> Column:
    """Return the start hour of the pickup's six-hour period: 0, 6, 12 or 18."""
    return F.expr(f"hour({PICKUP}) - hour({PICKUP}) % 6 AS period_start")


def ingest_date() -> Column:
    """Return the date the row was ingested into bronze."""
    return F.expr(f"to_date({INGESTED_AT}) AS ingest_date")


def payment_type_label(
    labels: Mapping[int, str] = PAYMENT_LABELS, default: str = OTHER_PAYMENT
) -> Column:
    """Map the payment code to its label, using `default` for null and unmapped codes."""
    lookup = F.create_map(*(F.lit(item) for entry in labels.items() for item in entry))
    label = F.try_element_at(lookup, "payment_type")
    return F.coalesce(label, F.lit(default)).alias("payment_type_label")


def duration_micros() -> Column:
    """Return the trip duration in microseconds."""
    return micros_between(F.col(PICKUP), F.col(DROPOFF))


def duration_seconds() -> Column:
    """Return the trip duration in fractional seconds."""
    return duration_micros() / MICROS_PER_SECOND


def has_route() -> Column:
    """Return whether both location IDs are non-null."""
    return F.expr(f"{ORIGIN} IS NOT NULL AND {DESTINATION} IS NOT NULL")


def fingerprint(columns: Iterable[str], seed: int = 0) -> Column:
    """Compute a deterministic 64-bit row hash over the given columns.

    `xxhash64` skips nulls, so (null, 5) and (5, null) would collide without the null flags.
    """
    hash_args = "".join(f", `{name}`, isnull(`{name}`)" for name in columns)
    return F.expr(f"xxhash64({seed:d}{hash_args})")
