"""The four gold aggregates and the dashboard datasets derived from them."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.clock import day_label
from tripmill.functions.measures import (
    partial_aggregates,
    measures,
    measures_from_partials,
)
from tripmill.functions.trips import payment_type_label, pickup_hour, trip_date
from tripmill.operators.joins import union_all

TOP_ZONE_COUNT = 10


@dataclass(frozen=True)
class Mart:
    """A gold table definition: grouping keys over silver, measures and display settings."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[str, ...]
    preview_rows: int
    ranked_by: str | None = None

    @property
    def daily_keys(self) -> tuple[str, ...]:
        """This table's grain in `daily_totals`: its grouping keys plus the trip date."""
        return tuple(sorted({"trip_date", *self.keys}))

    def aggregate(self, trips: DataFrame) -> DataFrame:
        """Compute the table from clean trips, batch or streaming."""
        return (
            _with_grouping_keys(trips)
            .groupBy(*self.keys)
            .agg(*measures(*self.measures))
        )

    def roll_up(self, totals: DataFrame) -> DataFrame:
        """Compute the table from `daily_totals`."""
        mart_totals = totals.filter(F.col("grain") == ",".join(self.daily_keys))
        return mart_totals.groupBy(*self.keys).agg(
            *measures_from_partials(*self.measures)
        )

    def order(self) -> list[Column]:
        """Return a deterministic display order: the ranking measure, if any, then the keys."""
        ranking = [F.desc_nulls_last(self.ranked_by)] if self.ranked_by else []
        return [*ranking, *map(F.asc_nulls_last, self.keys)]


DAILY_SUMMARY = Mart(
    "daily_summary",
    keys=("trip_date",),
    measures=("trip_count", "total_revenue", "avg_fare", "avg_distance"),
    preview_rows=5,
)
REVENUE_BY_ZONE = Mart(
    "revenue_by_zone",
    keys=("pickup_borough", "pickup_zone"),
    measures=("trip_count", "total_revenue", "avg_fare"),
    preview_rows=TOP_ZONE_COUNT,
    ranked_by="total_revenue",
)
HOURLY_PATTERNS = Mart(
    "hourly_patterns",
    keys=("pickup_hour",),
    measures=("trip_count", "avg_fare"),
    preview_rows=24,
)
PAYMENT_TYPE_BREAKDOWN = Mart(
    "payment_type_breakdown",
    keys=("payment_type_label",),
    measures=("trip_count", "total_revenue", "avg_tip"),
    preview_rows=7,
    ranked_by="trip_count",
)
MARTS = (DAILY_SUMMARY, REVENUE_BY_ZONE, HOURLY_PATTERNS, PAYMENT_TYPE_BREAKDOWN)
_ALL_KEYS = tuple(key for mart in MARTS for key in mart.keys)


def daily_totals(trips: DataFrame, marts: Iterable[Mart] = MARTS) -> DataFrame:
    """Compute daily partial aggregates for all marts in one scan and one shuffle.

    The few hundred rows per day roll up exactly, so a changed day can be recomputed independently.
    `grain` lists each row's grouping keys.
    """
    grains = sorted({mart.daily_keys for mart in marts})
    keys = sorted({key for grain in grains for key in grain})
    grain = F.concat_ws(",", *(F.when(F.grouping(key) == 0, key) for key in keys))
    grouped = _with_grouping_keys(trips).groupingSets(grains, *keys)
    return grouped.agg(grain.alias("grain"), *partial_aggregates())


def union_gold_tables(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four gold tables, tagging rows with `gold_table`; missing columns are null."""
    measure_names = dict.fromkeys(name for mart in MARTS for name in mart.measures)
    rows = union_all(
        df.withColumn("gold_table", F.lit(name)) for name, df in gold.items()
    )
    return rows.select("gold_table", *_ALL_KEYS, *measure_names)


def top_zones(revenue_by_zone: DataFrame, count: int = TOP_ZONE_COUNT) -> DataFrame:
    """Return the top zones by revenue, with their 1-based rank as `position`."""
    order = REVENUE_BY_ZONE.order()
    position = F.row_number().over(Window.orderBy(*order))
    return (
        revenue_by_zone.orderBy(*order)
        .limit(count)
        .select(position.alias("position"), "*")
    )


def dashboard_datasets(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Build ordered data points for the four dashboard charts from gold tables keyed by name."""
    zone_label = F.concat_ws(
        " / ", *(F.coalesce(key, F.lit("?")) for key in REVENUE_BY_ZONE.keys)
    )
    hour_label = F.format_string("%02d", "pickup_hour")

    def build_panel(name: str, mart: Mart, label: Column, value_col: str) -> DataFrame:
        return gold[mart.name].select(
            F.lit(name).alias("panel"),
            label.alias("label"),
            F.col(value_col).cast("double").alias("value"),
            F.expr(mart.ranked_by or "0").alias("ranking"),
            *mart.keys,
        )

    points = union_all(
        [
            build_panel(
                "daily_revenue", DAILY_SUMMARY, day_label("trip_date"), "total_revenue"
            ),
            build_panel("top_zones", REVENUE_BY_ZONE, zone_label, "total_revenue"),
            build_panel("trips_by_hour", HOURLY_PATTERNS, hour_label, "trip_count"),
            build_panel(
                "payment_mix",
                PAYMENT_TYPE_BREAKDOWN,
                F.col("payment_type_label"),
                "trip_count",
            ),
        ]
    )
    order = [F.desc_nulls_last("ranking"), *map(F.asc_nulls_last, _ALL_KEYS)]
    position = F.row_number().over(Window.partitionBy("panel").orderBy(order))
    return points.select("panel", position.alias("position"), "label", "value").filter(
        (F.col("panel") != "top_zones") | (F.col("position") <= TOP_ZONE_COUNT)
    )


def _with_grouping_keys(trips: DataFrame) -> DataFrame:
    """Add grouping keys, keeping any stored `trip_date` so days can be recomputed independently."""
    dated = (
        trips
        if "trip_date" in trips.columns
        else trips.withColumn("trip_date", trip_date())
    )
    keys = {"pickup_hour": pickup_hour(), "payment_type_label": payment_type_label()}
    return dated.withColumns(keys)
