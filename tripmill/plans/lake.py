"""Data lake layers and their directory layout under a single root folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.functions.measures import measures
from tripmill.functions.money import exact_sum_or_zero
from tripmill.functions.trips import pickup_hour
from tripmill.operators.joins import union_all
from tripmill.operators.marts import HOURLY_PATTERNS
from tripmill.plans.gold import Gold
from tripmill.plans.silver import Silver
from tripmill.sources.folders import Folder, Journal
from tripmill.sources.landing import Landing
from tripmill.sources.tables import Table
from tripmill.streaming.bronze import BronzeTable
from tripmill.streaming.files import AppendOnlyTable

# Catalog view names. Gold tables use their mart names.
BRONZE_NAME = "taxi_trips_raw"
ZONES_NAME = "taxi_zone_lookup"
SILVER_NAME = "taxi_trips_clean"
QUARANTINE_NAME = "taxi_trips_quarantined"


@dataclass(frozen=True)
class Lake:
    """All tables maintained by the pipeline."""

    landing: Landing
    bronze: BronzeTable
    zones: Table
    silver: Silver
    quarantine: Table
    gold: Gold

    @classmethod
    def at(cls, root: Folder, evolve_schema: bool = False) -> "Lake":
        """Return the standard layout. `evolve_schema` lets source files add or omit columns."""
        namespace = (_naming_journal(root).latest() or {}).get("namespace")

        def qualify_name(name: str) -> str | None:
            return namespace and f"{namespace}.{name}"

        raw_table = AppendOnlyTable(
            root / "bronze" / "trips",
            root / "checkpoints" / "bronze",
            qualify_name(BRONZE_NAME),
        )
        return cls(
            landing=Landing(root / "landing"),
            bronze=BronzeTable(root / "landing", raw_table, evolve_schema),
            zones=Table(root / "silver" / "zones", view=qualify_name(ZONES_NAME)),
            silver=Silver(root / "silver" / "trips", qualify_name(SILVER_NAME)),
            quarantine=Table(
                root / "silver" / "quarantine", view=qualify_name(QUARANTINE_NAME)
            ),
            gold=Gold(root / "gold", namespace=namespace),
        )

    @classmethod
    def serve(cls, root: Folder, namespace: str) -> "Lake":
        """Register each table as a persistent view in a catalog schema, for dashboards and SQL.

        The namespace is saved with the lake, so later writes update these views automatically.
        """
        root.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", {"name": namespace}
        )
        if _naming_journal(root).latest() != {"namespace": namespace}:
            _naming_journal(root).add({"namespace": namespace})
        lake = cls.at(root)
        for table in (lake.bronze.table, *lake._tables().values()):
            table.point_view()
        return lake

    def read(self) -> dict[str, DataFrame]:
        """Read all existing tables, keyed by name."""
        existing = {
            name: table.read()
            for name, table in self._tables().items()
            if table.exists()
        }
        return {"bronze": self.bronze.read()} | existing

    def superseded_folders(self) -> list[Folder]:
        """List the folders of superseded table versions, which a retention policy may delete."""
        tables = self._tables().values()
        return [folder for table in tables for folder in table.superseded_folders()]

    def totals(self) -> DataFrame:
        """Return the row count, trip count and total billed amount for each layer."""
        silver = self.silver.read()
        gold = self.gold.read()
        facts = {
            "landing": self.landing.read(),
            "bronze": self.bronze.read(),
            "silver": silver,
        }
        # The hourly mart has no revenue column, so derive hourly revenue from silver.
        revenue = silver.groupBy(pickup_hour()).agg(*measures("total_revenue"))
        gold[HOURLY_PATTERNS.name] = gold[HOURLY_PATTERNS.name].join(
            revenue, "pickup_hour", "left"
        )
        return union_all(
            [
                _summarize_table(name, df, "1", "total_amount")
                for name, df in facts.items()
            ]
            + [
                _summarize_table(name, df, "trip_count", "total_revenue")
                for name, df in gold.items()
            ]
        )

    def _tables(self) -> dict[str, Table]:
        return {
            "zones": self.zones,
            "silver": self.silver.table,
            "quarantine": self.quarantine,
            "daily_totals": self.gold.totals,
        } | {mart.name: self.gold.table(mart) for mart in self.gold.marts}


def _naming_journal(root: Folder) -> Journal:
    return Journal(root / "_naming")


def _summarize_table(
    name: str, df: DataFrame, trip_count_expr: str, amount_col: str
) -> DataFrame:
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(F.expr(trip_count_expr)), F.lit(0)).alias("trip_count"),
        exact_sum_or_zero(amount_col).alias("amount_sum"),
    )
