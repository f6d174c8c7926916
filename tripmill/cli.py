"""Command-line interface. Run `python -m tripmill --help` for usage."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.months import Month
from tripmill.operators.cleaning import TRIP_RULES
from tripmill.operators.marts import dashboard_datasets
from tripmill.plans import all_layers, silver_updates
from tripmill.plans.audit import audit_silver, repair_layers
from tripmill.plans.lake import Lake
from tripmill.plans.quarantine import quarantine
from tripmill.plans.reissues import apply_reissue
from tripmill.plans.zone_lookup import apply_zone_updates, store_zones, zones_from_csv
from tripmill.queries.catalog import all_queries
from tripmill.session import build_session
from tripmill.sources.folders import Folder
from tripmill.sources.monthly import read_monthly_files
from tripmill.sources.zone_csv import read_lines
from tripmill.streaming.follow import stream_from_bronze


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    commands = {
        "run": (_run, "root source months zones target evolve-schema retry-delay"),
        "update": (_update, "root source months target evolve-schema retry-delay"),
        "land": (_land, "root source months replace"),
        "bronze": (_bronze, "root evolve-schema"),
        "silver": (_silver, "root zones months rule evolve-schema"),
        "gold": (_gold, "root changed-days"),
        "merge": (_merge, "root"),
        "backfill": (_backfill, "root months"),
        "follow": (_follow, "root"),
        "reissue": (_reissue, "root source months"),
        "retract": (_retract, "root ingest-date where"),
        "update-zones": (_update_zones, "root updates"),
        "quarantine": (_quarantine, "root"),
        "compact": (_compact, "root file-bytes"),
        "audit": (_audit, "root repair output"),
        "serve": (_serve, "root schema"),
        "superseded": (_superseded, "root"),
        "dashboard": (_dashboard, "root output"),
        "sql": (_sql, "root statement output"),
        "query": (_query, "name data month output"),
        "list": (_list, ""),
    }
    options = _option_specs()
    parser = argparse.ArgumentParser(prog="tripmill")
    parser.set_defaults(evolve_schema=False)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, option_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in [*option_names.split(), "conf"]:
            subparser.add_argument(f"--{option}", **options[option])
    return parser


def _option_specs() -> dict[str, dict]:
    month_spec = {"type": Month.parse, "metavar": "YYYY-MM"}
    key_value_spec = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }
    return {
        "root": {"required": True, "help": "the folder that holds all layers"},
        "source": {
            "required": True,
            "help": "path of a monthly file; {month} stands for YYYY-MM",
        },
        "zones": {
            "required": True,
            "help": "the zone lookup, as a .csv file or Parquet",
        },
        "updates": {"required": True, "help": "revised lookup rows, as Parquet"},
        "months": {"required": True, "nargs": "+", **month_spec},
        "target": {
            "nargs": "+",
            "help": "months to report; default --months",
            **month_spec,
        },
        "ingest-date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        "where": {"help": "a SQL condition on _ingested_at and _source_file"},
        "replace": {
            "action": "store_true",
            "help": "replace days that have landed before",
        },
        "evolve-schema": {
            "action": "store_true",
            "help": "accept added and missing columns",
        },
        "changed-days": {
            "action": "store_true",
            "help": "read only what has changed in silver",
        },
        "rule": {
            "help": "add or replace a validity rule, as a SQL condition",
            **key_value_spec,
        },
        "retry-delay": {
            "type": float,
            "default": all_layers.RETRY_DELAY_SECONDS,
            "help": "seconds before a failed stage is tried again",
        },
        "file-bytes": {
            "type": int,
            "default": silver_updates.TARGET_FILE_BYTES,
            "help": "the size of file to aim for",
        },
        "repair": {
            "action": "store_true",
            "help": "replay the damaged days from bronze",
        },
        "schema": {
            "required": True,
            "help": "the schema of the catalog that gets the names",
        },
        "statement": {
            "required": True,
            "help": "Spark SQL over bronze, silver and the rest",
        },
        "name": {
            "required": True,
            "choices": all_queries(),
            "metavar": "NAME",
            "help": "see list",
        },
        "data": {"required": True, "help": "the folder that holds the query's tables"},
        "month": {"help": "for queries that take one", **month_spec},
        "output": {
            "help": "a new folder for the result, as Parquet; otherwise its start is shown"
        },
        "conf": {"help": "a Spark setting", **key_value_spec},
    }


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _run(args: argparse.Namespace) -> None:
    """Load monthly files into landing and bronze, then rebuild silver and gold."""
    spark = _get_spark(args)
    all_layers.run_all_layers(
        read_monthly_files(spark, args.source, args.months),
        _read_zones(spark, args.zones),
        Folder(spark, args.root),
        target_months=args.target or args.months,
        evolve_schema=args.evolve_schema,
        retry_delay_seconds=args.retry_delay,
    )


def _update(args: argparse.Namespace) -> None:
    """Like run, but update silver and gold incrementally."""
    spark = _get_spark(args)
    all_layers.update_all_layers(
        read_monthly_files(spark, args.source, args.months),
        Folder(spark, args.root),
        add_months=args.target or args.months,
        evolve_schema=args.evolve_schema,
        retry_delay_seconds=args.retry_delay,
    )


def _land(args: argparse.Namespace) -> None:
    """Split monthly files into the landing folder."""
    source = read_monthly_files(_get_spark(args), args.source, args.months)
    all_layers.run_landing_stage(source, _open_lake(args).landing, args.replace)


def _bronze(args: argparse.Namespace) -> None:
    """Append newly landed files to bronze."""
    _open_lake(args).bronze.ingest()


def _silver(args: argparse.Namespace) -> None:
    """Store the zone lookup and rebuild silver."""
    lake = _open_lake(args)
    store_zones(_read_zones(_get_spark(args), args.zones), lake.zones)
    all_layers.run_silver_stage(
        lake, args.months, {**TRIP_RULES, **dict(args.rule)} if args.rule else None
    )


def _gold(args: argparse.Namespace) -> None:
    """Replace the four gold tables."""
    lake = _open_lake(args)
    lake.gold.refresh(lake.silver, everything=not args.changed_days)


def _merge(args: argparse.Namespace) -> None:
    """Merge newly ingested bronze rows into silver."""
    lake = _open_lake(args)
    silver_updates.merge_new_rows(lake.bronze.read(), lake.zones.read(), lake.silver)


def _backfill(args: argparse.Namespace) -> None:
    """Rebuild or add the given months in silver."""
    lake = _open_lake(args)
    for month in args.months:
        silver_updates.backfill_month(
            lake.bronze.read(), lake.zones.read(), lake.silver, month
        )


def _follow(args: argparse.Namespace) -> None:
    """Stream new bronze rows into silver and the demand and quality tables under ROOT/live."""
    stream_from_bronze(_open_lake(args), Folder(_get_spark(args), args.root) / "live")


def _reissue(args: argparse.Namespace) -> None:
    """Overwrite days in landing, silver and gold with reissued data."""
    apply_reissue(
        read_monthly_files(_get_spark(args), args.source, args.months), _open_lake(args)
    )


def _retract(args: argparse.Namespace) -> None:
    """Retract rows from silver by ingestion date or SQL condition."""
    if bool(args.ingest_date) == bool(args.where):
        raise SystemExit("retract takes either --ingest-date or --where")
    lake = _open_lake(args)
    bronze = lake.bronze.read()
    zones = lake.zones.read()
    if args.where:
        silver_updates.retract_rows(bronze, zones, lake.silver, args.where)
    else:
        silver_updates.retract_delivery(bronze, zones, lake.silver, args.ingest_date)


def _update_zones(args: argparse.Namespace) -> None:
    """Update the zone lookup and refresh the zone names in silver."""
    lake = _open_lake(args)
    apply_zone_updates(_get_spark(args).read.parquet(args.updates), lake.zones)
    silver_updates.refresh_zone_names(lake.zones.read(), lake.silver)


def _quarantine(args: argparse.Namespace) -> None:
    """Quarantine bronze rows that fail silver's month filter or rules, with rejection reasons."""
    lake = _open_lake(args)
    load_metadata = lake.silver.built()
    quarantine(
        lake.bronze.read(), lake.quarantine, load_metadata.months, load_metadata.rules
    )


def _compact(args: argparse.Namespace) -> None:
    """Compact silver's daily partitions that have too many files for their size."""
    silver_updates.compact_days(_open_lake(args).silver, args.file_bytes)


def _audit(args: argparse.Namespace) -> None:
    """Reconcile each day in silver against the cleaned bronze trips."""
    lake = _open_lake(args)
    if args.repair:
        findings = repair_layers(
            lake.bronze.read(), lake.zones.read(), lake.silver, lake.gold
        )
    else:
        findings = audit_silver(lake.bronze.read(), lake.silver)
    _write_or_show(findings.orderBy("trip_date"), args.output)


def _serve(args: argparse.Namespace) -> None:
    """Register all tables in the catalog; later commands keep the entries up to date."""
    Lake.serve(Folder(_get_spark(args), args.root), args.schema)


def _superseded(args: argparse.Namespace) -> None:
    """List the folders of earlier table versions, which are safe to remove."""
    for folder in _open_lake(args).superseded_folders():
        print(folder.path)


def _dashboard(args: argparse.Namespace) -> None:
    """Read the dashboard's data from the gold tables."""
    _write_or_show(dashboard_datasets(_open_lake(args).gold.read()), args.output)


def _sql(args: argparse.Namespace) -> None:
    """Run Spark SQL over the stored tables."""
    for name, df in _open_lake(args).read().items():
        df.createOrReplaceTempView(name)
    _write_or_show(_get_spark(args).sql(args.statement), args.output)


def _query(args: argparse.Namespace) -> None:
    """Run a predefined query."""
    query = all_queries()[args.name]
    if args.month and "month" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} takes no --month")
    query_kwargs = {"month": args.month} if args.month else {}
    _write_or_show(query(_get_spark(args), args.data, **query_kwargs), args.output)


def _list(_args: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name:30} {query.__doc__.splitlines()[0]}")


def _get_spark(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(settings=dict(args.conf))


def _open_lake(args: argparse.Namespace) -> Lake:
    return Lake.at(Folder(_get_spark(args), args.root), args.evolve_schema)


def _read_zones(spark: SparkSession, path: str) -> DataFrame:
    if path.lower().endswith(".csv"):
        return zones_from_csv(read_lines(spark, path))
    return spark.read.parquet(path)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(100, truncate=40)
