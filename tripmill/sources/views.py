"""Register stored tables as persistent views in the session catalog."""

from pyspark.sql.types import StructType

from tripmill.sources.folders import Folder


def point_view(
    view: str, folder: Folder, schema: StructType, merge_schema: bool = False
) -> None:
    """Create or replace a view over a folder's Parquet files, including files added later."""
    if any(name[0] not in "._" for name in folder.names()):
        columns = ", ".join(map(_quote_identifier, schema.names))
        source = f"parquet.{_quote_identifier(folder.uri())} WITH (mergeSchema = {merge_schema})"
        query = f"SELECT {columns} FROM {source}"
    else:
        # Spark cannot infer the schema without a data file.
        nulls = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
            for f in schema
        )
        query = f"SELECT {', '.join(nulls)} LIMIT 0"
    folder.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
