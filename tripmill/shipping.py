"""Distribute this package to executors for jobs that run Python code in tasks."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tripmill.sources.scratch import scratch_folder

_PACKAGE = Path(__file__).parent
_ARCHIVE = "tripmill-tasks.zip"

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add the package to the executors' Python path once per application, avoiding an install."""
    app_id = spark.sparkContext.applicationId
    # If the package was imported from an archive, it was already submitted with the application.
    if app_id in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in sorted(_PACKAGE.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE.parent))
    folder = scratch_folder(spark, "package")
    folder.create_bytes(_ARCHIVE, zip_buffer.getvalue())
    spark.sparkContext.addPyFile((folder / _ARCHIVE).escaped_uri())
    _shipped_app_ids.add(app_id)
