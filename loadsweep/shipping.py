"""Distribute the library's Python code to the executors."""

from __future__ import annotations

import io
import os
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from loadsweep.session import new_work_folder
from loadsweep.sources.filesystem import write_bytes

_CODE_ARCHIVE_NAME = "loadsweep-code"


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors, whether or not it is installed there."""
    package_dir = Path(__file__).parent
    # If the library was imported from an archive, it was already distributed with the application.
    if not package_dir.is_dir() or any(
        _CODE_ARCHIVE_NAME in name for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    archive_path = f"{new_work_folder(spark, _CODE_ARCHIVE_NAME)}.zip"
    write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path)


def distribute_library_for_streaming(spark: SparkSession) -> None:
    """Call `distribute_library`, and add the library to the `PYTHONPATH` of driver-side Python workers.

    These workers set up a stream's sources and state. They inherit the session's environment but not its archives.
    """
    distribute_library(spark)
    env = spark.sparkContext.environment
    library_root = str(Path(__file__).absolute().parents[1])
    paths = [*env.get("PYTHONPATH", "").split(os.pathsep), library_root]
    env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
