"""Distributes the library to executors' Python workers, regardless of where the session started."""

import zipfile
from functools import cache
from pathlib import Path
from threading import Lock

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_PACKAGE_DIR = Path(__file__).parent
_SHIPPING_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to executors once per application, unless provided via `--py-files`."""
    if _PACKAGE_DIR.is_dir():
        with _SHIPPING_LOCK:
            _add_package_archive(spark.sparkContext)


@cache
def _add_package_archive(context: SparkContext) -> None:
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE_DIR.name}-source.zip"
    )
    archive_path.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive_path, "w") as archive:
        for source_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            entry_name = source_path.relative_to(_PACKAGE_DIR.parent).as_posix()
            archive.writestr(zipfile.ZipInfo(entry_name), source_path.read_bytes())
    context.addPyFile(str(archive_path))
