"""Distributes this package to the executors for jobs whose tasks run its Python code."""

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from spindrift.storage.folders import Folder
from spindrift.storage.scratch import create_scratch_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package to shared storage and make it importable in tasks, once per application.

    Do nothing if the package runs from an archive, as it was already shipped with --py-files.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, create_scratch_folder(spark, "package"))
    archive_name = f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(archive_name, buffer.getvalue())
    sc.addPyFile((folder / archive_name).uri)
    _shipped_app_ids.add(sc.applicationId)
