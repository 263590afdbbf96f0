"""Make this package importable on executors, regardless of where the driver loaded it from."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from viewledger.sources.filesystem import HadoopDirectory
from viewledger.sources.scratch import get_checkpoint_dir

_PACKAGE_DIR = Path(__file__).parents[1]
_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Distribute the package to executors via the checkpoint directory, once per application.

    This is a no-op if the package was imported from an archive, since `--py-files` has already
    distributed it.
    """
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not _PACKAGE_DIR.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    directory = HadoopDirectory(spark, get_checkpoint_dir(spark))
    zip_name = f"{_PACKAGE_DIR.name}-{uuid4().hex}.zip"
    directory.create_file(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(directory.resolve(zip_name))
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)
