"""Spark session setup required by the corpus operators."""

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

import rentmill
from rentmill.sources.filesystem import Folder
from rentmill.workspace import get_shared_dir

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_ship_lock = Lock()
_shipped_to: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors so Python workers can import it without the source tree.

    Shipping is skipped if the library was imported from a zip file, as it has then already been
    distributed with ``--py-files``.

    Also caps Arrow batches at 4 MiB for the rest of the session, unless a limit is already set.
    With Spark's 64 MiB default, several copies of each text batch would be held off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")
    package_dir = Path(rentmill.__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_to or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, get_shared_dir(spark))
        zip_name = f"library-{uuid.uuid4().hex}.zip"
        folder.create_file(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")
        _shipped_to.add(spark.sparkContext)
