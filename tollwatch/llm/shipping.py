"""Distribute the package to the executors' Python workers and limit their Arrow batch size."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from tollwatch import files
from tollwatch.scratch import create_scratch_dir

ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "3m")
_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package source to executors once per application, so they need not install it.

    The upload is skipped if the package was already submitted as an archive. Also sets a small
    Arrow batch size unless the user has configured one, because Spark's default buffers thousands
    of documents at once on both the JVM and Python sides of every worker.
    """
    if spark.conf.get(ARROW_BATCH_SIZE_CONF[0], None) is None:
        spark.conf.set(*ARROW_BATCH_SIZE_CONF)
    sc = spark.sparkContext
    if sc in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_scratch_dir(spark, 'code')}/{_PACKAGE_DIR.name}-workers.zip"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(path)
    _prepared_contexts.add(sc)
