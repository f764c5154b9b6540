"""Output folders that jobs can write again while others read them.

Each run writes a version of its own beside the earlier ones.  Only when it is complete does the run add it to a short
list, and readers take the last version on that list.  A run that broke off therefore leaves the output as it was, and tables
returned by earlier runs stay readable.  Versions that nobody reads any more can be deleted by whoever owns the folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

_LIST = "versions"


class NoVersionError(LookupError):
    """No run has completed in a folder yet."""


def new_version(out_dir: str) -> str:
    """A new folder under ``out_dir`` for one run."""
    return f"{out_dir.rstrip('/')}/version-{uuid.uuid4().hex}"


def _last(spark: SparkSession, out_dir: str) -> Row | None:
    try:
        listed = spark.read.schema("number long, folder string").parquet(f"{out_dir.rstrip('/')}/{_LIST}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return listed.orderBy(F.desc("number"), "folder").first()


def publish(spark: SparkSession, out_dir: str, version: str) -> None:
    """Make the complete ``version`` the one that readers of ``out_dir`` get."""
    last = _last(spark, out_dir)
    entry = [((last["number"] if last else 0) + 1, version.rsplit("/", 1)[-1])]
    spark.createDataFrame(entry, "number long, folder string").coalesce(1).write.mode("append").parquet(f"{out_dir.rstrip('/')}/{_LIST}")


def current_version(spark: SparkSession, out_dir: str) -> str:
    """The folder of the last complete run."""
    last = _last(spark, out_dir)
    if last is None:
        raise NoVersionError(f"no run has completed in {out_dir}")
    return f"{out_dir.rstrip('/')}/{last['folder']}"
