"""Export tables and views as headed CSV folders, one folder per object, for a dashboard."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

logger = logging.getLogger(__name__)

REPORT_SCHEMA = StructType([StructField("object", StringType()), StructField("rows", LongType()),
                            StructField("status", StringType()), StructField("error", StringType())])


def export_csv(spark: SparkSession, objects: list[tuple[str, Callable[[], DataFrame]]],
               out_dir: str) -> DataFrame:
    """Write each object to ``out_dir/<name>`` as CSV with a header row and NULL as an empty field.

    Objects are ``(name, build)`` pairs. One whose build or write fails is reported as ``failed``
    with the reason and NULL rows, and does not stop the objects after it. Existing folders are
    never replaced, so each export needs an ``out_dir`` of its own. Returns ``object, rows, status,
    error``.
    """
    report = []
    for name, build in objects:
        try:
            obs = Observation(f"export_{name}")
            (build().observe(obs, F.count(F.lit(1)).alias("rows")).write.option("header", True)
             .option("nullValue", "").option("escape", '"').option("ignoreLeadingWhiteSpace", False)
             .option("ignoreTrailingWhiteSpace", False).csv(f"{out_dir.rstrip('/')}/{name}"))
            report.append((name, int(obs.get["rows"]), "ok", None))
        except Exception as error:
            logger.exception("export of %s failed", name)
            report.append((name, None, "failed", str(error) or type(error).__name__))
    return spark.createDataFrame(report, REPORT_SCHEMA)
