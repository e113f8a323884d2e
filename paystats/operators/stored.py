"""Results that a job uses more than once, written to the shared work folder instead of computed again.

The files outlive any executor. Each call writes a new folder, so files that land later are always seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from paystats.session import work_dir


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` now, below the shared work folder, and read it from there."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
