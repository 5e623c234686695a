"""Dead-letter reports for failed searches, skipped objects and rejected offers."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from farewatch.functions.times import to_utc_ntz
from farewatch.operators.frames import checksum
from farewatch.sources.files import Folder, new_staging_name

_LOG = logging.getLogger(__name__)


def append_report(df: DataFrame, path: str) -> None:
    """Append ``df`` with a ``reported_at`` timestamp to the Parquet table at ``path``.

    Earlier reports are preserved. Each report is published atomically as a partition named by its
    content hash, so a job retry or a replayed micro-batch does not report the same rows twice.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, F.count("*").alias("rows"), checksum(df).alias("checksum")
    )
    staging_name = new_staging_name()
    observed_df.withColumn("reported_at", to_utc_ntz(F.now())).write.parquet(
        f"{path}/{staging_name}"
    )

    metrics = observation.get
    row_count = metrics.get("rows", 0)
    digest = hashlib.sha256(str(metrics.get("checksum")).encode()).hexdigest()[:16]
    Folder(df.sparkSession, path).adopt(staging_name, f"report={row_count}-{digest}")
    _LOG.info("Set aside %d rows in %s", row_count, path)
