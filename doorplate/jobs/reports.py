"""Write reports on rejected job input."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from doorplate.storage.store import Store

log = logging.getLogger(__name__)


def write_report(store: Store, name: str, df: DataFrame) -> None:
    """Overwrite a report, record its row_count, and log a warning if it is not empty."""
    metrics = Observation()
    store.replace(
        name,
        df.observe(metrics, F.count("*").alias("row_count")),
        inspect=lambda _: metrics.get,
    )
    if row_count := metrics.get["row_count"]:
        log.warning("%s lists %s rows", name, row_count)
