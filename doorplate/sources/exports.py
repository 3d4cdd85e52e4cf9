"""CSV exports for downstream tools. Each overwrites the previous export and returns the rows read back from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from doorplate.functions.geometry import (
    parse_ewkt_polygons,
    parse_ewkt_srid,
    multipolygon,
    to_ewkt,
)
from doorplate.storage.store import TableLayout, Store

# Use standard quoting and disable the Spark CSV writer's default whitespace trimming and timestamp truncation.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "mode": "FAILFAST",
}
_MULTILINE_CSV_OPTIONS = {
    **_LOSSLESS_CSV_OPTIONS,
    "multiLine": "true",
    "quoteAll": "true",
}


def export_matches(store: Store, name: str, matches: DataFrame) -> DataFrame:
    """Write (messy_id, canonical_id, confidence) without a header. Files with numeric keys stay splittable."""
    matches = matches.select("messy_id", "canonical_id", "confidence")
    options = (
        _MULTILINE_CSV_OPTIONS
        if dict(matches.dtypes)["messy_id"] == "string"
        else _LOSSLESS_CSV_OPTIONS
    )
    return store.replace(name, matches, TableLayout(format="csv", options=options))


def export_footprints(store: Store, name: str, footprints: DataFrame) -> DataFrame:
    """Write footprints with a header and ``geom`` as EWKT. Return them with ``geom`` parsed from ``geom_text``."""
    layout = TableLayout(
        format="csv", options={**_MULTILINE_CSV_OPTIONS, "header": "true"}
    )
    reloaded = store.replace(
        name, footprints.withColumn("geom", to_ewkt("geom")), layout
    )
    return (
        reloaded.withColumnRenamed("geom", "geom_text")
        .withColumn("geom", parse_ewkt_polygons("geom_text"))
        .withColumn("geom", multipolygon("geom", parse_ewkt_srid("geom_text")))
    )
