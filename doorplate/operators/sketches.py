"""Approximate counts for sizing a matching run. Each task keeps a fixed-size sketch; raw values are not shuffled."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorplate.functions.comparison import ADDRESS_PARTS, part_columns
from doorplate.functions.text import normalize_address

# Keeps the count error below 0.1% of the total row count.
TRACKED_VALUES = 5_000
# 2**15 registers give a standard error of about 0.6%.
HLL_PRECISION = 15


def find_heavy_hitters(profiles: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """(part_name, part_value, estimated_rows) for the values that about ``share`` of the rows or more hold."""
    # At most 1 / min_share values can qualify. Add one because null is counted as a value.
    top_k = math.ceil(1 / min_share) + 1
    sketches_sql = ", ".join(
        f"'{part}', approx_top_k(STRING({part}), {top_k}, {TRACKED_VALUES})"
        for part in ADDRESS_PARTS
    )
    summary = profiles.select(*part_columns("profile")).selectExpr(
        "count(*) AS row_count", f"map({sketches_sql}) AS tops"
    )
    top_values = summary.selectExpr(
        "row_count", "explode(tops) AS (part_name, top)"
    ).selectExpr(
        "row_count", "part_name", "inline(top) AS (part_value, estimated_rows)"
    )
    is_heavy_hitter = F.col("estimated_rows") >= F.col("row_count") * min_share
    return top_values.where(F.isnotnull("part_value") & is_heavy_hitter).drop(
        "row_count"
    )


def distinct_addresses_by_day(requests: DataFrame) -> DataFrame:
    """Return the request count and approximate daily and cumulative distinct address counts per request_day.

    Duplicate deliveries do not affect a sketch, so only the ids are shuffled to deduplicate the request count.
    """
    address = F.nullif(normalize_address("address"), F.lit(""))
    by_day = requests.groupBy(F.to_date("received_at").alias("request_day"))
    request_counts = by_day.agg(F.count_distinct("request_id").alias("request_count"))
    daily_stats = by_day.agg(
        F.hll_sketch_agg(address, HLL_PRECISION).alias("sketch")
    ).join(request_counts, "request_day")
    # The unpartitioned window is safe here: its input is one small sketch per calendar day.
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("request_day"))
    return daily_stats.select(
        "request_day",
        "request_count",
        F.hll_sketch_estimate("sketch").alias("day_addresses"),
        F.hll_sketch_estimate(cumulative_sketch).alias("addresses_so_far"),
    )
