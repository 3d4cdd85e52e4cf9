"""DuckDB reference SQL for the queries in ``geocoding``."""

from doorplate.plans.inputs_sql import GEOCODES, block_keys_sql

GEOCODE_TABLE = f"""
WITH {GEOCODES}
SELECT request_id, match_rank, id, address_id, complete_address, pin, longitude, latitude, confidence FROM geocoded"""

LOOKUP_BLOCKS = f"""
WITH {GEOCODES},
held AS (SELECT unnest({block_keys_sql("p")}) AS block_key, id FROM point_parts p),
asked AS (SELECT request_id, unnest({block_keys_sql("r")}) AS block_key FROM request_parts r),
blocks AS (
    SELECT request_id, block_key, count(id) AS size, list(id) AS ids
    FROM asked LEFT JOIN held USING (block_key) GROUP BY ALL
)
SELECT request_id,
    coalesce(list(block_key ORDER BY block_key) FILTER (block_key NOT NULL), []) AS block_keys,
    coalesce(list(size ORDER BY block_key) FILTER (block_key NOT NULL), []) AS block_sizes,
    list_sort(list_distinct(flatten(list(ids)))) AS candidate_ids
FROM requests LEFT JOIN blocks USING (request_id) GROUP BY request_id"""
