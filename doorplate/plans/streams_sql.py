"""DuckDB SQL that computes the final results of the queries in ``streams``."""

from doorplate.plans.inputs_sql import GEOCODES, VERDICTS, normalized
from doorplate.plans.linking_sql import LINK_TABLE

GEOCODE_STREAM = f"""
WITH {GEOCODES},
lists AS (SELECT request_id, list(id ORDER BY match_rank) AS ids FROM geocoded GROUP BY ALL)
SELECT request_id,
    CASE WHEN address != '' THEN 'ok' ELSE 'error' END AS status,
    CASE WHEN address != '' THEN '' ELSE 'address is required' END AS message,
    CASE WHEN address != '' THEN coalesce(ids, []) END AS match_ids,
    confidence AS best_confidence, longitude, latitude
FROM requests LEFT JOIN lists USING (request_id) LEFT JOIN (FROM geocoded WHERE match_rank = 1) USING (request_id)"""

REQUEST_OUTCOMES_STREAM = f"""
WITH {GEOCODES}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS request_count,
    count(*) FILTER (coalesce(address, '') = '') AS error_count, count(confidence) AS matched_count,
    request_count - error_count - matched_count AS unmatched_count, avg(confidence) AS mean_confidence
FROM requests LEFT JOIN (FROM geocoded WHERE match_rank = 1) USING (request_id) GROUP BY hour_start"""

UNMATCHED_ADDRESSES_STREAM = f"""
WITH {GEOCODES}
SELECT {normalized("address")} AS normalized, count(*) AS request_count, count(DISTINCT caller) AS caller_count,
    min(received_at) AS first_seen, max(received_at) AS last_seen
FROM requests ANTI JOIN geocoded USING (request_id) WHERE normalized != '' GROUP BY ALL"""

LINK_STREAM = LINK_TABLE

LABEL_STREAM = f"WITH {VERDICTS} SELECT messy_address, canonical_address, is_match, file_id, saved_at FROM verdicts"
