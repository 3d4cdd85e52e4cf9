"""DuckDB SQL equivalents of the queries in ``linking``."""

from doorplate.plans.inputs_sql import ADDRESSES, LINKS, block_keys_sql

BLOCK_INCOMING = f"WITH {ADDRESSES} SELECT unnest({block_keys_sql('f')}) AS block_key, filing_id FROM filing_parts f"

BLOCK_KEY_SETS = f"""
WITH {ADDRESSES}
SELECT filing_id, complete_address, list_sort({block_keys_sql("f")}) AS block_keys
FROM filing_parts f WHERE address_id IS NULL AND len(block_keys) > 0"""

BLOCK_SKEW_REPORT = f"""
WITH {ADDRESSES},
messy AS (SELECT unnest({block_keys_sql("f")}) AS block_key FROM filing_parts f WHERE address_id IS NULL),
points AS (SELECT unnest({block_keys_sql("p")}) AS block_key FROM point_parts p),
sizes AS (
    SELECT *, messy_rows * gazetteer_rows AS pair_count
    FROM (SELECT block_key, count(*) AS messy_rows FROM messy GROUP BY ALL)
    JOIN (SELECT block_key, count(*) AS gazetteer_rows FROM points GROUP BY ALL) USING (block_key)
)
SELECT *, row_number() OVER by_size AS size_rank,
    sum(pair_count) OVER by_size / sum(pair_count) OVER () AS cumulative_share
FROM sizes WINDOW by_size AS (ORDER BY pair_count DESC, block_key)"""

CANDIDATE_PAIRS = f"""
WITH {LINKS}
SELECT messy_id, canonical_id, shared_keys, f.complete_address AS messy_address, g.complete_address AS canonical_address
FROM scored JOIN filing_texts f ON filing_id = messy_id JOIN gazetteer g ON id = canonical_id"""

SCORE_PAIRS = f"WITH {LINKS} SELECT messy_id, canonical_id, z, confidence FROM scored"

MATCHES_EXPORT = f"""
WITH {LINKS} SELECT messy_id, canonical_id, confidence FROM scored WHERE confidence > 0.8 AND match_rank <= 5"""

LINK_TABLE = f"WITH {LINKS} SELECT filing_id, address_id, match_confidence, link_state FROM linked"

LINK_COUNTS = f"""
WITH {LINKS}
SELECT grouping(filer_id) = 1 AS is_total, filer_id, count(*) AS row_count,
    count(*) FILTER (link_state = 'kept') AS linked_before,
    count(canonical_id) AS saved,
    count(*) FILTER (link_state = 'linked') AS newly_linked,
    count(*) FILTER (link_state = 'unlinked') AS still_unlinked
FROM linked GROUP BY ROLLUP (filer_id)"""
