"""DuckDB SQL equivalents of the queries in ``learning`` that do not fit a model."""

from doorplate.plans.inputs_sql import ADDRESSES, score_pairs_sql, parse_address_sql

_PAIRS = f"""{ADDRESSES},
messy_parts AS ({parse_address_sql("labelled_pairs", "messy_address")}),
canonical_parts AS ({parse_address_sql("labelled_pairs", "canonical_address")}),
pairs AS ({score_pairs_sql("pair_id, m.is_match", "messy_parts m JOIN canonical_parts c USING (pair_id)")})"""

PAIR_FEATURES = (
    f"WITH {_PAIRS} SELECT * EXCLUDE (is_match, shared_keys, z, confidence) FROM pairs"
)

THRESHOLD_SWEEP = f"""
WITH {_PAIRS},
judged AS (
    SELECT range::INT AS threshold_pct, confidence > range / 100 AS predicted, is_match, shared_keys
    FROM range(5, 100, 5) LEFT JOIN pairs ON true
)
SELECT threshold_pct,
    count(*) FILTER (predicted AND is_match) AS true_positives,
    count(*) FILTER (predicted AND NOT is_match) AS false_positives,
    count(*) FILTER (NOT predicted AND is_match) AS false_negatives,
    count(*) FILTER (NOT predicted AND NOT is_match) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS match_recall,
    count(*) FILTER (predicted AND is_match AND shared_keys = 0) AS lost_to_blocking
FROM judged GROUP BY threshold_pct"""

BLOCKING_RULE_COVERAGE = f"""
WITH {_PAIRS},
names AS (SELECT unnest(['direction', 'head', 'number', 'street', 'tail', 'type', 'zip']) AS name),
rules AS (
    SELECT a.name AS one, b.name AS other, concat_ws('+', a.name, nullif(b.name, a.name)) AS rule_name
    FROM names a JOIN names b ON a.name <= b.name
),
keys AS (
    SELECT source, id, is_match, rule_name, parts[one] || ' ' || parts[other] AS key
    FROM rules, (
        SELECT *, MAP {{'direction': direction, 'head': left(street, 3), 'number': number::VARCHAR, 'street': street,
                       'tail': right(street, 3), 'type': street_type, 'zip': zip}} AS parts
        FROM (
            SELECT 'filing' AS source, * FROM filing_parts
            UNION ALL BY NAME SELECT 'point' AS source, * FROM point_parts
            UNION ALL BY NAME SELECT 'messy' AS source, pair_id AS id, * FROM messy_parts
            UNION ALL BY NAME SELECT 'canonical' AS source, pair_id AS id, * FROM canonical_parts))
),
labels AS (
    SELECT rule_name, count(*) FILTER (m.is_match) AS matches, count(*) FILTER (NOT m.is_match) AS others
    FROM keys m JOIN keys c USING (rule_name, id, key) WHERE m.source = 'messy' AND c.source = 'canonical' GROUP BY ALL
),
blocks AS (
    SELECT rule_name, key, count(*) FILTER (source = 'filing') * count(*) FILTER (source = 'point') AS size
    FROM keys WHERE key IS NOT NULL GROUP BY ALL
)
SELECT rule_name, coalesce(matches, 0) AS matches_covered, coalesce(others, 0) AS distinct_covered,
    coalesce(admitted, 0)::BIGINT AS pairs_admitted,
    coalesce(admitted, 0) / greatest((SELECT count(*) FROM filings) * (SELECT count(*) FROM address_points), 1)
        AS pair_share
FROM rules LEFT JOIN labels USING (rule_name)
LEFT JOIN (SELECT rule_name, sum(size) AS admitted FROM blocks GROUP BY ALL) USING (rule_name)"""
