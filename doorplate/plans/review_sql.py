"""DuckDB SQL equivalents of the queries in ``review``."""

from doorplate.plans.inputs_sql import (
    ADDRESSES,
    LINKS,
    score_pairs_sql,
    reproject_sql,
    normalized,
)

TOP_N_MATCHES = f"""
WITH {LINKS}
SELECT messy_id, match_rank, canonical_id, complete_address AS canonical_address, confidence,
    confidence > 0.8 AS accepted, candidate_count
FROM scored JOIN gazetteer ON id = canonical_id WHERE match_rank <= 5"""

UNLINKED_REASONS = f"""
WITH {LINKS}
SELECT filing_id,
    CASE WHEN {normalized("complete_address")} = '' THEN 'blank'
         WHEN street IS NULL THEN 'no_keys'
         WHEN confidence IS NULL THEN 'no_candidates'
         WHEN confidence <= 0.8 THEN 'low_confidence'
         ELSE 'point_without_id' END AS reason,
    coalesce(candidate_count, 0) AS candidate_count, best.canonical_id AS best_id, confidence AS best_confidence
FROM linked LEFT JOIN (FROM scored WHERE match_rank = 1) best ON messy_id = filing_id
WHERE link_state = 'unlinked'"""

AMBIGUOUS_MATCHES = f"""
WITH {LINKS},
tied AS (FROM scored QUALIFY confidence > 0.8 AND confidence = max(confidence) OVER (PARTITION BY messy_id)),
positions AS (SELECT id, x_coordinate AS x, y_coordinate AS y FROM gazetteer WHERE isfinite(x) AND isfinite(y))
SELECT messy_id AS filing_id, confidence, count(*) AS tied_points, min(canonical_id) AS chosen_id,
    count(DISTINCT point_address_id) AS address_id_count,
    sqrt((max(x) - min(x)) ^ 2 + (max(y) - min(y)) ^ 2) AS spread_feet
FROM tied LEFT JOIN positions ON id = canonical_id
GROUP BY ALL HAVING count(*) > 1"""

AUDIT_EARLIER_LINKS = f"""
WITH {LINKS},
accepted AS (FROM filing_candidates WHERE confidence > 0.8)
SELECT filing_id, address_id,
    CASE WHEN NOT EXISTS (FROM address_points WHERE addressid = address_id) THEN 'stale'
         WHEN EXISTS (FROM accepted a WHERE a.messy_id = filing_id AND a.point_address_id = address_id) THEN 'confirmed'
         WHEN canonical_id IS NOT NULL THEN 'contradicted'
         ELSE 'unsupported' END AS verdict,
    canonical_id AS suggested_id, confidence AS suggested_confidence
FROM filings LEFT JOIN (FROM accepted WHERE match_rank = 1) ON messy_id = filing_id
WHERE address_id IS NOT NULL"""

ENRICH_LINKS = f"""
WITH {LINKS},
named AS (SELECT address_id, count(*) AS points, min(id) AS id FROM gazetteer GROUP BY ALL)
SELECT filing_id, l.address_id, coalesce(points, 0) AS point_count, id, g.complete_address, pin, longitude, latitude
FROM linked l LEFT JOIN named USING (address_id) LEFT JOIN gazetteer g USING (id)"""

PARCEL_LOOKUP = f"""
WITH {LINKS}
SELECT filing_id, parcel_no, count(objectid) AS point_count, min(objectid) AS first_point_id, address_id,
    CASE WHEN point_count = 0 THEN 'unknown_parcel'
         WHEN address_id IS NULL THEN 'unlinked'
         WHEN bool_or(addressid = address_id) THEN 'agrees'
         ELSE 'disagrees' END AS verdict
FROM linked LEFT JOIN address_points ON pin = parcel_no
WHERE parcel_no != '' GROUP BY filing_id, parcel_no, address_id"""

CLUSTER_UNLINKED_ADDRESSES = f"""
WITH RECURSIVE {LINKS},
leftover AS (
    SELECT *, {normalized("complete_address")} AS spelling FROM linked WHERE address_id IS NULL AND street IS NOT NULL
),
texts AS (SELECT DISTINCT spelling, number, direction, street, street_type, zip FROM leftover),
joins AS (
    FROM ({score_pairs_sql("m.spelling AS here, c.spelling AS there", "texts m JOIN texts c ON m.number = c.number")})
    WHERE shared_keys > 0 AND confidence > 0.8
),
reached(spelling, other) AS (
    SELECT spelling, spelling FROM texts UNION SELECT spelling, there FROM reached JOIN joins ON here = other
),
uses AS (SELECT spelling AS other, min(filing_id) AS first_id, count(*) AS times FROM leftover GROUP BY ALL)
SELECT filing_id, min(first_id) AS cluster_id, sum(times)::BIGINT AS cluster_size,
    first(other ORDER BY times DESC, other) AS common_spelling
FROM leftover JOIN reached USING (spelling) JOIN uses USING (other) GROUP BY filing_id"""

APPROX_SIMILAR_ADDRESSES = f"""
WITH {LINKS},
lines AS (
    SELECT true AS is_messy, filing_id AS id, concat(house_no, street) AS written
    FROM filings SEMI JOIN (FROM linked WHERE link_state = 'unlinked') USING (filing_id)
    UNION ALL SELECT false, objectid, cmpaddabrv FROM address_points
),
sets AS (
    SELECT *, regexp_replace(lower(written), '[^a-z0-9]', '', 'g') AS line,
        list_distinct([line[i:i + 2] FOR i IN range(1, length(line) - 1)]) AS grams
    FROM lines
),
members AS (SELECT is_messy, id, len(grams) AS size, unnest(grams) AS gram FROM sets)
SELECT m.id AS messy_id, c.id AS canonical_id, count(*) / (m.size + c.size - count(*)) AS similarity
FROM members m JOIN members c USING (gram) WHERE m.is_messy AND NOT c.is_messy
GROUP BY m.id, c.id, m.size, c.size HAVING similarity >= 0.7"""

EXPAND_NUMBER_RANGES = f"""
WITH {ADDRESSES},
written AS (FROM filing_parts WHERE number_rest SIMILAR TO '-[0-9]{{1,9}}'),
spans AS (
    SELECT *, length(number_rest) - 1 AS k,
        TRY_CAST(left(number::VARCHAR, -k) || number_rest[2:] AS BIGINT) AS replaced,
        replaced + CASE WHEN length(number::VARCHAR) > k AND replaced < number THEN (10 ^ k)::BIGINT ELSE 0 END
            AS range_end
    FROM written
)
SELECT filing_id, id AS point_id, f.number AS range_start, range_end, p.number AS point_number
FROM spans f JOIN point_parts p ON f.street = p.street AND f.direction IS NOT DISTINCT FROM p.direction
WHERE p.number BETWEEN f.number AND range_end AND p.number % 2 = f.number % 2
    AND (f.street_type != p.street_type) IS NOT TRUE"""

INTERPOLATE_HOUSE_NUMBERS = f"""
WITH {LINKS},
neighbours AS (
    SELECT filing_id, p.number - f.number AS gap, p.zip, id, x_coordinate AS x, y_coordinate AS y
    FROM linked f JOIN point_parts p USING (street) JOIN gazetteer USING (id)
    WHERE link_state = 'unlinked' AND f.number // 100 = p.number // 100 AND f.number % 2 = p.number % 2
        AND (f.direction, f.street_type) IS NOT DISTINCT FROM (p.direction, p.street_type)
        AND (f.zip IS NULL OR f.zip = p.zip) AND x BETWEEN 0 AND 3000000 AND y BETWEEN 0 AND 3000000
),
nearest AS (
    SELECT filing_id, first(n ORDER BY gap DESC, id) FILTER (gap <= 0) AS a,
        first(n ORDER BY gap, id) FILTER (gap >= 0) AS b
    FROM neighbours n GROUP BY filing_id HAVING count(DISTINCT coalesce(zip, '')) = 1
),
placed AS (
    SELECT filing_id, a.id AS lower_id, b.id AS upper_id,
        (a.x * b.gap - b.x * a.gap) / (b.gap - a.gap) AS x, (a.y * b.gap - b.y * a.gap) / (b.gap - a.gap) AS y
    FROM nearest WHERE a.gap < 0 AND b.gap > 0
)
SELECT filing_id, lower_id, upper_id, x AS x_coordinate, y AS y_coordinate, lon AS longitude, lat AS latitude
FROM ({reproject_sql("placed")})"""
