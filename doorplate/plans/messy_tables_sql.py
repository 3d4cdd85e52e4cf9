"""DuckDB SQL equivalents of the queries in ``messy_tables``."""

from doorplate.plans.inputs_sql import ADDRESSES, normalized

_TYPE_CHECKS = r"""
cells AS (
    SELECT *, trim(replace(value, ',', ''), ' ') AS digits
    FROM (
        UNPIVOT (
            SELECT filing_id, coalesce(COLUMNS(* EXCLUDE (filing_id, filer_id, address_id, match_confidence)), '')
            FROM (FROM filings UNION ALL BY NAME SELECT NULL AS filing_id)
        ) ON COLUMNS(* EXCLUDE filing_id) INTO NAME column_name VALUE value)
),
readings AS (
    SELECT *,
        CASE WHEN lower(value) IN ('yes', 'y', 'true', 't') THEN true
             WHEN lower(value) IN ('no', 'n', 'false', 'f') THEN false END AS as_boolean,
        CASE WHEN digits SIMILAR TO '[+-]?[0-9]+' AND (value NOT LIKE '0%' OR TRY_CAST(digits AS BIGINT) = 0)
             THEN TRY_CAST(digits AS BIGINT) END AS as_integer,
        CASE WHEN lower(digits) SIMILAR TO '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)'
             THEN TRY_CAST(digits AS DOUBLE) END AS as_float,
        CASE WHEN value SIMILAR TO '(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([ T]\d\d:\d\d:\d\d)?' AND value NOT LIKE '%0000%'
             THEN try_strptime(replace(value, 'T', ' '),
                 ['%Y-%m-%d', '%m/%d/%Y', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S']) END AS moment,
        moment::DATE AS as_date,
        CASE WHEN moment > moment::DATE THEN moment END AS as_timestamp
    FROM cells
),
profile AS (
    SELECT column_name, count(filing_id) FILTER (value = '') AS empty_count,
        count(filing_id) - count(as_boolean) AS "boolean",
        count(filing_id) - empty_count - count(as_integer) AS "integer",
        count(filing_id) - empty_count - count(as_float) AS "float",
        count(filing_id) - empty_count - count(as_timestamp) AS "timestamp",
        count(filing_id) - empty_count - count(as_date) AS "date",
        bool_or(regexp_matches(value, '^0[0-9]')) AS zero_padded,
        count(as_timestamp) > 0 AS has_times
    FROM readings GROUP BY column_name
)"""

PROFILE_COLUMN_TYPES = f"""
WITH {_TYPE_CHECKS}
SELECT column_name, type_name, rejected_count, rejected_count = 0 AS accepted
FROM (UNPIVOT profile ON "boolean", "integer", "float", "timestamp", "date" INTO NAME type_name VALUE rejected_count)"""

INFER_COLUMN_TYPES = f"""
WITH {_TYPE_CHECKS}
SELECT column_name,
    CASE 0 WHEN "boolean" THEN 'boolean' WHEN "integer" THEN 'integer' WHEN "float" THEN 'float'
           WHEN "timestamp" THEN 'timestamp' WHEN "date" THEN 'date' ELSE 'string' END AS inferred_type,
    CASE WHEN inferred_type = 'float' AND zero_padded THEN 'string'
         WHEN inferred_type = 'date' AND has_times THEN 'timestamp' ELSE inferred_type END AS lossless_type,
    empty_count
FROM profile"""

CAST_TEXT_COLUMNS = f"""
WITH {_TYPE_CHECKS}
SELECT filing_id,
    max(as_integer) FILTER (column_name = 'house_no') AS house_no,
    max(as_integer) FILTER (column_name = 'amount') AS amount,
    max(as_integer) FILTER (column_name = 'spare') AS spare,
    max(as_float) FILTER (column_name = 'fee') AS fee,
    max(as_boolean) FILTER (column_name = 'exempt') AS exempt,
    max(as_timestamp) FILTER (column_name = 'recorded_at') AS recorded_at,
    max(as_date) FILTER (column_name = 'filed_on') AS filed_on,
    max(as_date) FILTER (column_name = 'closed_at') AS closed_at,
    count(*) FILTER (value != '' AND CASE
        WHEN column_name IN ('house_no', 'amount', 'spare') THEN as_integer IS NULL
        WHEN column_name = 'fee' THEN as_float IS NULL
        WHEN column_name = 'exempt' THEN as_boolean IS NULL
        WHEN column_name = 'recorded_at' THEN as_timestamp IS NULL
        WHEN column_name IN ('filed_on', 'closed_at') THEN as_date IS NULL END)::INT AS rejected_cells
FROM readings WHERE filing_id IS NOT NULL GROUP BY filing_id"""

ADD_SURROGATE_KEY = "SELECT row_number() OVER (ORDER BY received_at, request_id) AS id, * FROM geocode_requests"

CHECK_PRIMARY_KEY = """
SELECT *, CASE WHEN key_value IS NULL THEN 'missing' ELSE 'repeated' END AS problem, count(*) AS row_count
FROM (
    SELECT 'address_points' AS table_name, 'objectid' AS column_name, objectid::VARCHAR AS key_value FROM address_points
    UNION ALL SELECT 'address_points', 'addressid', addressid FROM address_points
    UNION ALL SELECT 'filings', 'filing_id', filing_id::VARCHAR FROM filings
    UNION ALL SELECT 'geocode_requests', 'request_id', request_id::VARCHAR FROM geocode_requests)
GROUP BY ALL HAVING key_value IS NULL OR count(*) > 1"""

COMPOSE_ADDRESS = (
    f"WITH {ADDRESSES} SELECT filing_id, complete_address FROM filing_texts"
)

NORMALIZE_ADDRESS = f"SELECT DISTINCT request_id, {normalized('address')} AS normalized FROM geocode_requests"

ADDRESS_COMPONENTS = f"""
WITH {ADDRESSES}
SELECT filing_id, number, number_rest, direction, street, street_type, unit, city, state, zip FROM filing_parts"""
