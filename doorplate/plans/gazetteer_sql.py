"""DuckDB reference SQL for the queries in ``gazetteer``."""

from doorplate.plans.inputs_sql import (
    ADDRESSES,
    compose_address_sql,
    reproject_sql,
    block_keys_sql,
    parse_address_sql,
)

GAZETTEER_PROJECTION = f"WITH {ADDRESSES} SELECT * FROM gazetteer"

BLOCK_GAZETTEER = f"WITH {ADDRESSES} SELECT unnest({block_keys_sql('p')}) AS block_key, id FROM point_parts p"

GAZETTEER_DUPLICATES = f"""
WITH {ADDRESSES}
SELECT id, min(id) OVER same AS keep_id, count(*) OVER same AS group_size,
    count(DISTINCT address_id) OVER same AS address_id_count
FROM point_parts
WHERE number IS NOT NULL AND street IS NOT NULL
WINDOW same AS (PARTITION BY number, number_rest, direction, street, street_type, unit, zip)
QUALIFY group_size > 1"""

COORDINATE_MISMATCHES = f"""
WITH {ADDRESSES},
on_map AS (
    SELECT id, x_coordinate AS x, y_coordinate AS y FROM gazetteer
    WHERE x BETWEEN 0 AND 3000000 AND y BETWEEN 0 AND 3000000
)
SELECT id,
    CASE WHEN lon IS NULL THEN 'no_position'
         WHEN longitude IS NULL OR latitude IS NULL THEN 'no_degrees'
         WHEN abs(latitude - lon) <= 0.0001 AND abs(longitude - lat) <= 0.0001 THEN 'swapped'
         ELSE 'off' END AS problem,
    longitude, latitude, lon AS expected_longitude, lat AS expected_latitude
FROM gazetteer LEFT JOIN ({reproject_sql("on_map")}) USING (id)
WHERE (abs(longitude - lon) <= 0.0001 AND abs(latitude - lat) <= 0.0001) IS NOT TRUE"""

STREET_CORNERS = f"""
WITH {ADDRESSES},
texts AS (
    SELECT objectid AS id, xposition AS x, yposition AS y, {compose_address_sql("cmpaddabrv", "addrlastli")} AS complete_address
    FROM grid_points WHERE isfinite(xposition) AND isfinite(yposition)
),
points AS MATERIALIZED (
    SELECT id, x, y, direction, street, street_type, zip FROM ({parse_address_sql("texts", "complete_address")})
)
SELECT least(a.id, b.id) AS left_id, greatest(a.id, b.id) AS right_id,
    IF(a.id < b.id, a.street, b.street) AS left_street, IF(a.id < b.id, b.street, a.street) AS right_street,
    sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance_feet,
    (a.x + b.x) / 2 AS corner_x, (a.y + b.y) / 2 AS corner_y
FROM points a JOIN points b ON a.street < b.street AND b.x BETWEEN a.x - 151 AND a.x + 151
WHERE distance_feet <= 150
QUALIFY 1 = row_number() OVER (
    PARTITION BY a.direction, a.street, a.street_type, a.zip, b.direction, b.street, b.street_type, b.zip
    ORDER BY distance_feet, left_id, right_id
)"""
