"""DuckDB reference SQL for the queries in ``footprints``."""

from doorplate.plans.inputs_sql import (
    ADDRESSES,
    LINKS,
    SHAPES,
    candidates,
    compose_address_sql,
    reproject_sql,
    parse_address_sql,
)

_CONTAINED = """
edges AS (
    SELECT a.*, b.x AS next_x, b.y AS next_y
    FROM vertices a JOIN vertices b USING (id, polygon_no, ring_no) WHERE b.vertex_no = a.vertex_no + 1
),
in_ring AS (
    SELECT objectid, addressid, id, polygon_no, ring_no
    FROM address_points JOIN boxes ON xposition BETWEEN min_x AND max_x AND yposition BETWEEN min_y AND max_y
    JOIN edges USING (id)
    WHERE (y > yposition) != (next_y > yposition) AND xposition < x + (yposition - y) / (next_y - y) * (next_x - x)
    GROUP BY ALL HAVING count(*) % 2 = 1
),
contained AS (
    SELECT DISTINCT objectid AS point_id, id AS footprint_id, addressid AS address_id
    FROM in_ring GROUP BY objectid, addressid, id, polygon_no HAVING max(ring_no) = 1
)"""

FOOTPRINT_ADDRESS = f"WITH {SHAPES} SELECT id, from_address, to_address, complete_address FROM buildings"

PROMOTE_MULTIPOLYGON = f"""
WITH {SHAPES}
SELECT id, polygon_no, ring_no, len(ring)::INT AS vertex_count, abs(area) AS area_sq_feet, 3435 AS srid
FROM polygon_rings"""

REPROJECT_FOOTPRINTS = f"""
WITH {SHAPES}
SELECT id, polygon_no, ring_no, vertex_no, lon AS longitude, lat AS latitude FROM ({reproject_sql("vertices")})"""

CURATE_FOOTPRINTS = f"""
WITH {SHAPES},
extents AS (
    SELECT id, NULL::VARCHAR AS address_id, max(polygon_no) AS polygon_count,
        min(lon) AS min_longitude, min(lat) AS min_latitude, max(lon) AS max_longitude, max(lat) AS max_latitude
    FROM ({reproject_sql("vertices")}) GROUP BY id
)
SELECT * FROM buildings JOIN extents USING (id)"""

SPATIAL_CELLS = f"""
WITH {SHAPES}
SELECT cell_x, unnest(generate_series(floor(min_y / 250)::BIGINT, floor(max_y / 250)::BIGINT)) AS cell_y,
    * EXCLUDE cell_x
FROM (SELECT unnest(generate_series(floor(min_x / 250)::BIGINT, floor(max_x / 250)::BIGINT)) AS cell_x, * FROM boxes)"""

LINK_FOOTPRINTS = f"""
WITH {ADDRESSES}, {SHAPES},
footprints AS (SELECT id, complete_address FROM buildings SEMI JOIN boxes USING (id)),
footprint_parts AS ({parse_address_sql("footprints", "left(complete_address, -length('Chicago, IL'))")}),
best AS (FROM ({candidates("footprint_parts", "id")}) WHERE match_rank = 1 AND confidence > 0.8)
SELECT id, complete_address, point_address_id AS address_id, confidence AS match_confidence
FROM footprints LEFT JOIN best ON messy_id = id"""

POINTS_IN_FOOTPRINTS = f"""
WITH {SHAPES}, {_CONTAINED} SELECT contained.*, building_status FROM contained JOIN buildings ON id = footprint_id"""

FOOTPRINT_RANGE_POINTS = f"""
WITH {SHAPES},
pairs AS (
    SELECT id AS footprint_id, objectid AS point_id, addrno AS house_number,
        sqrt((x_coordinate - xposition) ^ 2 + (y_coordinate - yposition) ^ 2) AS feet
    FROM buildings JOIN address_points
        ON nullif({compose_address_sql("street_name")}, '') = trim({compose_address_sql("stnameprt", "stname")}, ' ')
        AND left({compose_address_sql("street_direction")}, 1) = left({compose_address_sql("stnameprd")}, 1)
    WHERE from_address > 0 AND to_address > 0 AND addrno % 2 = from_address % 2
        AND addrno BETWEEN least(from_address, to_address) AND greatest(from_address, to_address)
)
SELECT * EXCLUDE feet, CASE WHEN isfinite(feet) THEN feet END AS distance_feet FROM pairs"""

NEAREST_ADDRESS_POINT = f"""
WITH {ADDRESSES},
nearest AS (
    SELECT objectid, id AS point_id, address_id, complete_address,
        sqrt((x_coordinate - x_coord) ^ 2 + (y_coordinate - y_coord) ^ 2) AS distance_feet
    FROM building_shapes JOIN gazetteer ON x_coordinate BETWEEN x_coord - 501 AND x_coord + 501
    WHERE distance_feet <= 500
    QUALIFY row_number() OVER (PARTITION BY objectid ORDER BY distance_feet, id) = 1
)
SELECT objectid AS footprint_id, point_id, address_id, complete_address, distance_feet
FROM building_shapes LEFT JOIN nearest USING (objectid)"""

OVERLAPPING_FOOTPRINTS = f"""
WITH {SHAPES},
sized AS (
    SELECT boxes.*, (max_x - min_x) * (max_y - min_y) AS area, bldg_id FROM boxes JOIN building_shapes ON id = objectid
)
SELECT a.id AS left_id, b.id AS right_id,
    (least(a.max_x, b.max_x) - greatest(a.min_x, b.min_x)) * (least(a.max_y, b.max_y) - greatest(a.min_y, b.min_y))
        AS overlap_sq_feet,
    overlap_sq_feet / least(a.area, b.area) AS overlap_share,
    (isfinite(a.bldg_id) AND a.bldg_id = b.bldg_id) IS TRUE AS same_building
FROM sized a JOIN sized b ON a.min_x < b.max_x AND b.min_x < a.max_x
WHERE a.min_y < b.max_y AND b.min_y < a.max_y AND a.id < b.id AND a.area > 0 AND b.area > 0"""

FILINGS_PER_BUILDING = f"""
WITH {LINKS}, {SHAPES}, {_CONTAINED}
SELECT id AS footprint_id, count(DISTINCT point_id) AS point_count, count(DISTINCT filing_id) AS filing_count,
    count(DISTINCT filing_id) FILTER (link_state = 'linked') AS newly_linked, count(DISTINCT filer_id) AS filer_count
FROM boxes LEFT JOIN contained ON id = footprint_id LEFT JOIN linked USING (address_id) GROUP BY id"""
