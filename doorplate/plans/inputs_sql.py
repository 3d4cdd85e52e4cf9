"""DuckDB CTEs and SQL builders shared by the reference queries.

They compute the expected results as directly as possible, row by row and pair by pair, and share no logic with
the Spark code under test.
"""

from doorplate.sources.schemas import FOOTPRINT_FIELDS, POINT_FIELDS

_SPACE = r"\t-\r\x{85}\p{Z}"


def normalized(text: str) -> str:
    strip_args = f"'^[{_SPACE}]+|[{_SPACE}]+$', '', 'g'"
    single_line = (
        f"replace(regexp_replace(coalesce({text}, ''), ' +', ' ', 'g'), chr(10), ' ')"
    )
    return f"""regexp_replace(lower(trim(trim(regexp_replace({single_line}, {strip_args}), '"'), '''')), {strip_args})"""


def compose_address_sql(*fields: str) -> str:
    return " || ' ' || ".join(
        f"trim(lower(coalesce({field}, '')), ' ')" for field in fields
    )


def parse_address_sql(source: str, text: str) -> str:
    """Build SQL that adds the nine address components of ``text`` to ``source``, using one-letter token types."""
    return f"""
    WITH cut AS (
        SELECT *, list_filter(string_split_regex({normalized(text)}, '[.,{_SPACE}]'), lambda t: t != '') AS found
        FROM {source}
    ), numbered AS (
        SELECT *, CASE WHEN regexp_matches(found[1], '^[0-9]{{1,9}}([^0-9]|$)') THEN found END AS words FROM cut
    ), lettered AS (
        SELECT numbered.*, [standards[w] FOR w IN words] AS standard, array_to_string([
            coalesce(letters[w], CASE WHEN w SIMILAR TO '[0-9]{{5}}(-[0-9]{{4}})?' THEN 'z'
                                      WHEN w LIKE '#%' THEN '#' ELSE 'w' END) FOR w IN words], '') AS kinds
        FROM numbered, vocabulary
    ), opened AS (
        SELECT *, CASE WHEN kinds LIKE '_d_%' THEN 3 ELSE 2 END AS street_from FROM lettered
    ), closed AS (
        SELECT *, street_from + length(regexp_extract(kinds[street_from + 1:], '^[dw]*')) AS street_to FROM opened
    ), rest AS (
        SELECT *, range(street_to + CASE WHEN kinds[street_to + 1] = 't' THEN 2 ELSE 1 END, len(words) + 1) AS later
        FROM closed
    )
    SELECT * EXCLUDE (found, words, standard, kinds, street_from, street_to, later),
        regexp_extract(words[1], '^[0-9]+')::BIGINT AS number,
        nullif(regexp_replace(words[1], '^[0-9]+', ''), '') AS number_rest,
        CASE WHEN street_from = 3 THEN standard[2] END AS direction,
        regexp_replace(nullif(array_to_string(words[street_from:street_to], ''), ''), '^([0-9]+)(st|nd|rd|th)$', '\\1')
            AS street,
        CASE WHEN kinds[street_to + 1] = 't' THEN standard[street_to + 1] END AS street_type,
        nullif(array_to_string([words[i] FOR i IN later IF kinds[i] NOT IN ('c', 's', 'z')], ' '), '') AS unit,
        [standard[i] FOR i IN later IF kinds[i] = 'c'][1] AS city,
        [standard[i] FOR i IN later IF kinds[i] = 's'][1] AS state,
        [words[i][:5] FOR i IN later IF kinds[i] = 'z'][1] AS zip
    FROM rest"""


def block_keys_sql(alias: str) -> str:
    return f"""list_filter([
        'a:' || {alias}.number || ':' || left({alias}.street, 3),
        'b:' || {alias}.number || ':' || {alias}.direction || ':' || right({alias}.street, 3)], lambda k: k IS NOT NULL)"""


def score_pairs_sql(columns: str, join_sql: str) -> str:
    """Build SQL that selects ``columns``, the features, z and confidence from a join of parsed rows ``m`` and ``c``."""
    # DuckDB's edit distance counts bytes, so first map each pair's characters to single-byte characters.
    alphabet = "array_to_string(list_sort(list_distinct(string_split(concat(m.street, c.street), ''))), '')"
    ascii_chars = "array_to_string([chr(n::INT) FOR n IN range(1, 128)], '')"
    left, right = (
        f"translate(coalesce({alias}.street, ''), {alphabet}, {ascii_chars})"
        for alias in "mc"
    )
    return f"""
    SELECT *, 1 / (1 + exp(-z)) AS confidence FROM (
        SELECT *, (4 - 6 * number_differs - 4 * direction_differs - 1.5 * street_distance - 3 * type_differs
                   - type_missing - 1.25 * zip_differs)::DOUBLE AS z
        FROM (
            SELECT {columns},
                ((m.number = c.number) IS NOT TRUE)::INT AS number_differs,
                ((m.direction != c.direction) IS TRUE)::INT AS direction_differs,
                (m.direction IS NULL OR c.direction IS NULL)::INT AS direction_missing,
                levenshtein({left}, {right})::INT AS street_distance,
                ((m.street != c.street AND (m.street || c.street) SIMILAR TO '[0-9]+') IS TRUE)::INT
                    AS numbered_street_differs,
                ((m.street_type != c.street_type) IS TRUE)::INT AS type_differs,
                (m.street_type IS NULL OR c.street_type IS NULL)::INT AS type_missing,
                ((m.zip != c.zip) IS TRUE)::INT AS zip_differs,
                len(list_intersect({block_keys_sql("m")}, {block_keys_sql("c")}))::INT AS shared_keys
            FROM {join_sql}))"""


def candidates(source: str, key: str) -> str:
    """Build SQL that scores and ranks the points sharing a block key with each parsed row of ``source``."""
    columns = (
        f"m.{key} AS messy_id, c.id AS canonical_id, c.address_id AS point_address_id"
    )
    return f"""
    SELECT *, row_number() OVER (PARTITION BY messy_id ORDER BY confidence DESC, canonical_id)::INT AS match_rank,
        count(*) OVER (PARTITION BY messy_id) AS candidate_count
    FROM ({score_pairs_sql(columns, f"{source} m JOIN point_parts c ON m.number = c.number")})
    WHERE shared_keys > 0"""


def reproject_sql(source: str) -> str:
    """Build SQL that adds lon and lat to ``source`` from x and y in SRID 3435, using the Snyder (1987) series."""
    return f"""
    SELECT *, 6378137 AS axis, (2 - 1 / 298.257222101) / 298.257222101 AS e2, e2 / (1 - e2) AS ep2,
        (1 - sqrt(1 - e2)) / (1 + sqrt(1 - e2)) AS e1, radians(36 + 40 / 60) AS p0,
        1 - e2 / 4 - 3 * e2 ^ 2 / 64 - 5 * e2 ^ 3 / 256 AS m1,
        m1 * p0 - (3 * e2 / 8 + 3 * e2 ^ 2 / 32 + 45 * e2 ^ 3 / 1024) * sin(2 * p0)
            + (15 * e2 ^ 2 / 256 + 45 * e2 ^ 3 / 1024) * sin(4 * p0) - 35 * e2 ^ 3 / 3072 * sin(6 * p0) AS m0,
        (m0 + y * 1200 / 3937 / 0.999975 / axis) / m1 AS mu,
        mu + (3 * e1 / 2 - 27 * e1 ^ 3 / 32) * sin(2 * mu) + (21 * e1 ^ 2 / 16 - 55 * e1 ^ 4 / 32) * sin(4 * mu)
            + 151 * e1 ^ 3 / 96 * sin(6 * mu) + 1097 * e1 ^ 4 / 512 * sin(8 * mu) AS p1,
        ep2 * cos(p1) ^ 2 AS c1, tan(p1) ^ 2 AS t1, 1 - e2 * sin(p1) ^ 2 AS w1,
        (x * 1200 / 3937 - 300000) / 0.999975 / axis * sqrt(w1) AS d,
        degrees(p1 - tan(p1) * w1 / (1 - e2) * (d ^ 2 / 2 - (5 + 3 * t1 + 10 * c1 - 4 * c1 ^ 2 - 9 * ep2) * d ^ 4 / 24
            + (61 + 90 * t1 + 298 * c1 + 45 * t1 ^ 2 - 252 * ep2 - 3 * c1 ^ 2) * d ^ 6 / 720)) AS lat,
        degrees((d - (1 + 2 * t1 + c1) * d ^ 3 / 6
            + (5 - 2 * c1 + 28 * t1 - 3 * c1 ^ 2 + 8 * ep2 + 24 * t1 ^ 2) * d ^ 5 / 120) / cos(p1))
            - 88 - 20 / 60 AS lon
    FROM {source}"""


def _parse_degrees_sql(text: str) -> str:
    number = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN {text} SIMILAR TO ' *[-+.0-9eE]+ *' AND isfinite({number}) THEN {number} END"


def _round_to_bigint_sql(number: str) -> str:
    return f"TRY_CAST(CASE WHEN isfinite({number}) THEN round_even({number}, 0) END AS BIGINT)"


_POINT_COLUMNS = [
    f"{_parse_degrees_sql(raw) if raw in ('longitude', 'latitude') else raw} AS {curated}"
    for raw, _, curated in POINT_FIELDS
]
_POINT_COLUMNS.insert(
    35, f"{compose_address_sql('cmpaddabrv', 'addrlastli')} AS complete_address"
)
_MEASURES = ("x_coord", "y_coord", "shape_area", "shape_len")
_BUILDING_COLUMNS = [
    f"{_round_to_bigint_sql(raw) if data_type == 'double' and raw not in _MEASURES else raw} AS {curated}"
    for raw, data_type, curated in FOOTPRINT_FIELDS
]

ADDRESSES = f"""
vocabulary AS (
    SELECT map(list(term), list(standard)) AS standards, map(list(term), list(CASE kind
        WHEN 'direction' THEN 'd' WHEN 'street_type' THEN 't' WHEN 'city' THEN 'c' WHEN 'state' THEN 's' ELSE 'u' END
    )) AS letters
    FROM address_terms
),
gazetteer AS (SELECT {", ".join(_POINT_COLUMNS)} FROM address_points),
point_parts AS ({parse_address_sql("(SELECT id, address_id, complete_address FROM gazetteer)", "complete_address")}),
filing_texts AS (
    SELECT filing_id, filer_id, parcel_no, address_id, match_confidence,
        {compose_address_sql("house_no", "street", "unit_no", "city", "state_code", "zip")} AS complete_address
    FROM filings
),
filing_parts AS ({parse_address_sql("filing_texts", "complete_address")})"""

LINKS = f"""{ADDRESSES},
filing_candidates AS ({candidates("filing_parts", "filing_id")}),
scored AS (SELECT * FROM filing_candidates WHERE messy_id IN (SELECT filing_id FROM filings WHERE address_id IS NULL)),
linked AS (
    SELECT f.* REPLACE (
            coalesce(f.address_id, point_address_id) AS address_id,
            coalesce(confidence, match_confidence) AS match_confidence),
        canonical_id,
        CASE WHEN f.address_id IS NOT NULL THEN 'kept' WHEN point_address_id IS NOT NULL THEN 'linked'
             ELSE 'unlinked' END AS link_state
    FROM filing_parts f LEFT JOIN (FROM scored WHERE match_rank = 1 AND confidence > 0.8) ON messy_id = filing_id
)"""

GEOCODES = f"""{ADDRESSES},
requests AS (SELECT DISTINCT * FROM geocode_requests),
request_parts AS ({parse_address_sql("requests", "address")}),
geocoded AS (
    SELECT messy_id AS request_id, match_rank, g.*, confidence
    FROM ({candidates("request_parts", "request_id")}) JOIN gazetteer g ON g.id = canonical_id
    WHERE confidence > 0.75 AND match_rank <= 5
)"""

SHAPES = f"""
buildings AS (
    SELECT *, CASE WHEN from_address != 0 AND to_address IS NOT NULL THEN concat(
        from_address, CASE WHEN from_address != to_address THEN '-' || right(to_address::VARCHAR, 2) END,
        ' ', street_direction, ' ', street_name, ' ', street_type, ' Chicago, IL') END AS complete_address
    FROM (SELECT {", ".join(_BUILDING_COLUMNS)} FROM building_shapes)
),
stored_rings AS (
    SELECT objectid AS id, generate_subscripts(rings, 1) AS place, unnest(rings) AS ring FROM building_shapes
),
usable_rings AS (
    SELECT *, list_sum([(ring[i].x - ring[i + 1].x) * (ring[i].y + ring[i + 1].y - 2 * ring[1].y)
                        FOR i IN range(1, len(ring))]) / 2 AS area
    FROM stored_rings
    QUALIFY bool_and(coalesce(len(ring) >= 4 AND ring[1] = ring[-1] AND len(ring) = len(
        [p FOR p IN ring IF p.x BETWEEN 0 AND 3000000 AND p.y BETWEEN 0 AND 3000000]), false)) OVER (PARTITION BY id)
),
polygon_rings AS (
    SELECT *, row_number() OVER (PARTITION BY id, polygon_no ORDER BY place)::INT AS ring_no
    FROM (SELECT *, count_if(place = 1 OR area < 0) OVER (PARTITION BY id ORDER BY place)::INT AS polygon_no
          FROM usable_rings)
),
vertices AS (
    SELECT id, polygon_no, ring_no, generate_subscripts(ring, 1)::INT AS vertex_no, unnest(ring, recursive := true)
    FROM polygon_rings
),
boxes AS (SELECT id, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y FROM vertices GROUP BY id)"""

VERDICTS = """
list_entries AS (
    SELECT file_id, saved_at, is_match, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry
    FROM (
        SELECT *, json_extract(CASE WHEN json_valid(payload) THEN payload END, list_name)::JSON[] AS entries
        FROM label_files, (VALUES ('$.match', true), ('$.distinct', false)) lists(list_name, is_match))
),
file_labels AS (
    SELECT file_id, saved_at, is_match, entry_no,
        entry ->> '$.__value__[0].complete_address' AS messy_address,
        entry ->> '$.__value__[1].complete_address' AS canonical_address
    FROM list_entries
    WHERE json_array_length(entry, '$.__value__') = 2
        AND json_type(entry, '$.__value__[*].complete_address') = ['VARCHAR', 'VARCHAR']
),
verdicts AS (
    SELECT *, count(*) OVER pair AS label_count, min(is_match) OVER pair != max(is_match) OVER pair AS disputed
    FROM (SELECT *, true AS from_file FROM file_labels
          UNION ALL BY NAME SELECT *, false AS from_file FROM labelled_pairs)
    WINDOW pair AS (PARTITION BY messy_address, canonical_address)
    QUALIFY row_number() OVER (
        pair ORDER BY from_file DESC, saved_at DESC, file_id DESC, round_no DESC, pair_id DESC, is_match DESC) = 1
)"""
