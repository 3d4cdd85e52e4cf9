"""Unit tests for address parsing, type inference, dates and geometry against known expected values."""

from datetime import datetime

import pytest

from doorplate.functions import geometry
from doorplate.functions.projection import point_to_degrees
from doorplate.functions.text import compose_address, normalize_address
from doorplate.operators.dates import detect_date_columns, with_free_form_dates
from doorplate.operators.footprints import reproject_to_lon_lat, with_geometry
from doorplate.operators.parsing import with_components
from doorplate.operators.profiling import profile_values
from doorplate.session import create_small_dataframe
from tests.helpers import records, collect_sorted_tuples
from tests.odd_tables import VOCABULARY, build_rectangle


def texts(spark, values):
    return create_small_dataframe(spark, zip(values), "value string")


def create_column_values_df(spark, columns):
    return create_small_dataframe(
        spark,
        [(n, value) for n, values in enumerate(columns) for value in values],
        "n int, value string",
    )


def test_normalize_address_applies_steps_in_order(spark):
    expected = {
        ' "12  Oak ST" ': "12 oak st",
        "a \n b": "a   b",
        None: "",
        "'\"a\"'": '"a"',
        "\"'\xa0É\tb": "é\tb",
    }
    assert (
        dict(
            collect_sorted_tuples(
                texts(spark, expected).withColumn("clean", normalize_address("value"))
            )
        )
        == expected
    )


def test_compose_address_keeps_separators_for_empty_fields(spark):
    fields_df = create_small_dataframe(
        spark, [(12, None, " Oak\t ")], "`no.` int, unit string, street string"
    )
    assert collect_sorted_tuples(
        fields_df.select(compose_address(fields_df.columns))
    ) == [("12  oak\t",)]


def test_parses_address_components(spark):
    expected = {
        "410-14 North St. Louis Avenue": dict(
            number=410,
            number_rest="-14",
            direction="n",
            street="stlouis",
            street_type="ave",
        ),
        "9 s avenue n": dict(number=9, direction="s", street="avenuen"),
        "007 north": dict(number=7, street="north"),
        "88 42nd #4, O'Hare oakby ILL 02134-0001 rear": dict(
            number=88,
            street="42",
            unit="#4 rear",
            city="ohare",
            state="il",
            zip="02134",
        ),
        "12b": dict(number=12, number_rest="b"),
        "1234567890 maple st": {},
        "maple st 60601": {},
    }
    parsed_rows = collect_sorted_tuples(
        with_components(texts(spark, expected), VOCABULARY, "value")
    )
    assert {
        text: {k: v for k, v in parts.items() if v is not None}
        for text, parts in parsed_rows
    } == expected


def test_parses_very_long_address_in_full_with_empty_vocabulary(spark):
    parsed_df = with_components(
        texts(spark, ["1 " + "ab " * 50_000 + "60601"]), {}, "value"
    )
    assert collect_sorted_tuples(parsed_df, "length(parts.street)", "parts.zip") == [
        (100_000, "60601")
    ]


def test_parses_addresses_with_large_city_vocabulary(spark):
    cities = {f"{n:x}ton": f"{n:x}ton" for n in range(50_000)} | {
        "a": "aton",
        "ab": "abton",
    }
    parsed_df = with_components(
        texts(spark, ["1 oak ab", "2 oak abton", "3 oak abc"]),
        {"city": cities},
        "value",
    )
    expected = [(1, "oak", "abton"), (2, "oak", "abton"), (3, "oakabc", None)]
    assert (
        collect_sorted_tuples(parsed_df, "parts.number", "parts.street", "parts.city")
        == expected
    )


def test_inferred_and_lossless_types(spark):
    expected = {
        ("Y", "no"): ("boolean", "boolean"),
        ("Y", ""): ("string", "string"),
        ("0", "1", "1,200", "000", "-007"): ("integer", "integer"),
        ("",): ("integer", "integer"),
        (None,): ("boolean", "boolean"),
        ("02134", "60601"): ("float", "string"),
        ("9223372036854775808", "-NaN", "1e2"): ("float", "float"),
        ("5f", "1d"): ("string", "string"),
        ("2020-03-01 08:15:00",): ("timestamp", "timestamp"),
        ("2020-03-01T08:15:00", "03/02/2020 00:00:00"): ("date", "timestamp"),
        ("08:15:00",): ("string", "string"),
        ("2020-03-01 23:59:60",): ("string", "string"),
    }
    profile_df = profile_values(create_column_values_df(spark, expected), ["n"])
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            profile_df, "n", "inferred_type", "lossless_type"
        )
    ] == list(expected.values())


def test_parses_free_form_dates(spark):
    march_4_variants = [
        "2024-3-4",
        "03/04/24",
        "20240304",
        "March 4th, 2024",
        "Monday, the 4th of March 2024",
        "04-MAR-24",
        "4Mar2024",
    ]
    expected = {
        **dict.fromkeys(
            [*march_4_variants, "2024 Mar. 4", "Mar 4, '24 12 am"], datetime(2024, 3, 4)
        ),
        **dict.fromkeys(["March 2024", "2024-03", "3/2024"], datetime(2024, 3, 1)),
        **dict.fromkeys(
            [
                "2024-03-04T15:30:00.5Z",
                "3/4/2024 at 3:30 p.m.",
                "4 Mar 2024 15:30 -0600",
            ],
            datetime(2024, 3, 4, 15, 30),
        ),
        "Sept 9 69": datetime(1969, 9, 9),
        "29 Feb": datetime(2000, 2, 29),
        **dict.fromkeys(
            [
                None,
                "",
                "08:15:00",
                "2024",
                "12.50",
                "Feb 30, 2024",
                "12 May St",
                "3/4/24 13 pm",
                "3/4/24 25:00",
            ]
        ),
    }
    assert (
        dict(
            collect_sorted_tuples(
                with_free_form_dates(texts(spark, expected)), "value", "month_first"
            )
        )
        == expected
    )


def test_day_month_order_is_inferred_per_column(spark):
    columns = [
        ("03/04/2024", "25/04/2024", ""),
        ("03/04/2024 9:00", "May 2024", "June 5"),
        ("03/04/2024", "soon"),
        ("",),
    ]
    date_profile_df = detect_date_columns(
        create_column_values_df(spark, columns), ["n"]
    )
    assert collect_sorted_tuples(
        date_profile_df,
        "n",
        "temporal_type",
        "field_order",
        "partial_count",
        "earliest",
    ) == [
        (0, "date", "day first", 0, datetime(2024, 4, 3)),
        (1, "timestamp", "month first", 2, datetime(2024, 3, 4, 9)),
        (2, None, "month first", 0, datetime(2024, 3, 4)),
        (3, None, None, 0, None),
    ]


def test_projection_origin_converts_to_reference_lon_lat(spark):
    origin_df = create_small_dataframe(
        spark, [(984250.0, 0.0)], "x double, y double"
    ).withColumn("p", point_to_degrees("x", "y", 3435))
    assert collect_sorted_tuples(origin_df, "p.*")[0] == pytest.approx(
        (-88 - 1 / 3, 36 + 2 / 3), abs=1e-10
    )


def test_reprojection_rejects_unknown_and_mismatched_srids(spark):
    shapes_df = with_geometry(
        create_small_dataframe(
            spark, [([build_rectangle(0, 0, 1, 1)],)], f"rings {geometry.RINGS_TYPE}"
        )
    )
    with pytest.raises(ValueError, match="unknown SRID 9999"):
        reproject_to_lon_lat(shapes_df, 9999)
    with pytest.raises(Exception, match="expected SRID 3435 but found 4326"):
        reproject_to_lon_lat(reproject_to_lon_lat(shapes_df)).collect()


def test_ewkt_parsing_tolerates_irregular_whitespace(spark):
    ewkt = "SRID=4326;MULTIPOLYGON ( ((0 0, -1.5  2e1)) , (( 3 4 ), (5 6)) )"
    parsed_df = texts(spark, [ewkt]).select(
        geometry.parse_ewkt_srid("value").alias("srid"),
        geometry.parse_ewkt_polygons("value").alias("p"),
    )
    polygons = [
        [[dict(x=0, y=0), dict(x=-1.5, y=20)]],
        [[dict(x=3, y=4)], [dict(x=5, y=6)]],
    ]
    assert records(parsed_df) == [dict(srid=4326, p=polygons)]
