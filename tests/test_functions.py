"""Tests for column expressions and strict JSON decoding, using the Python standard library as a reference."""

import json
import math
import random
import struct
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from docklake import schemas
from docklake.cleaning.stations import decode_export
from docklake.functions import sphere, utc
from docklake.functions.measures import percent
from docklake.functions.text import parse_integer, parse_time
from docklake.operators.frames import create_local_frame
from docklake.operators.strict_json import is_json, with_json_object, with_json_records
from tests.builders import METRES_PER_DEGREE, timestamp_at, session_settings, wkb_point
from tests.comparison import collect_rows


def make_value_df(spark, values, data_type):
    return create_local_frame(
        spark, ({"value": value} for value in values), f"value {data_type}"
    )


def evaluate(spark, column_fn, values, data_type="string"):
    return [
        result
        for (result,) in collect_rows(
            make_value_df(spark, values, data_type).select(column_fn(F.col("value")))
        )
    ]


@pytest.fixture(
    params=[("UTC", "true"), ("Asia/Kathmandu", "false"), ("America/New_York", "true")]
)
def any_session(spark, request):
    time_zone, ansi_enabled = request.param
    with session_settings(
        spark,
        {
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.ansi.enabled": ansi_enabled,
        },
    ):
        yield spark


def decode_points(spark, points):
    export_df = create_local_frame(
        spark, ({"coordonnees_geo": point} for point in points), schemas.STATION_EXPORT
    )
    return collect_rows(decode_export(export_df).select("lat", "lon"))


def test_wkb_decoding_round_trips_doubles_exactly(any_session):
    rng = random.Random(1)
    doubles = [struct.unpack("<d", rng.randbytes(8))[0] for _ in range(2000)]
    doubles += [
        0.0,
        -0.0,
        5e-324,
        -2.5e-310,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        math.nan,
        48.0,
    ]
    points = [wkb_point(lat=value, lon=-value) for value in doubles]
    assert list(map(repr, decode_points(any_session, points))) == [
        repr((value, -value)) for value in doubles
    ]


def test_truncated_wkb_decodes_only_complete_coordinates(spark):
    points = [
        None,
        b"",
        wkb_point()[:12],
        wkb_point()[:13],
        wkb_point()[:20],
        wkb_point() + b"more",
    ]
    assert decode_points(spark, points) == [(None, None)] * 3 + [(None, 2.25)] * 2 + [
        (48.5, 2.25)
    ]


def test_parse_integer(any_session):
    cases = {
        "7": 7,
        " +007\n": 7,
        "-0": 0,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
        "\x0b7\f": 7,
    }
    cases |= dict.fromkeys(
        [
            str(2**63),
            "7.0",
            "1e3",
            "7L",
            "- 7",
            "+",
            "",
            "٧",
            "\xa07",
            "7\x00",
            "7 ",
            None,
        ]
    )
    assert evaluate(any_session, parse_integer, cases) == list(cases.values())


def test_parse_time_defaults_to_utc_without_offset(any_session):
    cases = {
        "2024-04-01 00:00:00": timestamp_at(),
        " 2024-04-01T00:00:00.5\t": timestamp_at(0.5),
        "2024-04-01T02:00:00+02:00": timestamp_at(),
        "2024-04-01T02:00:00+0200": timestamp_at(),
        "2024-03-31T23:00:00.000001-01": timestamp_at(0.000001),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
    }
    cases |= dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "2024-04-01 00:00:60",
            "2024-04-01 00:00:00 CET",
            "epoch",
            None,
        ]
    )
    assert evaluate(any_session, parse_time, cases) == list(cases.values())


def test_calendar_fields_are_utc(any_session):
    timestamps = [
        timestamp_at(-0.000001),
        timestamp_at(299.9),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
        datetime(2024, 3, 10, 7, tzinfo=UTC),
    ]

    def apply(column_fn):
        return evaluate(any_session, column_fn, timestamps, "timestamp")

    assert apply(utc.date_of) == [ts.date() for ts in timestamps]
    assert apply(utc.month_start) == [ts.date().replace(day=1) for ts in timestamps]
    assert apply(utc.hour_of_day) == [ts.hour for ts in timestamps]
    assert apply(utc.format_seconds) == [f"{ts:%Y-%m-%d %H:%M:%S}" for ts in timestamps]
    assert apply(lambda ts: utc.floor_to(ts, 300))[:2] == [
        timestamp_at(-300),
        timestamp_at(),
    ]
    assert apply(lambda ts: utc.ceil_to(ts, 300)) == [
        timestamp_at(),
        timestamp_at(300),
        datetime(1970, 1, 1, tzinfo=UTC),
        timestamps[3],
    ]


def test_percentages_round_half_up(spark):
    hundredths = F.col("id")
    is_mismatch = (
        F.round(percent(2 * hundredths + 1, F.lit(20_000)), 2) != (hundredths + 1) / 100
    )
    assert spark.range(10_000).filter(is_mismatch).isEmpty()


def test_distance_across_antimeridian_and_pole(spark):
    def distance_m(*coordinates):
        lat_a, lon_a, lat_b, lon_b = (F.lit(float(value)) for value in coordinates)
        return sphere.distance_m(
            sphere.to_cartesian(lat_a, lon_a), sphere.to_cartesian(lat_b, lon_b)
        )

    result_df = spark.range(1).select(
        distance_m(48, 2, 49, 2),
        distance_m(0, 179.5, 0, -179.5),
        distance_m(89.5, 0, 89.5, 180),
    )
    assert set(result_df.first()) == {round(METRES_PER_DEGREE)}


def strict_loads(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except ValueError:
        return []


@pytest.fixture(scope="module")
def mangled_json():
    """Return synthetic JSON documents for fuzz testing, most of them randomly mutated."""
    rng = random.Random(3)
    seeds = [
        '{"a": 1, "b": [2, {"a": 3}], "c": "x"}',
        '[{"a": 1}, {"a": [4], "c": "y"}]',
        '{"a": 1, "a": 1}',
    ]
    seeds += ['{"c": "}", "a": 1}', '[{"a": 1, "c": "z"}]', "[]", "1"]
    documents = [
        *seeds,
        "{},{}",
        '{},{"_seal": 1}]',
        "[],[]",
        "{}]",
        "NaN",
        '{"a": NaN}',
        '""',
        '[""]',
        "[{}, null]",
    ]
    for _ in range(4000):
        chars = list(rng.choice(seeds))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 2)] = rng.choices(
                "{}[]\",: 1a\\'\t", k=rng.randint(0, 1)
            )
        documents.append("".join(chars))
    return sorted(set(documents))


def test_json_validation_matches_python(spark, mangled_json):
    valid_df = make_value_df(spark, mangled_json, "string").filter(is_json("value"))
    assert {row.value for row in valid_df.collect()} == set(
        filter(strict_loads, mangled_json)
    )


def test_json_objects_and_integer_fields_match_python(spark, mangled_json):
    decoded_df = with_json_object(
        make_value_df(spark, mangled_json, "string"),
        "value",
        "a bigint, c string",
        "found",
    )
    expected = {
        text: value["a"] if isinstance(value.get("a"), int) else None
        for text in mangled_json
        for value in strict_loads(text)
        if isinstance(value, dict)
    }
    assert {
        row.value: row.found.a for row in decoded_df.collect() if row.found
    } == expected


def test_json_object_arrays_match_python(spark, mangled_json):
    decoded_df = with_json_records(
        make_value_df(spark, mangled_json, "string"),
        "value",
        "a bigint, c string",
        "found",
    )
    expected = {
        text: len(value)
        for text in mangled_json
        for value in strict_loads(text)
        if isinstance(value, list)
        and all(isinstance(element, dict) for element in value)
    }
    assert {
        row.value: len(row.found)
        for row in decoded_df.collect()
        if row.found is not None
    } == expected
