import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute_force as bf
from hiremill.functions import (format_hire_datetime, json_kind, name_normal_form, null_if_token,
                                parse_backup_datetime, parse_hire_datetime, parse_int_field)
from hiremill.functions.json import with_short_numbers
from hiremill.sources.csv_lines import split_fields
from hiremill.sources.json_batches import whole_document

TIME_CASES = [
    "2021-07-27T16:02:08Z", "2021-12-31T23:30:00-05:00", "2021-12-31T23:30:00+02:00", "2021-07-27 16:02:08",
    "2021-07-27T16:02:08.123Z", "2021-07-27T16:02:08.123456", "2021-07-27T16:02:08.1234567", "2021-07-27",
    "2021", "2021-02-30T10:00:00Z", "not-a-date", "", " 2021-07-27", "2021-07-27T24:00:00", "2021-7-27",
    "2021-07-27T16:02", "2021-07-27t16:02:08", "2021-07-27T16:02:08+0200", "2020-02-29",
]


def test_parse_hire_datetime_matches_rules(spark):
    df = spark.createDataFrame([(t,) for t in TIME_CASES] + [(None,)], "t string")
    got = {r.t: r.p for r in df.select("t", parse_hire_datetime("t").alias("p")).collect()}
    for t in TIME_CASES:
        assert got[t] == bf.parse_iso(t), t
    assert got[None] is None
    # the zone is dropped, never applied
    assert got["2021-12-31T23:30:00-05:00"] == dt.datetime(2021, 12, 31, 23, 30)


def test_format_and_backup_parse_round_trip(spark):
    values = [dt.datetime(2021, 1, 1), dt.datetime(2021, 3, 31, 23, 59, 59),
              dt.datetime(2021, 6, 1, 8, 0, 0, 120), dt.datetime(1999, 12, 31, 23, 59, 59, 999999)]
    df = spark.createDataFrame([(v,) for v in values], "v timestamp_ntz")
    rows = df.select("v", format_hire_datetime("v").alias("t")).select(
        "v", "t", parse_backup_datetime("t").alias("back")).collect()
    for r in rows:
        assert r.t == bf.format_backup_time(r.v)
        assert r.back == r.v
    assert spark.range(1).select(parse_backup_datetime(F.lit("NaT"))).first()[0] is None


LINES = [
    '1, Sales', '2,"a,b"', '3,"say ""hi"""', '4,"unclosed, runs on', ',,', ',', 'x,', '"",""', '5,O"Brien,x',
    '6,"ab"cd,e', '7,café \r,2021', '"""', 'a,"b""",c', '', '12.0, 7 ,NA,N/A,null',
]


def test_split_fields_matches_state_machine(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    got = {r.line: r.f for r in df.select("line", split_fields("line").alias("f")).collect()}
    for line in LINES:
        assert got[line] == bf.split_line(line), line


def test_integer_and_null_rules(spark):
    cases = ["12", " 12", "12 ", "12.0", "12.00", "12.", "12.5", "+7", "-3", "2147483647", "2147483648",
             "-2147483648", "-2147483649", "1e3", "abc", "0x1F", "", "NA", "00012"]
    df = spark.createDataFrame([(c,) for c in cases], "c string")
    rows = df.select("c", parse_int_field(null_if_token("c")).alias("v")).collect()
    for r in rows:
        assert r.v == bf.parse_int(bf.null_token(r.c))[0], r.c


def test_json_kinds(spark):
    cases = {"1": "int", "-0": "int", "12.0": "float", "12.5": "float", "1e5": "float", '"1"': "string",
             "true": "boolean", "null": "null", "[1]": "array", '{"a":1}': "object",
             "123456789012345678901234": "int", "3000000000": "int"}
    df = spark.createDataFrame([(k,) for k in cases], "j string")
    got = {r.j: r.k for r in df.select("j", json_kind(F.parse_json("j")).alias("k")).collect()}
    assert got == cases


def test_json_kinds_of_long_numbers(spark):
    cases = {"9" * 43: "int", "-" + "8" * 60: "int", "12345678901234567890.0": "float", "1" * 45 + ".000": "float",
             "-12345678901234567890.50": "float", "1" * 45 + "e3": "float", "0." + "1" * 45: "float", "12.0": "float",
             "1" * 19: "int", "1" * 26: "int", "1" * 45 + "x": None, '"a"' + "1" * 45: None, "0" + "1" * 45: None}
    df = spark.createDataFrame([(k,) for k in cases], "j string")
    parsed = F.try_variant_get(whole_document(with_short_numbers(F.concat(F.lit('{"a":'), "j", F.lit("}")))), "$.a", "variant")
    assert {r.j: r.k for r in df.select("j", json_kind(parsed).alias("k")).collect()} == cases


def test_long_digits_inside_json_strings_stay(spark):
    texts = [f'{{"a\\"{"1" * 50}": "{"2" * 50}.0"}}', f'["\\\\", "{"3" * 40}"]', '["' + '\\n' * 20000 + "4" * 40 + '"]']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert all(r.t == r.same for r in df.select("t", with_short_numbers(F.col("t")).alias("same")).collect())


def test_name_normal_form(spark):
    df = spark.createDataFrame([("  Human   Resources ",), ("HUMAN RESOURCES",), ("Logística",)], "n string")
    got = [r[0] for r in df.select(name_normal_form("n")).collect()]
    assert got == ["human resources", "human resources", "logística"]


@pytest.mark.parametrize("folder_fixture", ["small", "odd"])
def test_split_fields_on_whole_files(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    lines = spark.read.parquet(f"{folder}/import_lines.parquet")
    got = lines.select("line", split_fields("line").alias("f")).collect()
    bad = [r.line for r in got if r.f != bf.split_line(r.line)]
    assert not bad, bad[:5]


def test_formatting_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:35 on this day does not exist in New York (clocks skip an hour).
        df = spark.createDataFrame([(dt.datetime(2022, 3, 13, 2, 35, 17),), (dt.datetime(2021, 1, 1, 0, 0, 0, 120),)],
                                   "v timestamp_ntz")
        got = sorted(r[0] for r in df.select(format_hire_datetime("v")).collect())
        parsed = spark.createDataFrame([("2022-03-13T02:35:17Z",), ("2022-03-13 02:35:17",)], "t string").select(
            parse_hire_datetime("t").alias("p"), parse_backup_datetime(F.lit("2022-03-13 02:35:17")).alias("b"))
        assert {(r.p, r.b) for r in parsed.collect()} == {(dt.datetime(2022, 3, 13, 2, 35, 17),) * 2}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2021-01-01 00:00:00.000120", "2022-03-13 02:35:17"]
