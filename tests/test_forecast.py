import datetime as dt

import pytest

from hiremill.plans.forecast import forecast_hires, run_forecast_hires

SCHEMA = "id long, datetime timestamp_ntz, department_id long"


def _hires(spark, counts):
    """Made-up hires: ``counts`` maps (department, year, quarter) to their number."""
    rows = [(department, dt.datetime(year, 3 * quarter, 1)) for (department, year, quarter), n in counts.items() for _ in range(n)]
    return spark.createDataFrame([(i, time, department) for i, (department, time) in enumerate(rows)], SCHEMA)


def _forecast(df):
    return {(r.department_id, r.quarter): (r.forecast, r.actual) for r in df.collect()}


def test_seasons_and_chance(spark):
    departments = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    season = {(1, y, q): 4 * q for y in range(2018, 2022) for q in range(1, 5)}
    later = {(1, 2022, 2): 3, (2, 2022, 1): 5, (9, 2021, 1): 7}
    got = _forecast(forecast_hires(_hires(spark, season | later), departments, 2021))
    # Every year was the same, so the same quarter foretells best; departments 2 (later hires only) and 9 (unknown) have no row.
    assert got == {(1, 1): (4.0, 0), (1, 2): (8.0, 3), (1, 3): (12.0, 0), (1, 4): (16.0, 0)}
    # Chance: quarters jump about a steady mean, so the mean foretells best.
    jumps = {(1, y, q): 10 + (4 if (y + q) % 2 else -4) for y in range(2018, 2022) for q in range(1, 5)}
    assert {f for f, _ in _forecast(forecast_hires(_hires(spark, jumps), departments, 2021)).values()} == {10.0}
    assert _forecast(forecast_hires(_hires(spark, season).limit(0), departments, 2021)) == {}


def test_later_hires_change_only_the_actual_number(spark):
    departments = spark.createDataFrame([(1,)], "id long")
    past = {(1, y, q): y - 2015 + q for y in range(2019, 2022) for q in range(1, 5)}
    alone, more = (_forecast(forecast_hires(_hires(spark, past | later), departments, 2021))
                   for later in ({}, {(1, 2022, 1): 90, (1, 2023, 1): 90}))
    assert {k: f for k, (f, _) in alone.items()} == {k: f for k, (f, _) in more.items()}
    assert more[(1, 1)][1] == 90 and more[(1, 2)][1] == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_as_good_as_the_better_plain_forecast(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    hires = spark.read.parquet(f"{folder}/hired_employees.parquet").select("department_id", "datetime").toPandas().dropna()
    year, quarter = hires.datetime.dt.year, hires.datetime.dt.quarter
    same = hires[year == 2021].groupby(["department_id", quarter[year == 2021]]).size()
    mean = hires[year.between(2019, 2021)].groupby("department_id").size() / 12
    got = run_forecast_hires(spark, folder).toPandas()
    assert (got.forecast >= 0).all() and not got.duplicated(["department_id", "quarter"]).any()
    off = lambda values: (values - got.actual).abs().sum()
    plain = [off(got.apply(lambda r: same.get((r.department_id, r.quarter), 0), axis=1)), off(got.department_id.map(mean).fillna(0))]
    assert off(got.forecast) <= 1.05 * min(plain)
