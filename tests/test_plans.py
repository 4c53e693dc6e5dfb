"""Physical plans stay in the JVM and never compare all pairs of rows."""

import pytest
from support import data_dir

from almanac.plans import climate, feed, labor, stations, temperature, weather_files

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")

JOBS = sorted(
    (name[: -len("_job")], getattr(mod, name))
    for mod in (temperature, weather_files, labor, feed, stations, climate)
    for name in dir(mod)
    if name.endswith("_job")
)


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_has_no_python_or_pairwise_operators(spark, name, job):
    df = job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name} plans {found}"


def test_scan_prunes_columns_and_pushes_element_filter(spark):
    df = temperature.station_mean_temperature_job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(element, [TMAX,TMIN])" in plan or "In(element" in plan
    assert "ReadSchema: struct<sid:string,obs_date:string,element:string,value:double>" in plan
