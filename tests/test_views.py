"""Named views show what the jobs return, and changes of the raw inputs."""

import os

import pytest

from gridmart.operators import cleaning
from gridmart.plans import inputs, jobs, sql
from tests import compare

FLAT = """
SELECT f.date, t.year, t.month, t.month_name, t.season, t.weekday_name, t.is_weekend, g.country, g.zone, g.region_code,
    g.region, k.degree, k.band, f.tmean, f.consumption_gwh, f.production_gwh, f.renewable_gwh, f.coverage
FROM ({fact}) f JOIN ({time}) t USING (time_id) JOIN ({geography}) g USING (geography_id)
LEFT JOIN ({temperature}) k ON f.temperature_id = k.temperature_id
"""


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_views_equal_the_jobs(spark, data_root, size):
    folder = os.path.join(data_root, size)
    if not os.path.isdir(folder):
        pytest.skip(f"no {size} tables")
    flat = jobs.run_publish_views(spark, folder)
    parts = {"fact": "build_fact_daily", "time": "build_dim_time", "geography": "build_dim_geography",
             "temperature": "build_dim_temperature"}
    con = compare.duck_connection(folder)
    expected = compare.duck_rows(con, FLAT.format(**{k: sql.load(v).rstrip().rstrip(";") for k, v in parts.items()}))
    problem = compare.diff(compare.spark_rows(flat), expected)
    assert not problem, problem
    staged = inputs.staged_history(spark, folder)
    for name, rows in {"stage_history": staged, "stage_weather": inputs.staged_weather(spark, folder),
                       "stage_live": inputs.staged_live(spark, folder),
                       "clean_readings": cleaning.clean_readings(staged)}.items():
        view = spark.table(name)
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in rows.schema]
        assert view.exceptAll(rows).isEmpty() and rows.exceptAll(view).isEmpty(), name
