"""Edge cases of the operators on small tables built here, odd rows included."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gridmart import schema
from gridmart.functions import expressions as X
from gridmart.operators import analyses, cleaning, daily, quality, reports, runs, star


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_rounding_follows_the_stored_double(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (-0.3,), (0.285,), (None,)], "x double")
    got = [r[0] for r in df.select(X.rnd("x", 2)).collect()]
    assert got[:2] == [1.0, 2.5]
    zero = [r[0] for r in df.select(X.rnd("x", 0)).collect()]
    assert zero[1:4] == [3.0, -3.0, 0.0]
    assert str(zero[3]) == "0.0"
    assert got[5] is None


def test_wind_text_parsing(spark):
    rows = [("12",), (" 477 ",), ("+5",), ("-3",), ("ND",), ("-",), (None,)]
    df = spark.createDataFrame(rows, "wind string")
    got = [r[0] for r in df.select(X.parse_sentinel_int("wind")).collect()]
    assert got == [12, 477, 5, -3, None, None, None]


@pytest.mark.parametrize("bad", ["12.5", "abc", " ND", ""])
def test_unparseable_wind_fails_the_job(spark, bad):
    df = spark.createDataFrame([(bad,)], "wind string")
    with pytest.raises(Exception, match="unparseable"):
        df.select(X.parse_sentinel_int("wind", what="wind")).collect()


def test_lenient_pumping(spark):
    rows = [("-12.5",), ("12.4",), (" 7 ",), ("ND",), ("",), (None,), ("1e3",), (".5",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r[0] for r in df.select(X.lenient_int("p")).collect()]
    assert got == [-13, 12, 7, 0, 0, 0, 0, 1]


def test_zones_and_bands(spark):
    labels = ["Île-de-France", "Grand Est", "Bretagne", "Occitanie", "Provence-Alpes-Côte d'Azur",
              "Provence-Alpes-Côte d’Azur", "ÎLE-DE-FRANCE", None]
    df = spark.createDataFrame([(x,) for x in labels], "region string")
    assert [r[0] for r in df.select(X.zone_of("region")).collect()] == ["IdF", "NE", "NO", "SO", "SE",
                                                                          "Autre", "Autre", "Autre"]
    temps = [-0.01, 0.0, 7.99, 8.0, 16.99, 17.0, 25.0, 25.01, 32.99, 33.0, None]
    t = spark.createDataFrame([(x,) for x in temps], "t double")
    bands = [r[0] for r in t.select(X.temperature_band("t")).collect()]
    assert bands == ["Glacial", "Froid", "Froid", "Modéré", "Modéré", "Idéal", "Idéal", "Chaud", "Chaud",
                     "Extrême", None]


def test_status_priority_is_exact(spark):
    df = spark.createDataFrame([(s,) for s in ["definitive", "consolidee", "temps_reel", "Definitive",
                                                " consolidee", "draft", None]], "status string")
    assert [r[0] for r in df.select(X.status_priority("status")).collect()] == [3, 2, 1, 0, 0, 0, 0]


def _history_rows():
    base = dict(region_code="11", region="Île-de-France", nature="Données définitives", thermal=None, nuclear=0,
                solar=5, hydro=None, pumping=-3, bio=1, wind="ND", exchanges=None)
    rows = [
        {**base, "ts": ts("2020-01-01 00:00:00"), "consumption": 100},
        {**base, "ts": ts("2020-01-01 00:15:00"), "consumption": 0, "wind": " 10"},
        {**base, "ts": ts("2020-01-01 00:30:00"), "consumption": None},
        {**base, "ts": ts("2020-01-01 00:45:00"), "consumption": 50, "solar": 20, "wind": "-"},
        {**base, "region_code": "94", "region": None, "ts": ts("2020-01-01 00:00:00"), "consumption": 10,
         "solar": 0, "bio": 0, "pumping": None},
    ]
    full = []
    for r in rows:
        r = dict(r)
        for c in schema.RATIO_COLUMNS:
            r[c] = None
        full.append(r)
    full[0]["coverage_solar"] = 42.0
    return full


def _history_df(spark):
    ddl = ", ".join(f"{c} {t}" for c, t in schema.HISTORY_COLUMNS)
    return spark.createDataFrame(_history_rows(), ddl)


def test_clean_readings_imputes_and_recomputes(spark):
    cleaned = cleaning.clean_readings(cleaning.stage_history(_history_df(spark)))
    rows = {(r.region_code, r.ts): r for r in cleaned.collect()}
    assert len(rows) == 4  # the row without consumption is dropped
    first = rows[("11", ts("2020-01-01 00:00:00"))]
    assert first.coverage_solar == 42.0  # a published ratio is kept
    assert first.coverage_bio == 1.0  # round(100 * 1 / 100)
    assert first.thermal == 0 and first.wind == 0 and first.exchanges is None
    zero = rows[("11", ts("2020-01-01 00:15:00"))]
    assert zero.coverage_wind == 0.0  # zero consumption gives 0
    assert zero.wind == 10
    assert zero.load_factor_wind == 100.0  # the region's wind peak is 10
    last = rows[("11", ts("2020-01-01 00:45:00"))]
    assert last.load_factor_solar == 100.0 and first.load_factor_solar == 25.0
    corse = rows[("94", ts("2020-01-01 00:00:00"))]
    assert corse.load_factor_solar == 0.0 and corse.pumping == 0


def test_daily_groups_labels_exactly(spark):
    cleaned = cleaning.clean_readings(cleaning.stage_history(_history_df(spark)))
    d = {(r.region_code, r.region): r for r in daily.build_daily(cleaned).collect()}
    assert d[("11", "Île-de-France")].consumption == 150
    assert d[("11", "Île-de-France")].exchanges is None
    assert d[("94", None)].consumption == 10


def test_daily_change_crosses_gaps_and_natures(spark):
    rows = [
        (dt.date(2020, 1, 1), "11", "A", "n1", 10),
        (dt.date(2020, 1, 1), "11", "A", "n2", 15),
        (dt.date(2020, 1, 5), "11", "A", "n1", 5),
        (dt.date(2020, 1, 1), "12", None, "n1", 7),
        (dt.date(2020, 1, 2), "12", None, "n1", 9),
    ]
    df = spark.createDataFrame(rows, "day date, region_code string, region string, nature string, consumption bigint")
    got = {(r.day, r.region, r.nature): r.change for r in analyses.daily_change(df).collect()}
    assert got[(dt.date(2020, 1, 1), "A", "n1")] is None
    assert got[(dt.date(2020, 1, 1), "A", "n2")] == 5
    assert got[(dt.date(2020, 1, 5), "A", "n1")] == -10
    assert got[(dt.date(2020, 1, 2), None, "n1")] == 2
    top = analyses.largest_swings(df, k=2).collect()
    assert [(r.rank, r.change) for r in top] == [(1, -10), (2, 5)]


def test_rolling_frame_spans_31_dates(spark):
    rows = [(ts("2024-01-01 10:00:00"), "A", 1000), (ts("2024-01-31 10:00:00"), "A", 2000),
            (ts("2024-02-01 10:00:00"), "A", 4000)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, region string, consumption bigint")
    got = {r.day: r.rolling_gwh for r in analyses.rolling_consumption(df, None, None).collect()}
    assert got[dt.date(2024, 1, 31)] == 3.0  # 1 January is 30 days back: inside
    assert got[dt.date(2024, 2, 1)] == 6.0  # 1 January is 31 days back: outside


def _brute_force_runs(values_by_region):
    """Runs by walking each region's ordered readings once."""
    out = []
    for region, readings in values_by_region.items():
        readings = sorted(readings)
        run, prev = [], None
        for t, v in readings:
            if prev is not None and v > prev:
                run.append((t, v))
            else:
                if len(run) >= 2:
                    out.append((region, run[0][0], run[-1][0], len(run), run[0][1], run[-1][1]))
                run = []
            prev = v
        if len(run) >= 2:
            out.append((region, run[0][0], run[-1][0], len(run), run[0][1], run[-1][1]))
    return sorted(out, key=lambda r: (str(r[0]), r[1]))


@pytest.mark.parametrize("chunk", ["hour", "day", "month"])
def test_chunked_runs_equal_a_single_pass(spark, chunk):
    rng = random.Random(7)
    start = ts("2021-03-01 00:00:00")
    data = {}
    for region in ["A", "B", None]:
        readings = []
        for i in range(600):
            t = start + dt.timedelta(minutes=15 * i)
            v = rng.choice([rng.randint(0, 20), 100 + i])  # long rising streaks across chunk borders
            readings.append((t, v))
            if rng.random() < 0.05:
                readings.append((t, v))  # an exact repeat
            if rng.random() < 0.05:
                readings.append((t, v + 1))  # same time, higher value
        data[region] = readings
    rows = [(r, t, v) for r, rs in data.items() for t, v in rs]
    df = spark.createDataFrame(rows, "region string, ts timestamp_ntz, consumption bigint")
    got = sorted(((r.region, r.start, r.finish, r.length, r.first_value, r.last_value)
                  for r in runs.rising_runs(df, chunk=chunk).collect()), key=lambda r: (str(r[0]), r[1]))
    assert got == _brute_force_runs(data)
    top = runs.longest_rising_runs(df, k=3, chunk=chunk).collect()
    best = max(_brute_force_runs(data), key=lambda r: (r[3], r[2] - r[1]))
    assert top[0].length == best[3]
    assert top[0].run_values.startswith(f"[{best[4]}, ") and top[0].run_values.endswith(f", {best[5]}]")


def test_dimensions_and_fact(spark):
    staged = cleaning.stage_history(_history_df(spark))
    weather_rows = [("a", dt.date(2020, 1, 1), 11, "Île-de-France", 1.0, 9.0, 8.49),
                    ("b", dt.date(2020, 1, 1), 11, "Île-de-France", 2.0, 10.0, 8.51),
                    ("c", dt.date(2020, 1, 2), 0, "Inconnue", None, None, None)]
    raw_weather = spark.createDataFrame(weather_rows, ", ".join(f"{c} {t}" for c, t in schema.WEATHER_COLUMNS))
    dim_t = star.build_dim_time(staged).collect()
    assert [(r.time_id, r.weekday, r.weekday_name, r.is_weekend, r.season, r.month_name) for r in dim_t] == [
        (1, 3, "Wednesday", False, "Hiver", "Janvier")]
    geo = star.build_dim_geography(staged).collect()
    assert [(r.geography_id, r.region_code, r.region, r.zone) for r in geo] == [
        (1, "11", "Île-de-France", "IdF"), (2, "94", None, "Autre")]
    temp = {r.degree: r for r in star.build_dim_temperature(raw_weather).collect()}
    assert set(temp) == {8.0, 9.0, None}
    assert temp[None].temperature_id == 3 and temp[None].band is None
    d = daily.build_daily(cleaning.impute_coverage(cleaning.zero_filled_readings(staged)),
                          ratios=schema.COVERAGE_COLUMNS)
    fact = star.build_fact_daily(d, cleaning.stage_weather(raw_weather), star.build_dim_time(staged),
                                 star.build_dim_geography(staged), star.build_dim_temperature(raw_weather)).collect()
    idf = [r for r in fact if r.geography_id == 1]
    assert len(idf) == 2  # two weather rows double the day
    assert {r.degree for r in idf} == {8.0, 9.0}
    assert all(r.consumption_gwh == 0.15 for r in idf)
    corse = [r for r in fact if r.geography_id == 2]
    assert len(corse) == 1 and corse[0].tmean is None and corse[0].temperature_id is None


def test_quality_checks_find_planted_faults(spark):
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c")], "id bigint, key string")
    assert [(r.id, r.occurrences) for r in quality.check_unique(dim, "id").collect()] == [(1, 2)]
    fact = spark.createDataFrame([(1,), (3,), (None,)], "id bigint")
    assert [r.id for r in quality.check_relationship(fact, "id", dim, "id").collect()] == [3]
    st = spark.createDataFrame([("definitive",), ("Definitive",), (None,)], "status string")
    assert [r.status for r in quality.check_accepted_values(st, "status", schema.ACCEPTED_STATUSES).collect()] == [
        "Definitive"]
    assert quality.check_not_null(dim, "key").count() == 1


def test_duplicate_readings_separates_copies_from_versions(spark):
    df = _history_df(spark)
    dup = df.unionByName(df.limit(1)).unionByName(df.limit(1).withColumn("consumption", F.lit(1).cast("bigint")))
    got = quality.duplicate_readings(dup).collect()
    assert [(r.copies, r.versions, r.conflicting) for r in got] == [(3, 2, True)]


def test_duplicate_readings_compare_every_column_with_nulls(spark):
    """Made-up deliveries: 5 MW moves from one source to another, a nature is missing, an added column is nested."""
    ddl = "region_code string, ts timestamp_ntz, nature string, solar bigint, hydro bigint, bio double, parts array<int>"
    t = ts("2020-01-01 00:00:00")
    rows = [("11", t, "a", 5, None, 0.0, None), ("11", t, "a", None, 5, 0.0, None),
            ("11", t, None, 5, None, 0.0, None), ("11", t, None, 5, None, -0.0, None),
            ("24", t, "a", None, None, None, [1, None]), ("24", t, "a", None, None, None, [None, 1]),
            ("24", t, "a", None, None, None, [None, 1]), ("27", t, "a", 1, 1, 1.0, [])]
    got = {(r.region_code, r.nature): (r.copies, r.versions, r.conflicting)
           for r in quality.duplicate_readings(spark.createDataFrame(rows, ddl)).collect()}
    assert got == {("11", "a"): (2, 2, True), ("11", None): (2, 1, False), ("24", "a"): (3, 2, True)}


def test_region_peaks_take_the_earliest_time(spark):
    rows = [("11", ts("2020-01-02 00:00:00"), 5), ("11", ts("2020-01-01 00:00:00"), 5), ("11", ts("2020-01-03"), 1)]
    df = spark.createDataFrame(rows, "region_code string, ts timestamp_ntz, solar bigint")
    got = reports.region_peaks(df, sources=["solar"]).collect()
    assert [(r.peak, r.peak_ts) for r in got] == [(5, ts("2020-01-01 00:00:00"))]


def test_quantiles_are_close_and_present(spark):
    vals = list(range(1, 1001))
    rows = [("11", ts("2020-01-01 00:00:00") + dt.timedelta(minutes=i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "region_code string, ts timestamp_ntz, consumption bigint")
    r = reports.consumption_quantiles(df).collect()[0]
    assert r.readings == 1000 and r.min_consumption == 1 and r.max_consumption == 1000
    assert abs(r.p50 - 500) <= 10 and abs(r.p95 - 950) <= 10
    assert r.p50 in vals and r.p95 in vals


def test_status_priority_from_sql(spark):
    from gridmart.operators import incremental

    incremental.register_sql_functions(spark)
    got = spark.sql("SELECT status_priority('definitive'), status_priority('Definitive'), "
                    "status_priority(NULL)").first()
    assert tuple(got) == (3, 0, 0)


def test_coverage_ratio_is_null_at_zero_consumption(spark):
    df = spark.createDataFrame([(50, 200), (1, 3), (5, 0)], "p bigint, c bigint")
    assert [r[0] for r in df.select(X.coverage_ratio("p", "c")).collect()] == [25.0, 33.33, None]


def test_longest_runs_with_ties_keep_every_equal_run(spark):
    # Made-up readings: three runs of two readings over 15 minutes and one of three readings.
    rows = []
    base = ts("2022-01-01 00:00:00")
    for region in ["A", "B", "C"]:
        for i, v in enumerate([5, 1, 2, 3, 0]):
            rows.append((region, base + dt.timedelta(minutes=15 * i), v))
    for i, v in enumerate([9, 1, 2, 3, 4, 0]):
        rows.append(("D", base + dt.timedelta(minutes=15 * i), v))
    df = spark.createDataFrame(rows, "region string, ts timestamp_ntz, consumption bigint")
    plain = runs.longest_rising_runs(df, k=2).collect()
    assert [(r.rank, r.region, r.run_values) for r in plain] == [(1, "D", "[2, 3, 4]"), (2, "A", "[2, 3]")]
    tied = runs.longest_rising_runs(df, k=2, with_ties=True).collect()
    assert [(r.rank, r.region) for r in tied] == [(1, "D"), (2, "A"), (2, "B"), (2, "C")]


def test_newer_than_keeps_rows_past_the_mark(spark):
    from gridmart.operators import incremental

    stored = spark.createDataFrame([(1, 10), (2, 20)], "k int, t int")
    batch = spark.createDataFrame([(3, 15), (4, 20), (5, 25)], "k int, t int")
    assert [r.k for r in incremental.newer_than(batch, stored, "t").collect()] == [5]
    empty = stored.limit(0)
    assert incremental.newer_than(batch, empty, "t").count() == 3  # no mark: everything passes
