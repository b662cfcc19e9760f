"""Approximate queries against brute force over the same tables."""

import math

import duckdb

from vitalake.plans import message_jobs, reading_jobs
from vitalake.plans.sqltext import num, text_of, utc_day


def test_percentiles_have_ranks_within_one_percent(spark, sf001):
    got = reading_jobs.approx_pressure_percentiles(spark, sf001).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW o AS SELECT * FROM read_parquet('{sf001}/silver_observations.parquet')")
    values = {}
    for component in ("systolic", "diastolic"):
        rows = con.execute(
            f"SELECT patient_id, {num(component + '_pressure_value')} AS v FROM o WHERE {num(component + '_pressure_value')} IS NOT NULL"
        ).fetchall()
        for pid, v in rows:
            values.setdefault((pid, component), []).append(v)
    patients = {pid for pid, _ in values}
    assert {r.patient_id for r in got} == patients
    for r in got:
        for component in ("systolic", "diastolic"):
            xs = sorted(values.get((r.patient_id, component), []))
            assert getattr(r, f"n_{component}") == len(xs)
            for p in (0.5, 0.9):
                q = getattr(r, f"{component}_p{int(p * 100)}")
                if not xs:
                    assert q is None
                    continue
                target = math.ceil(p * len(xs))
                lo = sum(1 for x in xs if x < q) + 1
                hi = sum(1 for x in xs if x <= q)
                # q is one of the values and one of the ranks it occupies is near ceil(p * n)
                assert q in xs
                assert lo - 0.01 * len(xs) <= target <= hi + 0.01 * len(xs)


def test_distinct_patients_per_day_within_five_percent(spark, sf001):
    got = {r.day: (r.messages, r.patients) for r in message_jobs.approx_distinct_patients_per_day(spark, sf001).collect()}
    con = duckdb.connect()
    exact = con.execute(
        f"""
        WITH e AS (SELECT *, {text_of('body')} AS t FROM read_parquet('{sf001}/observation_events.parquet'))
        SELECT {utc_day('enqueued_time')} AS day, count(*) AS messages,
               count(DISTINCT CASE WHEN json_type(t) = 'OBJECT' THEN json_extract_string(t, '$.subject.reference') END)
        FROM e GROUP BY 1
        """
    ).fetchall()
    assert set(got) == {d for d, _, _ in exact}
    for day, messages, distinct in exact:
        assert got[day][0] == messages
        assert abs(got[day][1] - distinct) <= 0.05 * distinct
