import pytest

from retailpulse.plans import activity
from tests.compare import assert_same, duck

CASES = [
    ("first_launch_per_day", activity.first_launch_per_day, activity.FIRST_LAUNCH_PER_DAY_SQL),
    ("dau_total", activity.dau_total, activity.DAU_TOTAL_SQL),
    ("dau_by_hour", activity.dau_by_hour, activity.DAU_BY_HOUR_SQL),
    ("running_dau_by_hour", activity.running_dau_by_hour, activity.RUNNING_DAU_BY_HOUR_SQL),
    ("dau_change_from_yesterday", activity.dau_change_from_yesterday,
     activity.DAU_CHANGE_FROM_YESTERDAY_SQL),
    ("new_devices", activity.new_devices, activity.NEW_DEVICES_SQL),
    ("dau_by_dimension", activity.dau_by_dimension, activity.DAU_BY_DIMENSION_SQL),
    ("launch_count_by_hour", activity.launch_count_by_hour, activity.LAUNCH_COUNT_BY_HOUR_SQL),
    ("hourly_active_accounts", activity.hourly_active_accounts, activity.HOURLY_ACTIVE_ACCOUNTS_SQL),
    ("active_accounts_by_day", activity.active_accounts_by_day, activity.ACTIVE_ACCOUNTS_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_approx_devices_within_bound(spark, sf001):
    approx = {(r.log_date, r.log_hour): r.devices
              for r in activity.approx_active_devices_by_hour(spark, sf001).collect()}
    exact = {(d, h): n for d, h, n in duck(sf001).sql(activity.ACTIVE_DEVICES_BY_HOUR_EXACT_SQL).fetchall()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n
        if n == 1:
            assert approx[k] == 1


def test_hours_sum_to_total(spark, sf001):
    total = activity.dau_total(spark, sf001).collect()[0].dau
    hours = activity.dau_by_hour(spark, sf001).collect()
    assert sum(r.dau for r in hours) == total
    running = activity.running_dau_by_hour(spark, sf001).orderBy("log_hour").collect()
    assert len(running) == 24 and running[-1].dau_so_far == total
    assert all(a.dau_so_far <= b.dau_so_far for a, b in zip(running, running[1:]))
