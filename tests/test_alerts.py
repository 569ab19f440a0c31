import pytest
from retailpulse.plans import alerts, audit
from tests.compare import assert_same, duck

CASES = [
    ("sliding_event_window", alerts.sliding_event_window, alerts.SLIDING_EVENT_WINDOW_SQL),
    ("device_activity_profile", alerts.device_activity_profile, alerts.DEVICE_ACTIVITY_PROFILE_SQL),
    ("coupon_abuse_alerts", alerts.coupon_abuse_alerts, alerts.COUPON_ABUSE_ALERTS_SQL),
    ("alert_throttle", alerts.alert_throttle, alerts.ALERT_THROTTLE_SQL),
    ("coupon_alerts_by_day", alerts.coupon_alerts_by_day, alerts.COUPON_ALERTS_BY_DAY_SQL),
    ("replayed_message_audit", audit.replayed_message_audit, audit.REPLAYED_MESSAGE_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_approx_coupon_accounts_within_bound(spark, sf001):
    got = {(r.mid, r.log_date): r.accounts
           for r in alerts.approx_coupon_accounts_per_device(spark, sf001).collect()}
    exact = {(m, d): n for m, d, n in duck(sf001).sql(alerts.COUPON_ACCOUNTS_PER_DEVICE_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 3:
            assert got[k] == n
        assert abs(got[k] - n) <= 0.05 * n


def _union_find_rings(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for uid, mid in edges:
        a, b = find(("u", uid)), find(("m", mid))
        if a != b:
            parent[a] = b
    members, devices = {}, {}
    for uid, mid in edges:
        root = find(("u", uid))
        members.setdefault(root, set()).add(uid)
        devices.setdefault(root, set()).add(mid)
    out = {}
    for root, uids in members.items():
        for u in uids:
            out[u] = (min(uids), len(uids), len(devices[root]))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rings_match_union_find(spark, sf001, odd_dir, folder):
    data = sf001 if folder == "sf0.01" else odd_dir
    edges = duck(data).sql(alerts.COUPON_EDGES_SQL).fetchall()
    expected = _union_find_rings(edges)
    got = {r.uid: (r.ring_id, r.ring_accounts, r.ring_devices)
           for r in alerts.coupon_ring_components(spark, data).collect()}
    assert got == expected


def _events(spark, rows):
    return spark.createDataFrame(rows, "post_id long, mid string, uid string, event_id string, item_id string, ts string") \
        .selectExpr("post_id", "mid", "uid", "event_id", "item_id", "to_timestamp(ts) AS ts")


def test_rings_converge_fast_on_a_long_chain(spark):
    from retailpulse.operators import rings
    # Account a{i} and a{i+1} share device d{i}: one ring whose diameter is 2 * 63 hops.
    names = [f"a{i:03d}" for i in range(64)]
    edges = [(names[i], f"d{i:03d}") for i in range(63)] + [(names[i + 1], f"d{i:03d}") for i in range(63)]
    df = spark.createDataFrame(edges, "uid string, mid string")
    labels = rings.ring_labels(spark, df, max_rounds=10)
    assert {r.label for r in labels.collect()} == {"a000"}
    assert labels.count() == 64


def _shuffles_windows(df):
    """Whether rows are dealt anew after they were multiplied into windows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.index("Exchange") < plan.index("explode(sequence(")


def test_logs_are_not_shuffled_by_post_to_find_alerts(spark, sf001):
    plan = alerts.alert_throttle(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(mid" in plan and "hashpartitioning(post_id" not in plan
