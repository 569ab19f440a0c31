import json

import pytest

from retailpulse.operators import ingest
from retailpulse.plans import logs, publish
from tests.compare import assert_same, duck

CASES = [
    ("stamp_ingest_time", logs.stamp_ingest_time, logs.STAMP_INGEST_TIME_SQL, ("value",)),
    ("route_logs", logs.route_logs, logs.ROUTE_LOGS_SQL, ()),
    ("parse_startup_logs", logs.parse_startup_logs, logs.PARSE_STARTUP_LOGS_SQL, ()),
    ("parse_event_logs", logs.parse_event_logs, logs.PARSE_EVENT_LOGS_SQL, ()),
    ("log_parse_rejects", logs.log_parse_rejects, logs.LOG_PARSE_REJECTS_SQL, ()),
]


@pytest.mark.parametrize("name,job,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, job, sql, json_cols):
    assert_same(job(spark, sf001), duck(sf001), sql, json_cols)


@pytest.mark.parametrize("name,job,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, job, sql, json_cols):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, json_cols)


def _posts(spark, bodies):
    rows = [(i, "c1", "2025-11-03 10:00:00", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "post_id long, collector string, received_at string, body string") \
        .selectExpr("post_id", "collector", "to_timestamp(received_at) AS received_at", "body")


def test_stamp_replaces_ts_and_keeps_other_fields(spark):
    bodies = ['{"logType":"event","ts":1,"Ts":2,"ext":{"deep":[1,{"x":null}]}}']
    row = ingest.stamp_ingest_time(_posts(spark, bodies)).collect()[0]
    value = json.loads(row.value)
    assert value["ts"] == row.ts == 1762164000000
    assert value["Ts"] == 2 and value["ext"] == {"deep": [1, {"x": None}]}


def test_route_on_log_type_not_substring(spark):
    bodies = ['{"logType":"event","pageId":"startup_banner"}', '{"logType":"startup"}',
              '{"logType":"Startup"}', '{"mid":"a"}', '{"logType":"startup"']
    got = {r.post_id: r.topic for r in ingest.route_logs(_posts(spark, bodies)).collect()}
    assert got == {0: "event", 1: "startup", 2: "event", 3: "event"}


def test_reject_reasons(spark):
    bodies = ['{"logType":"startup","mid":"a"}', '{"logType":"startup","Mid":"a"}',
              '{"logType":"startup","mid":""}', '{"mid":"a"}', '[1,2]', '{"logType":"ev']
    got = {r.post_id: r.reason for r in ingest.log_parse_rejects(_posts(spark, bodies)).collect()}
    assert got == {1: "no_device", 2: "no_device", 3: "no_type", 4: "unparseable", 5: "unparseable"}


def test_event_ids_become_text(spark):
    bodies = ['{"logType":"event","mid":"m","pageId":12,"itemId":"startup_banner","uid":null}']
    r = ingest.parse_event_logs(_posts(spark, bodies)).collect()[0]
    assert (r.page_id, r.item_id, r.uid, r.log_hour) == ("12", "startup_banner", None, "10")


@pytest.mark.parametrize("job", [logs.stamp_ingest_time, publish._stamped], ids=["stamped", "published"])
def test_texts_are_not_sorted_before_they_are_dealt_out(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange", 1)
    assert "Aggregate" in above and "Aggregate" not in below and "Sort" not in below
