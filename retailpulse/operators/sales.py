"""Joining orders with their lines, and the wide sale row.

Orders come from ``parse_orders`` (``id, user_id, ..., create_date, arrived_at``) and lines from
``parse_order_details`` (``id, order_id, ..., arrived_at``). ``arrived_at`` is when the change
reached the log; lines carry no other time. All joins are equi-joins on the order id with a
time condition on top, so Spark plans them as hash or sort-merge joins, never as a cartesian
product.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PANE_MS = 3000            # slide of the order/line window
WINDOW_PANES = 4          # a 12 s window spans four 3 s panes
ORDER_WAIT = "30 minutes"  # how long an order waits for its lines
LINE_WAIT = "1 hour"       # how long an early line waits for its order
ON_TIME_MS = 1_800_000


def _pane(ts: Column) -> Column:
    return F.floor(F.unix_millis(ts) / F.lit(PANE_MS))


def _pairs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    o = orders.select(F.col("id").alias("order_id"), F.col("arrived_at").alias("order_arrived_at"))
    ln = lines.select(F.col("id").alias("order_detail_id"), "order_id",
                      F.col("arrived_at").alias("line_arrived_at"))
    return o.join(ln, "order_id")


def order_detail_window_join(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """order_id, order_detail_id for pairs sharing a 12 s window that slides by 3 s."""
    p = _pairs(orders, lines)
    gap = F.abs(_pane(F.col("order_arrived_at")) - _pane(F.col("line_arrived_at")))
    return p.filter(gap <= F.lit(WINDOW_PANES - 1)).select("order_id", "order_detail_id")


def dedupe_joined_pairs(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """order_id, order_detail_id, windows, first_window_start: each window-joined pair once.

    A pair whose panes are a <= b lies in the windows starting at panes b-3 .. a, so the copy
    count and the earliest window follow without expanding the windows.
    """
    p = _pairs(orders, lines)
    po, pl = _pane(F.col("order_arrived_at")), _pane(F.col("line_arrived_at"))
    hi, lo = F.greatest(po, pl), F.least(po, pl)
    return (p.filter(hi - lo <= F.lit(WINDOW_PANES - 1))
            .select("order_id", "order_detail_id",
                    (F.lit(WINDOW_PANES) - (hi - lo)).cast("int").alias("windows"),
                    F.timestamp_millis((hi - F.lit(WINDOW_PANES - 1)) * F.lit(PANE_MS)).alias("first_window_start")))


def order_detail_match_status(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """order_id, order_detail_id, status: 'matched', 'order_only' or 'line_only'."""
    # Markers tell which side is there, as an order's own id may be null.
    o = orders.select(F.col("id").alias("o_id"), F.lit(True).alias("has_order"))
    ln = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("l_order_id"), F.lit(True).alias("has_line"))
    j = o.join(ln, o["o_id"] == ln["l_order_id"], "full")
    status = (F.when(F.col("has_order") & F.col("has_line"), F.lit("matched"))
              .when(F.col("has_order"), F.lit("order_only"))
              .otherwise(F.lit("line_only")))
    # A line without an order keeps its own order_id.
    return j.select(F.coalesce("o_id", "l_order_id").alias("order_id"), "order_detail_id",
                    status.alias("status"))


def order_detail_buffered_join(orders: DataFrame, lines: DataFrame,
                               line_wait: str = LINE_WAIT, order_wait: str = ORDER_WAIT) -> DataFrame:
    """order_id, order_detail_id, order_arrived_at, line_arrived_at for lines arriving from
    ``line_wait`` before to ``order_wait`` after their order (both bounds inclusive)."""
    p = _pairs(orders, lines)
    lo = F.col("order_arrived_at") - F.expr(f"INTERVAL {line_wait}")
    hi = F.col("order_arrived_at") + F.expr(f"INTERVAL {order_wait}")
    return p.filter((F.col("line_arrived_at") >= lo) & (F.col("line_arrived_at") <= hi)) \
        .select("order_id", "order_detail_id", "order_arrived_at", "line_arrived_at")


def order_line_arrival_lag(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """order_detail_id, order_id, lag_ms, status ('orphan', 'early', 'on_time', 'late').

    lag_ms drops fractions of a millisecond; status follows the lag to the microsecond."""
    o = orders.select(F.col("id").alias("o_id"), F.col("arrived_at").alias("o_at"))
    ln = lines.select(F.col("id").alias("order_detail_id"), "order_id", F.col("arrived_at").alias("l_at"))
    j = ln.join(o, ln["order_id"] == o["o_id"], "left")
    lag = F.unix_micros("l_at") - F.unix_micros("o_at")
    status = (F.when(F.col("o_id").isNull(), F.lit("orphan"))
              .when(lag < 0, F.lit("early"))
              .when(lag <= F.lit(ON_TIME_MS * 1000), F.lit("on_time"))
              .otherwise(F.lit("late")))
    return j.select("order_detail_id", "order_id", (lag / F.lit(1000)).cast("long").alias("lag_ms"), status.alias("status"))


def user_age(birthday: Column, as_of: Column) -> Column:
    """Whole 365-day years from birthday to as_of; negative for a birthday after as_of."""
    return F.floor(F.datediff(as_of, birthday) / F.lit(365)).cast("int")


def users_by_text_id(users: DataFrame) -> DataFrame:
    """Users keyed by the decimal text of their id, as orders refer to them."""
    return users.select(F.col("id").cast("string").alias("uid_text"),
                        F.col("gender").alias("user_gender"), "user_level", "birthday")


def enrich_with_user(pairs: DataFrame, users: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Adds user_gender, user_level and user_age; pairs whose buyer is unknown are dropped.

    ``pairs`` needs user_id and create_date. The user side is not hinted: adaptive execution
    broadcasts it when its measured size is small and keeps a sort-merge join otherwise.
    """
    u = users_by_text_id(users)
    ref = F.lit(as_of) if as_of is not None else F.col("create_date")
    j = pairs.join(u, pairs["user_id"] == u["uid_text"], "inner")
    return j.withColumn("user_age", user_age(F.col("birthday"), ref)).drop("uid_text", "birthday")


def project_sale_detail(status_rows: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The wide sale row for each match-status row; a missing side leaves nulls (price 0.00)."""
    o = orders.select(F.col("id").alias("o_id"), "order_status", "create_time", "user_id",
                      F.col("create_date").alias("dt"))
    ln = lines.select(F.col("id").alias("l_id"), "sku_id", "sku_name",
                      F.col("order_price").alias("l_price"))
    j = (status_rows
         .join(o, status_rows["order_id"].eqNullSafe(o["o_id"]) & (status_rows["status"] != F.lit("line_only")), "left")
         .join(ln, status_rows["order_detail_id"] == ln["l_id"], "left"))
    price = F.when(F.col("status") == F.lit("order_only"), F.lit(0).cast("decimal(18,2)")) \
        .otherwise(F.col("l_price"))
    return j.select("order_detail_id", "order_id", "order_status", "create_time", "user_id",
                    "sku_id", "sku_name", price.cast("decimal(18,2)").alias("sku_price"), "dt")


SALE_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id", "sku_id",
                "sku_name", "sku_price", "user_gender", "user_level", "user_age", "dt"]


def sale_details(orders: DataFrame, lines: DataFrame, users: DataFrame,
                 line_wait: str = LINE_WAIT, order_wait: str = ORDER_WAIT) -> DataFrame:
    """Sale rows: orders joined to lines within the waiting bounds, then to their buyer."""
    o = orders.select(F.col("id").alias("order_id"), "order_status", "create_time", "user_id",
                      "create_date", F.col("arrived_at").alias("o_at"))
    ln = lines.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name",
                      F.col("order_price").alias("sku_price"), F.col("arrived_at").alias("l_at"))
    lo = F.col("o_at") - F.expr(f"INTERVAL {line_wait}")
    hi = F.col("o_at") + F.expr(f"INTERVAL {order_wait}")
    wide = o.join(ln, "order_id").filter((F.col("l_at") >= lo) & (F.col("l_at") <= hi))
    return enrich_with_user(wide, users).withColumn("dt", F.col("create_date")).select(*SALE_COLUMNS)


def buyer_product_day_sales(orders: DataFrame, lines: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """What each buyer bought of each product on each day, with the buyer's profile and the product's brand and category.

    Lines are summed up by day, buyer and product before users and products are added.
    """
    o = orders.select(F.col("id").alias("order_id"), F.col("create_date").alias("dt"), "user_id")
    amount = F.col("order_price").cast("decimal(20,2)") * F.col("sku_num").cast("decimal(10,0)")
    bought = (lines.join(o, "order_id").groupBy("dt", "user_id", "sku_id")
              .agg(F.sum("sku_num").alias("sku_num"), F.countDistinct("order_id").alias("order_count"),
                   F.sum(amount).cast("decimal(38,2)").alias("order_amount")))
    p = products.select(F.col("id").cast("string").alias("p_id"), "sku_name", "spu_id", F.col("tm_id").alias("sku_tm_id"),
                        F.col("category3_id").alias("sku_category3_id"))
    wide = enrich_with_user(bought.withColumn("create_date", F.col("dt")), users)
    return wide.join(p, wide["sku_id"] == p["p_id"], "left").select(*BUYER_PRODUCT_COLUMNS)


BUYER_PRODUCT_COLUMNS = ["dt", "user_id", "sku_id", "user_gender", "user_age", "user_level", "sku_name", "spu_id", "sku_tm_id",
                         "sku_category3_id", "sku_num", "order_count", "order_amount"]
