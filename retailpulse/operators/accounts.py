"""What is known about accounts over time: their launches before an order, their alerts, and their profile's history."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailpulse.operators.cdc import PAID_STATUSES
from retailpulse.operators.orders import AMOUNT
from retailpulse.operators.sales import SALE_COLUMNS, user_age
from retailpulse.operators.timeline import as_of_join


def order_channel_attribution(orders: DataFrame, launches: DataFrame) -> DataFrame:
    """create_date, channel, orders, total_amount: orders by the channel of their buyer's last launch before them."""
    launches = (launches.filter(F.col("uid") != F.lit(""))
                .select(F.col("uid").alias("account"), F.col("ts").alias("at"), "post_id", "channel"))
    bought = orders.select(F.col("user_id").alias("account"), F.col("create_time").alias("at"), "create_date", "total_amount")
    return (as_of_join(bought, launches, "account", "at", "post_id", ["channel"])
            .groupBy("create_date", "channel")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(AMOUNT).alias("total_amount")))


def flagged_account_orders(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """id, user_id, create_time, total_amount, first_alert_at, devices of orders placed after an alert named their buyer.

    An account's first alert on each device is all that counts. Numbered by time, these rows say how
    many devices had flagged the account by then, and an order takes the last one before it.
    """
    first = (alerts.select("mid", "alert_time", F.explode("uids").alias("account"))
             .groupBy("account", "mid").agg(F.min("alert_time").alias("at")))
    flags = (first.groupBy("account", "at").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("devices", F.sum("n").over(Window.partitionBy("account").orderBy("at")))
             .withColumn("first_alert_at", F.min("at").over(Window.partitionBy("account").orderBy("at"))))
    placed = orders.filter(F.col("user_id").isNotNull()) \
        .select("id", F.col("user_id").alias("account"), F.col("create_time").alias("at"), "total_amount")
    return (as_of_join(placed, flags, "account", "at", "n", ["first_alert_at", "devices"])
            .filter(F.col("devices").isNotNull())
            .select("id", F.col("account").alias("user_id"), F.col("at").alias("create_time"), "total_amount", "first_alert_at", "devices"))


PROFILE = ["user_level", "gender", "birthday"]


def user_dimension_history(versions: DataFrame) -> DataFrame:
    """id, user_level, gender, birthday, valid_from, valid_to: the periods in which a user's profile stayed the same.

    ``versions`` are those of ``cdc.user_versions``. Of changes at the same time the last one counts; one that
    alters nothing begins no period, and after a deletion there is none until the user is seen again.
    """
    order = ["rank", "executed_at"]
    at_once = versions.groupBy("id", *order).agg(F.max(F.struct("entry_id", "row_index", "deleted", *PROFILE)).alias("v"))
    state = F.struct(F.col("v.deleted"), *(F.when(~F.col("v.deleted"), F.col(f"v.{c}")).alias(c) for c in PROFILE))
    by_time = Window.partitionBy("id").orderBy(*order)
    return (at_once.select("id", *order, state.alias("state"))
            .withColumn("before", F.lag("state").over(by_time))
            .filter(~F.col("state").eqNullSafe(F.col("before")))
            .select("id", "state.*", F.col("executed_at").alias("valid_from"), F.lead("executed_at").over(by_time).alias("valid_to"))
            .filter(~F.col("deleted")).drop("deleted"))


def sales_as_ordered(orders: DataFrame, lines: DataFrame, history: DataFrame) -> DataFrame:
    """Sale rows of all orders and their lines, with the buyer's profile that held when the order was placed.

    Sales of accounts that had no profile then are left out.
    """
    o = orders.select(F.col("id").alias("order_id"), "order_status", "create_time", "user_id", F.col("create_date").alias("dt"))
    ln = lines.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name", F.col("order_price").alias("sku_price"))
    then = history.select(F.col("id").cast("string").alias("user_id"), F.col("gender").alias("user_gender"), "user_level", "birthday", "valid_from", "valid_to")
    held = ((F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("create_time")))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("create_time"))))
    buyers = o.join(then, "user_id").filter(held)
    return buyers.join(ln, "order_id").withColumn("user_age", user_age(F.col("birthday"), F.col("dt"))).select(*SALE_COLUMNS)


FUNNEL_STEPS = ["launch", "view", "cart", "order", "pay"]


def shop_funnel(launches: DataFrame, events: DataFrame, orders: DataFrame, order_state: DataFrame) -> DataFrame:
    """log_date, step, step_name, accounts: how many accounts launch, view, fill the cart, order and pay, in that order, each day.

    An account's first time at a step bounds the rows of the next one. Only these first times are joined, so an
    account with very many events is reduced to one row for each day before every join's result is shuffled.
    """
    def first(rows: DataFrame, after: DataFrame | None = None) -> DataFrame:
        day = rows.filter(F.col("uid") != F.lit("")).select("log_date", "uid", "ts")
        if after is not None:
            day = day.join(after.withColumnRenamed("ts", "since"), ["log_date", "uid"]).filter(F.col("ts") >= F.col("since"))
        return day.groupBy("log_date", "uid").agg(F.min("ts").alias("ts"))

    launched = first(launches)
    viewed = first(events.filter(F.col("event_id") == F.lit("clickItem")), launched)
    filled = first(events.filter(F.col("event_id") == F.lit("addCart")), viewed)
    bought = orders.select(F.col("create_date").alias("log_date"), F.col("user_id").alias("uid"), F.col("create_time").alias("ts"), "id")
    paid = order_state.filter(F.col("order_status").isin(*PAID_STATUSES)).select("id")
    reached = [launched, viewed, filled, first(bought, filled), first(bought.join(paid, "id", "left_semi"), filled)]
    counts = functools.reduce(DataFrame.unionByName, (
        rows.groupBy("log_date").agg(F.count(F.lit(1)).alias("accounts")).withColumn("step", F.lit(step)) for step, rows in enumerate(reached, 1)))
    names = F.array(*(F.lit(name) for name in FUNNEL_STEPS))
    by_step = counts.groupBy("log_date").agg(F.map_from_entries(F.collect_list(F.struct("step", "accounts"))).alias("by_step"))
    return by_step.select("log_date", F.posexplode(names).alias("at", "step_name"), "by_step").select(
        "log_date", (F.col("at") + 1).alias("step"), "step_name", F.coalesce(F.try_element_at("by_step", F.col("at") + 1), F.lit(0)).alias("accounts"))
