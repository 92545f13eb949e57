"""What orders tell about customers and stock: returning customers, products
bought together, the age of goods on hand and the demand to expect.

Only orders that are not cancelled count; an order without status doesn't.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ranking import with_running_sum
from ..plans.common import write_table
from ..session import work_dir
from ..sources.tables import Tables, as_tables
from .reports import AS_OF

#: Products of one basket that a task pairs with as many others at a time.
BASKET_BLOCK = 1000
#: Quarters of 13 weeks whose average may serve as the forecast ...
HISTORY_SPANS = (1, 2, 4, 8, 16)
#: ... and the latest quarters that decide which of them does best.
TRIAL_QUARTERS = 4
WEEKS = 13


def _order_lines(t: Tables, ordertype: str) -> DataFrame:
    """(product_id, order_id, created_at, product_quantity) of counting orders."""
    orders = (t.trade_orders
              .where((F.col("ordertype") == ordertype) & (F.col("order_status") != "cancel"))
              .select(F.col("id").alias("order_id"), "created_at"))
    return (t.product_in_order.where(F.col("product_id").isNotNull())
            .select("product_id", "order_id", "product_quantity").join(orders, "order_id"))


def customer_retention(spark: SparkSession, source) -> DataFrame:
    """Of the customers who first ordered in a month, how many order again in
    each later month, and for how much.

    Orders shrink to one row per customer and month first, so a customer with
    very many orders is only a few rows afterwards.
    """
    t = as_tables(spark, source)
    months = (t.trade_orders
              .where((F.col("ordertype") == "customer") & (F.col("order_status") != "cancel")
                     & F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
              .groupBy("customer_id", F.trunc(F.to_date("created_at"), "month").alias("month"))
              .agg(F.sum("total_amount").alias("amount")))
    cohorts = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    later = ((F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort"))
    cells = cohorts.groupBy("cohort", later.cast("int").alias("months_later")).agg(
        F.count("*").alias("active"), F.sum("amount").cast("decimal(38,3)").alias("amount"))
    # Everybody orders in the month they start, the largest count of a cohort.
    size = F.max("active").over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).select(
        "cohort", "months_later", "active", "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"), "amount")


def products_bought_together(spark: SparkSession, source, min_orders: int = 2) -> DataFrame:
    """Pairs of products that share at least ``min_orders`` customer orders,
    and how much more often than chance they do (``lift`` above 1).

    Products on fewer orders can't be part of a pair and leave before pairs are
    built. A large order is cut into blocks of products; every two blocks
    meet in a group of their own, so no task pairs a whole order.
    """
    t = as_tables(spark, source)
    baskets = write_table(
        _order_lines(t, "customer")
        .join(t.products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
        .select("order_id", "product_id").distinct(),
        work_dir(spark, "products_bought_together"), "baskets")
    total = baskets.select(F.count_distinct("order_id")).scalar()
    counts = (baskets.groupBy("product_id").agg(F.count("*").alias("n"))
              .where(F.col("n") >= min_orders))
    paired = baskets.join(counts.select("product_id"), "product_id", "left_semi")
    blocks = paired.groupBy("order_id").agg(
        F.ceil(F.count("*") / BASKET_BLOCK).alias("blocks"), F.count("*").alias("size"))
    members = paired.join(blocks.where("size > 1"), "order_id").select(
        "order_id", "product_id", F.pmod(F.xxhash64("product_id"), "blocks").alias("mine"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    left = members.select("order_id", F.col("product_id").alias("product_a"),
                          F.col("mine").alias("block_a"), F.col("other").alias("block_b"))
    right = members.select("order_id", F.col("product_id").alias("product_b"),
                           F.col("other").alias("block_a"), F.col("mine").alias("block_b"))
    pairs = (left.join(right, ["order_id", "block_a", "block_b"])
             .where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("product_id").alias(f"product_{side}"),
                                         F.col("n").alias(f"orders_{side}")), f"product_{side}")
    lift = (F.col("orders").cast("double") * total
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b",
                        lift.alias("lift"))


def stock_layers(spark: SparkSession, source, as_of: str = AS_OF) -> DataFrame:
    """Which deliveries the goods on hand came from, how many days they have
    lain and what they cost.

    Goods leave oldest first, so the stock of a product fills its newest
    deliveries. What all deliveries together can't explain is a row without
    order. Running sums are spread over many tasks, also for a product with
    very many deliveries.
    """
    t = as_tables(spark, source)
    end = F.lit(as_of).cast("timestamp_ntz")
    stock = (t.products.where("quantity > 0")
             .select(F.col("id").alias("product_id"), F.col("quantity").cast("bigint").alias("stock"),
                     "cost_price"))
    deliveries = (_order_lines(t, "supplier").where(F.col("created_at") < end)
                  .join(stock, "product_id", "left_semi")
                  .groupBy("product_id", "order_id", "created_at")
                  .agg(F.sum("product_quantity").alias("amount")).where("amount > 0"))
    # An unknown delivery, older than all others, holds whatever is left.
    unknown = stock.select("product_id", F.lit(None).cast("bigint").alias("order_id"),
                           F.lit(None).cast("timestamp_ntz").alias("created_at"),
                           F.col("stock").alias("amount"))
    newest = [F.col("created_at").desc_nulls_last(), F.col("order_id").desc_nulls_last()]
    layers = with_running_sum(deliveries.unionByName(unknown), "amount", newest,
                              by=["product_id"], name="reached").join(stock, "product_id")
    newer = F.col("reached") - F.col("amount")
    return (layers.withColumn("units", F.least("amount", F.col("stock") - newer))
            .where("units > 0")
            .select("product_id", "order_id", "units",
                    F.timestamp_diff("DAY", "created_at", end).cast("int").alias("days"),
                    (F.col("units").cast("decimal(10,0)") * F.col("cost_price").cast("decimal(19,0)"))
                    .cast("decimal(38,0)").alias("value")))


def demand_forecast(spark: SparkSession, source, as_of: str = AS_OF) -> DataFrame:
    """Units of each product that customers will order in each of the 13 weeks
    from ``as_of``.

    The forecast is the product's average over its latest quarters. How
    many quarters is settled by trial: each span in ``HISTORY_SPANS`` forecasts
    the last ``TRIAL_QUARTERS`` quarters from what came before them, and the one
    with the smallest total error over all products is used.
    """
    t = as_tables(spark, source)
    age = F.timestamp_diff("SECOND", "created_at", F.lit(as_of).cast("timestamp_ntz"))
    quarter = F.floor((age - 1) / (WEEKS * 7 * 86400))
    quarters = range(max(HISTORY_SPANS) + TRIAL_QUARTERS)
    sold = (_order_lines(t, "customer")
            .where(F.col("created_at") < F.lit(as_of).cast("timestamp_ntz"))
            .withColumn("quarter", quarter).where(F.col("quarter") < len(quarters))
            .groupBy("product_id")
            .agg(*(F.sum(F.when(F.col("quarter") == q, F.col("product_quantity")).otherwise(0))
                   .alias(f"q{q}") for q in quarters)))
    known = t.products.select(F.col("id").alias("product_id")).join(sold, "product_id", "left")
    history = write_table(known.na.fill(0), work_dir(spark, "demand_forecast"), "quarters")

    def average(first: int, span: int) -> F.Column:
        total = reduce(lambda a, b: a + b, (F.col(f"q{q}") for q in range(first, first + span)))
        return F.greatest(total / F.lit(float(span)), F.lit(0.0))

    errors = history.agg(*(
        F.sum(sum(F.abs(average(q + 1, span) - F.col(f"q{q}")) for q in range(TRIAL_QUARTERS)))
        for span in HISTORY_SPANS)).first()
    best = min(zip((e or 0.0 for e in errors), HISTORY_SPANS))[1]
    return history.select(
        "product_id", F.explode(F.sequence(F.lit(1), F.lit(WEEKS))).alias("week"),
        (average(0, best) / WEEKS).alias("forecast"))


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT customer_id, date_trunc('month', created_at)::DATE AS month, total_amount
           FROM trade_orders
           WHERE ordertype = 'customer' AND order_status <> 'cancel'
             AND customer_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY customer_id),
n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_later,
       count(DISTINCT customer_id) AS active, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(total_amount) AS amount
FROM o JOIN c USING (customer_id) JOIN n USING (cohort) GROUP BY cohort, month, cohort_size
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT o.id AS order_id, p.id AS product_id
           FROM trade_orders o JOIN product_in_order l ON l.order_id = o.id
           JOIN products p ON p.id = l.product_id
           WHERE o.ordertype = 'customer' AND o.order_status <> 'cancel'),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY ALL HAVING count(*) >= 2)
SELECT p.*, i.n AS orders_a, j.n AS orders_b,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (i.n::DOUBLE * j.n) AS lift
FROM p JOIN n i ON i.product_id = product_a JOIN n j ON j.product_id = product_b
"""

STOCK_LAYERS_SQL = """
WITH d AS (SELECT l.product_id, o.id AS order_id, o.created_at, sum(l.product_quantity) AS amount
           FROM trade_orders o JOIN product_in_order l ON l.order_id = o.id
           WHERE o.ordertype = 'supplier' AND o.order_status <> 'cancel'
             AND o.created_at < TIMESTAMP '2026-01-01'
           GROUP BY ALL HAVING sum(l.product_quantity) > 0),
r AS (SELECT *, coalesce(sum(amount) OVER (
               PARTITION BY product_id ORDER BY created_at DESC, order_id DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer FROM d),
u AS (SELECT p.id AS product_id, order_id, least(amount, p.quantity - newer)::BIGINT AS units,
             floor(epoch(TIMESTAMP '2026-01-01' - r.created_at) / 86400)::INT AS days
      FROM products p JOIN r ON r.product_id = p.id WHERE p.quantity > newer
      UNION ALL
      SELECT p.id, NULL, (p.quantity - coalesce(sum(amount), 0))::BIGINT, NULL
      FROM products p LEFT JOIN d ON d.product_id = p.id
      GROUP BY p.id, p.quantity HAVING p.quantity > coalesce(sum(amount), 0))
SELECT u.*, units::HUGEINT * p.cost_price AS value
FROM u JOIN products p ON p.id = u.product_id WHERE units > 0
"""
