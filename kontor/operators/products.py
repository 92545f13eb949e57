"""Product read models: catalogue, detail, income by month, search, newest.

Image lists are folded once per product (``product_images`` grouped by
product id, a small group per product) and joined to products afterwards.
Income figures aggregate order lines per (product, month) *before* touching
the product table: a product's sell price is constant, so
``sum(quantity * sell_price) = sell_price * sum(quantity)``, and the hot
product (a tenth of all lines) is absorbed by partial aggregation instead of
skewing a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.fold import fill_missing_list
from ..functions.ranking import newest_first, numbered
from ..functions.search import any_word_matches
from ..sources.tables import Tables, as_tables

# Month names used as keys of the per-month maps, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

PRODUCT_COLUMNS = ["id", "name", "code", "quantity", "cost_price", "sell_price",
                   "status", "created_at"]


def image_lists(t: Tables, only: DataFrame | None = None) -> DataFrame:
    """product_id -> image_url values sorted ascending (binary), repeats kept.

    ``only`` (a DataFrame with an ``id`` column) restricts the work to those
    products before any list is built.
    """
    images = t.product_images.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("id"), "image_url")
    if only is not None:
        images = images.join(only.select("id"), "id", "left_semi")
    return images.groupBy("id").agg(
        F.sort_array(F.collect_list("image_url")).alias("product_images"))


def with_images(products: DataFrame, t: Tables, empty: str) -> DataFrame:
    """Attach ``product_images``; ``empty`` says what a product without images gets."""
    return fill_missing_list(products.join(image_lists(t), "id", "left"),
                             "product_images", empty)


def product_catalogue(spark: SparkSession, source) -> DataFrame:
    """Products not marked trash (NULL status hidden too), with images, newest first."""
    t = as_tables(spark, source)
    shown = (t.products.where(F.col("status").isNotNull() & (F.col("status") != "trash"))
             .select("id", "name", "code", "quantity", "cost_price", "sell_price",
                     "created_at"))
    total = shown.select(F.count(F.lit(1))).scalar()
    rows = with_images(shown, t, "null_element")
    return numbered(rows, shown.select("id", "created_at"), newest_first()).withColumn(
        "total_products", total)


def product_detail(spark: SparkSession, source) -> DataFrame:
    """Every product, trash included, with its image list (empty when none)."""
    t = as_tables(spark, source)
    return with_images(t.products.select(*PRODUCT_COLUMNS), t, "empty")


DEFAULT_PRODUCT_QUERY = "brass GEN-"


def product_search(spark: SparkSession, source,
                   q: str | None = DEFAULT_PRODUCT_QUERY) -> DataFrame:
    """Products (trash included) whose name or code contains any word of ``q``."""
    t = as_tables(spark, source)
    hits = (t.products.select("id", "name", "code", "status")
            .where(any_word_matches([F.col("name"), F.col("code")], q)))
    return fill_missing_list(hits.join(image_lists(t, only=hits), "id", "left"),
                             "product_images", "null_element")


def recent_products(spark: SparkSession, source, n: int = 5) -> DataFrame:
    """The ``n`` newest products with rank 1..n and images.

    The top-n is taken first (``TakeOrderedAndProject``), so the image join
    and the rank window only see ``n`` rows.
    """
    t = as_tables(spark, source)
    top = (t.products.select("id", "name", "created_at", "status")
           .orderBy(*newest_first()).limit(n))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*newest_first())))
    out = fill_missing_list(ranked.join(image_lists(t, only=top), "id", "left"),
                            "product_images", "null_element")
    return out.select(F.col("rank").cast("int"), "id", "name", "created_at",
                      "status", "product_images")


def _lines_with_month(t: Tables, keep_orphans: bool) -> DataFrame:
    """Lines with a product id and the month of their order's created_at."""
    lines = t.product_in_order.where(F.col("product_id").isNotNull()).select(
        "product_id", "order_id", "product_quantity")
    orders = t.trade_orders.select(F.col("id").alias("order_id"),
                                   F.month("created_at").alias("month"))
    how = "left" if keep_orphans else "inner"
    return lines.join(orders, "order_id", how)


def product_month_income(spark: SparkSession, source) -> DataFrame:
    """Per product and month of year (years merged): lines sold, income at
    sell price, and stock times joined rows, as computed over joined lines.

    Lines without order, or with an order without time, fall in month NULL;
    a product without lines gets one row with month NULL and NULL income.
    """
    t = as_tables(spark, source)
    per_month = (_lines_with_month(t, keep_orphans=True)
                 .groupBy("product_id", "month")
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count("order_id").alias("times_sold"),
                      F.sum("product_quantity").alias("qty")))
    products = t.products.select(F.col("id").alias("product_id"),
                                 F.col("name").alias("product_name"),
                                 "quantity", "sell_price")
    joined = products.join(per_month, "product_id", "left")
    income = (F.col("qty").cast("decimal(38,0)")
              * F.col("sell_price").cast("decimal(38,0)")).cast("decimal(38,0)")
    return joined.select(
        "product_id", "product_name", F.col("month").cast("int"),
        F.coalesce("times_sold", F.lit(0)).cast("bigint").alias("times_sold"),
        income.alias("income"),
        (F.col("quantity").cast("bigint") * F.coalesce("n_rows", F.lit(1)))
        .alias("total_quantity_available"))


def product_income_summary(spark: SparkSession, source) -> DataFrame:
    """Per product: income and lines sold for each month name Jan..Dec
    (zero-filled), totals, and the real stored quantity."""
    t = as_tables(spark, source)
    lines = (_lines_with_month(t, keep_orphans=False)
             .where(F.col("month").isNotNull()))
    aggs = []
    for m in range(1, 13):
        hit = F.col("month") == m
        aggs.append(F.sum(F.when(hit, F.col("product_quantity"))).alias(f"q{m}"))
        aggs.append(F.count_if(hit).alias(f"n{m}"))
    per_product = lines.groupBy(F.col("product_id").alias("id")).agg(*aggs)
    joined = t.products.select("id", "name", "quantity", "sell_price").join(
        per_product, "id", "left")
    price = F.col("sell_price").cast("decimal(38,0)")
    income = [F.coalesce((F.col(f"q{m}").cast("decimal(38,0)") * price)
                         .cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
              for m in range(1, 13)]
    sold = [F.coalesce(F.col(f"n{m}"), F.lit(0)).cast("bigint") for m in range(1, 13)]

    def as_map(values):
        pairs = []
        for name, v in zip(MONTH_NAMES, values):
            pairs += [F.lit(name), v]
        return F.create_map(*pairs)

    total_income = income[0]
    for v in income[1:]:
        total_income = total_income + v
    total_sold = sold[0]
    for v in sold[1:]:
        total_sold = total_sold + v
    return joined.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"),
        F.col("quantity").alias("quantity_available"),
        total_income.cast("decimal(38,0)").alias("total_income"),
        total_sold.alias("total_sold"),
        as_map(income).alias("income_by_month"),
        as_map(sold).alias("sold_by_month"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_IMAGES_SQL = """
img AS (SELECT product_id, list(image_url ORDER BY image_url) AS product_images
        FROM product_images WHERE product_id IS NOT NULL GROUP BY product_id)"""

PRODUCT_CATALOGUE_SQL = f"""
WITH {_IMAGES_SQL},
shown AS (SELECT * FROM products WHERE status IS NOT NULL AND status <> 'trash')
SELECT p.id, p.name, p.code, p.quantity, p.cost_price, p.sell_price, p.created_at,
       coalesce(img.product_images, [NULL]::VARCHAR[]) AS product_images,
       row_number() OVER (ORDER BY p.created_at DESC NULLS FIRST, p.id) AS position,
       (SELECT count(*) FROM shown) AS total_products
FROM shown p LEFT JOIN img ON img.product_id = p.id
"""

PRODUCT_DETAIL_SQL = f"""
WITH {_IMAGES_SQL}
SELECT p.id, p.name, p.code, p.quantity, p.cost_price, p.sell_price, p.status,
       p.created_at, coalesce(img.product_images, []::VARCHAR[]) AS product_images
FROM products p LEFT JOIN img ON img.product_id = p.id
"""

PRODUCT_SEARCH_SQL = f"""
WITH {_IMAGES_SQL}
SELECT p.id, p.name, p.code, p.status,
       coalesce(img.product_images, [NULL]::VARCHAR[]) AS product_images
FROM products p LEFT JOIN img ON img.product_id = p.id
WHERE {" OR ".join(f"{c} ILIKE '%{w}%'" for w in DEFAULT_PRODUCT_QUERY.split()
                   for c in ("p.name", "p.code"))}
"""

RECENT_PRODUCTS_SQL = f"""
WITH {_IMAGES_SQL},
top AS (SELECT id, name, created_at, status,
               row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS rank
        FROM products)
SELECT CAST(rank AS INTEGER) AS rank, top.id, top.name, top.created_at, top.status,
       coalesce(img.product_images, [NULL]::VARCHAR[]) AS product_images
FROM top LEFT JOIN img ON img.product_id = top.id
WHERE rank <= 5
"""

PRODUCT_MONTH_INCOME_SQL = """
SELECT p.id AS product_id, p.name AS product_name,
       CAST(month(o.created_at) AS INTEGER) AS month,
       count(l.order_id) AS times_sold,
       CAST(sum(CAST(l.product_quantity AS DECIMAL(38,0)) * p.sell_price) AS DECIMAL(38,0)) AS income,
       CAST(p.quantity AS BIGINT) * count(*) AS total_quantity_available
FROM products p
LEFT JOIN product_in_order l ON l.product_id = p.id
LEFT JOIN trade_orders o ON o.id = l.order_id
GROUP BY p.id, p.name, p.quantity, p.sell_price, month(o.created_at)
"""

PRODUCT_INCOME_SUMMARY_SQL = """
WITH m AS (SELECT * FROM (VALUES (1,'Jan'),(2,'Feb'),(3,'Mar'),(4,'Apr'),(5,'May'),(6,'Jun'),
                                 (7,'Jul'),(8,'Aug'),(9,'Sep'),(10,'Oct'),(11,'Nov'),(12,'Dec')) v(m, name)),
s AS (SELECT l.product_id, month(o.created_at) AS m,
             sum(l.product_quantity) AS qty, count(*) AS n
      FROM product_in_order l JOIN trade_orders o ON o.id = l.order_id
      WHERE o.created_at IS NOT NULL GROUP BY 1, 2),
g AS (SELECT p.id, p.name, p.quantity, m.m, m.name AS month_name,
             coalesce(CAST(s.qty AS DECIMAL(38,0)) * p.sell_price, 0) AS income,
             coalesce(s.n, 0) AS sold
      FROM products p CROSS JOIN m LEFT JOIN s ON s.product_id = p.id AND s.m = m.m)
SELECT id AS product_id, name AS product_name, quantity AS quantity_available,
       CAST(sum(income) AS DECIMAL(38,0)) AS total_income, CAST(sum(sold) AS BIGINT) AS total_sold,
       map_from_entries(list(struct_pack(k := month_name, v := CAST(income AS DECIMAL(38,0))) ORDER BY m)) AS income_by_month,
       map_from_entries(list(struct_pack(k := month_name, v := CAST(sold AS BIGINT)) ORDER BY m)) AS sold_by_month
FROM g GROUP BY id, name, quantity
"""
