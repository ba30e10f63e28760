"""Jobs over the shop's purchase feed: items, flags, pivots and top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.schemas import PRODUCT_IDS
from lakeshore.operators.cleaning import duplicate_keys
from lakeshore.session import cut_lineage, read_table, use_utc, work_dir


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "purchases")


def _lines(purchases: DataFrame, columns: list[str], fields: list[str]) -> DataFrame:
    """One row per item of every distinct purchase, with the item ``fields`` asked for.

    Re-sent orders are exact copies, so they are dropped after narrowing to
    the columns needed: only those are read and shuffled.
    """
    narrow = purchases.select("order_id", *columns, F.arrays_zip(*[F.col(f"items.{f}") for f in fields]).alias("items"))
    lines = narrow.distinct().select("order_id", *columns, F.explode("items").alias("item"))
    return lines.select("order_id", *columns, *[F.col("item")[f].alias(f) for f in fields])


def enrich_items(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """One row per purchased item that exists in the product dimension, with its name and price."""
    lines = _lines(purchases, ["user_id"], ["item_id", "quantity", "item_revenue_in_usd"])
    return lines.join(products.select("item_id", "name", "price"), "item_id").select(
        "order_id", "user_id", "item_id", "quantity", "item_revenue_in_usd", "name", "price"
    )


def item_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchased item enriched with the product's name and list price."""
    return enrich_items(_purchases(spark, data_dir), read_table(spark, data_dir, "product_lookup"))


def product_flags(purchases: DataFrame) -> DataFrame:
    """Per distinct purchase: does it hold a mattress, does it hold a pillow?

    ``exists`` is three-valued: NULL when nothing matches and a name is NULL.
    """
    names = F.col("items.item_name")
    return purchases.select(
        "order_id",
        F.exists(names, lambda x: x.endswith("Mattress")).alias("mattress"),
        F.exists(names, lambda x: x.endswith("Pillow")).alias("pillow"),
    ).distinct()


def sales_product_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mattress and pillow flags per purchase, stored as a table."""
    path = work_dir(spark, "sales_product_flags")
    product_flags(_purchases(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def king_size_items(purchases: DataFrame) -> DataFrame:
    """Purchases holding a king-size item (id ending in K), with just those items kept."""
    kept = purchases.select(
        "order_id",
        F.filter("items", lambda x: x["item_id"].endswith("K")).alias("king_items"),
        "items",
    )
    return kept.where(F.size("king_items") > 0).distinct()


def items_by_size_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase, only its king-size items; purchases without any left out."""
    return king_size_items(_purchases(spark, data_dir))


def revenue_cents(purchases: DataFrame) -> DataFrame:
    """Item revenues in whole cents (times 100 in double precision, truncated)."""
    return purchases.select(
        "order_id",
        F.transform("items.item_revenue_in_usd", lambda x: (x * 100).cast("int")).alias("item_revenues"),
    ).distinct()


def item_revenue_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase's item revenues converted to whole cents."""
    return revenue_cents(_purchases(spark, data_dir))


def product_columns(products: DataFrame) -> list[str]:
    """All ids of the product dimension: the catalogue's own order first, then products new to it by id."""
    found = {r.item_id for r in products.select("item_id").distinct().collect()}
    return [p for p in PRODUCT_IDS if p in found] + sorted(found - set(PRODUCT_IDS))


def quantities_by_product(purchases: DataFrame, product_ids: list[str]) -> DataFrame:
    """One row per purchase with items, one column per product summing its quantity."""
    return _lines(purchases, [], ["item_id", "quantity"]).groupBy("order_id").pivot("item_id", product_ids).agg(F.sum("quantity"))


def order_item_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchased quantities pivoted to one column per product."""
    ids = product_columns(read_table(spark, data_dir, "product_lookup"))
    return quantities_by_product(_purchases(spark, data_dir), ids)


def top_by_revenue(purchases: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue distinct purchases, ties by order id, ranked from 1.

    ``orderBy().limit()`` is a per-task top-k; the rank window then runs
    over those ``n`` rows only.
    """
    top = (
        purchases.where(F.col("purchase_revenue_in_usd").isNotNull())
        # re-sent orders are exact copies, so distinct reported columns are distinct rows
        .select("order_id", "user_id", "purchase_revenue_in_usd")
        .distinct()
        .orderBy(F.col("purchase_revenue_in_usd").desc(), F.col("order_id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("purchase_revenue_in_usd").desc(), F.col("order_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), "order_id", "user_id", "purchase_revenue_in_usd"
    )


def top_revenue_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten purchases with the highest revenue."""
    return top_by_revenue(_purchases(spark, data_dir))


def purchases_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids sent more than once, with how often."""
    return duplicate_keys(_purchases(spark, data_dir), ["order_id"])


def bought_together(purchases: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much more often than chance they do.

    Only each order's distinct product ids are kept and stored; a pair's size
    and the tables joined to it depend on the catalogue, not on the orders.
    """
    products = F.array_sort(F.array_distinct(F.array_compact("items.item_id")))
    baskets = cut_lineage(purchases.select("order_id", products.alias("products")).distinct(), purchases.sparkSession, "baskets")
    orders = baskets.count()
    single = baskets.select(F.explode("products").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("held"))
    pairs = (baskets.select("products", F.posexplode("products").alias("at", "item_a"))
             .select("item_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("orders_together")))
    sided = pairs.join(single.toDF("item_a", "held_a"), "item_a").join(single.toDF("item_b", "held_b"), "item_b")
    lift = F.col("orders_together") * F.lit(orders) / (F.col("held_a") * F.col("held_b"))
    return sided.select("item_a", "item_b", "orders_together", lift.alias("lift"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought in the same order, with their lift, for recommendations."""
    return bought_together(_purchases(spark, data_dir))


# Named SQL functions of the product catalogue, for use from either language.
CATALOGUE_FUNCTIONS = {
    "sale_price(list_price INT) RETURNS BIGINT": "CAST(round(list_price * 0.8) AS BIGINT)",
    "sale_announcement(product STRING, list_price INT) RETURNS STRING":
        "'The ' || product || ' is on sale for $' || sale_price(list_price)",
    "item_preference(product STRING, list_price INT) RETURNS STRING": """
        CASE product WHEN 'Cloudrest Queen Mattress' THEN 'This is my default mattress'
                     WHEN 'Harborline Queen Mattress' THEN 'This is my favorite mattress'
        ELSE if(list_price > 100, 'I\\'d wait until the ' || product || ' is on sale for $' || sale_price(list_price),
                'I don\\'t need a ' || product) END""",
}


def register_catalogue_functions(spark: SparkSession) -> None:
    """Define the catalogue's named SQL functions for this session (inlined by the optimizer)."""
    for signature, body in CATALOGUE_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def sale_announcement(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sale message for every product at 80% of its whole-dollar list price."""
    use_utc(spark)
    register_catalogue_functions(spark)
    products = read_table(spark, data_dir, "product_lookup")
    return products.selectExpr(
        "item_id", "name", "price", "sale_announcement(name, CAST(price AS INT)) AS message"
    )


def item_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """A preference sentence for every product, from ordered cases on its name and price."""
    use_utc(spark)
    register_catalogue_functions(spark)
    products = read_table(spark, data_dir, "product_lookup")
    return products.selectExpr(
        "item_id", "name", "price", "item_preference(name, CAST(price AS INT)) AS preference"
    )


# Expected-result SQL (DuckDB dialect) over the purchase feed, used by the tests.
PURCHASES_DUPLICATE_ORDERS_SQL = """
SELECT order_id, count(*)::BIGINT AS occurrences FROM purchases GROUP BY order_id HAVING count(*) >= 2
"""

TOP_REVENUE_PURCHASES_SQL = """
SELECT (row_number() OVER (ORDER BY purchase_revenue_in_usd DESC, order_id ASC))::INTEGER AS rank,
       order_id, user_id, purchase_revenue_in_usd
FROM (SELECT DISTINCT order_id, user_id, purchase_revenue_in_usd FROM purchases
      WHERE purchase_revenue_in_usd IS NOT NULL)
ORDER BY purchase_revenue_in_usd DESC, order_id ASC
LIMIT 10
"""

ITEM_PURCHASES_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchases),
     lines AS (SELECT order_id, user_id, unnest(items) AS item FROM d)
SELECT order_id, user_id, item.item_id AS item_id, item.quantity AS quantity,
       item.item_revenue_in_usd AS item_revenue_in_usd, p.name, p.price
FROM lines JOIN product_lookup p ON item.item_id = p.item_id
"""

SALES_PRODUCT_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchases)
SELECT order_id,
  CASE WHEN len(list_filter(items, lambda x: x.item_name LIKE '%Mattress')) > 0 THEN true
       WHEN len(list_filter(items, lambda x: x.item_name IS NULL)) > 0 THEN NULL ELSE false END AS mattress,
  CASE WHEN len(list_filter(items, lambda x: x.item_name LIKE '%Pillow')) > 0 THEN true
       WHEN len(list_filter(items, lambda x: x.item_name IS NULL)) > 0 THEN NULL ELSE false END AS pillow
FROM d
"""

ITEM_REVENUE_CENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchases)
SELECT order_id, list_transform(items, lambda x: trunc(x.item_revenue_in_usd * 100)::INTEGER) AS item_revenues
FROM d
"""

SALE_ANNOUNCEMENT_SQL = """
SELECT item_id, name, price,
  'The ' || name || ' is on sale for $' || round(trunc(price)::INTEGER * 0.8)::BIGINT::VARCHAR AS message
FROM product_lookup
"""

ITEMS_BY_SIZE_SUFFIX_SQL = """
WITH d AS (SELECT DISTINCT * FROM purchases)
SELECT order_id, list_filter(items, lambda x: x.item_id LIKE '%K') AS king_items, items
FROM d WHERE len(list_filter(items, lambda x: x.item_id LIKE '%K')) > 0
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM purchases),
     l AS (SELECT DISTINCT order_id, item.item_id AS item
           FROM (SELECT order_id, unnest(items) AS item FROM purchases) WHERE item.item_id IS NOT NULL),
     s AS (SELECT item, count(*) AS held FROM l GROUP BY item),
     p AS (SELECT a.item AS item_a, b.item AS item_b, count(*)::BIGINT AS orders_together
           FROM l a JOIN l b ON a.order_id = b.order_id AND a.item < b.item GROUP BY ALL)
SELECT item_a, item_b, orders_together,
       (orders_together * (SELECT count(*) FROM o))::DOUBLE / (sa.held * sb.held) AS lift
FROM p JOIN s sa ON sa.item = item_a JOIN s sb ON sb.item = item_b
"""

ITEM_PREFERENCE_SQL = """
SELECT item_id, name, price,
  CASE WHEN name = 'Cloudrest Queen Mattress' THEN 'This is my default mattress'
       WHEN name = 'Harborline Queen Mattress' THEN 'This is my favorite mattress'
       WHEN trunc(price)::INTEGER > 100 THEN 'I''d wait until the ' || name || ' is on sale for $'
            || round(trunc(price)::INTEGER * 0.8)::BIGINT::VARCHAR
       ELSE 'I don''t need a ' || name END AS preference
FROM product_lookup
"""
