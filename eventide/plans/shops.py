"""Jobs over shop orders ``shop_orders`` and the shop dimension ``shops``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.joins import broadcast_if_small
from eventide.sources.tables import read_table


def orders_per_shop(orders: DataFrame, shops: DataFrame) -> DataFrame:
    """Orders per shop with the shop's name; a null shop id is one group.

    Orders are counted per shop before the join (a hot shop is reduced by
    the partial aggregate), so the dimension join sees one row per shop.
    """
    counts = orders.groupBy("shop_id").agg(F.count(F.lit(1)).alias("order_count"))
    named = counts.join(broadcast_if_small(shops.select("shop_id", "shop_name")), "shop_id", "left")
    return named.select("shop_id", "shop_name", "order_count")


def shop_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per shop, left-joined to the shop table for its name."""
    return orders_per_shop(read_table(spark, data_dir, "shop_orders"), read_table(spark, data_dir, "shops"))


SHOP_ORDER_COUNTS_SQL = """
SELECT o.shop_id, s.shop_name, count(*) AS order_count
FROM shop_orders o LEFT JOIN shops s ON s.shop_id = o.shop_id GROUP BY o.shop_id, s.shop_name
"""


def tag_parity(df: DataFrame, col: str, tags: str = "tags") -> DataFrame:
    """Give each row a list of tags: ``even`` or ``odd`` by ``col``."""
    parity = F.when(F.pmod(F.col(col), F.lit(2)) == 0, F.lit("even")).otherwise(F.lit("odd"))
    return df.withColumn(tags, F.array_compact(F.array(parity)))


def select_tag(df: DataFrame, tag: str, tags: str = "tags") -> DataFrame:
    """Rows whose tag list contains ``tag``."""
    return df.where(F.array_contains(F.col(tags), tag))


def split_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shop orders tagged even or odd by id; the even ones selected."""
    tagged = tag_parity(read_table(spark, data_dir, "shop_orders"), "id")
    return select_tag(tagged, "even").select("id", "shop_id", "ts", "tags")


SPLIT_SELECT_SQL = "SELECT id, shop_id, ts, ['even'] AS tags FROM shop_orders WHERE id % 2 = 0"


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` under ``name`` and run ``sql`` over it (batch or streaming)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def sql_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop order stream registered as a view and selected with SQL."""
    return query_view(read_table(spark, data_dir, "shop_orders"), "shop_orders", "SELECT * FROM shop_orders")


SQL_OVER_VIEW_SQL = "SELECT * FROM shop_orders"
