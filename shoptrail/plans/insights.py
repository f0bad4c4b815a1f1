"""The twelve campaign insights, read from the campaign table.

Each counts *rows* of :func:`~shoptrail.plans.campaign_table.campaign_to_cart`, as the original
analysis does, so a visit tagged with two campaigns counts twice. A row is *exposed* when its
in-campaign impression count is exactly 1 and *unexposed* when it is NULL or 0; rows with two or
more impressions are neither. Every figure is one global aggregate with partial aggregation, so
the campaign table is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.ratios import pct, rounded_mean_units, units_to_double
from shoptrail.plans.campaign_table import CAMPAIGN_TO_CART_SQL, campaign_to_cart
from shoptrail.plans.runner import on_tables
from shoptrail.plans.sqltext import pct_sql
from shoptrail.sources.tables import Clickstream


def exposed() -> Column:
    """Rows whose visit had exactly one in-campaign ad impression."""
    return F.col("impression") == 1


def unexposed() -> Column:
    """Rows whose visit had no in-campaign impression (NULL or 0)."""
    return F.col("impression").isNull() | (F.col("impression") == 0)


def cart_item_count() -> Column:
    """Items of the row's cart list: pieces of ``cart_products`` split on ``', '``; NULL when
    the row has no cart."""
    cart = F.col("cart_products")
    return F.when(cart.isNotNull(), F.size(F.split(cart, ", ")))


def _table(cs: Clickstream, table: DataFrame | None) -> DataFrame:
    return table if table is not None else campaign_to_cart(cs)


def visit_count(cs: Clickstream, table: DataFrame | None = None) -> DataFrame:
    """Rows of the campaign table (the original analysis's visit count)."""
    return _table(cs, table).agg(F.count("*").alias("num_visits"))


def impression_visit_share(cs: Clickstream, table: DataFrame | None = None) -> DataFrame:
    """Rows, rows with exactly one in-campaign impression, and their share (1 decimal)."""
    counts = _table(cs, table).agg(
        F.count("*").alias("all_visits"), F.count_if(exposed()).alias("visits_after_impression")
    )
    return counts.withColumn(
        "percent_visits_after_impression",
        pct(F.col("visits_after_impression"), F.col("all_visits"), 1),
    )


def purchase_visit_share(cs: Clickstream, table: DataFrame | None = None) -> DataFrame:
    """Rows, purchasing rows, and their share (1 decimal)."""
    counts = _table(cs, table).agg(
        F.count("*").alias("all_visits"),
        F.count_if(F.col("purchase_flag") == 1).alias("purchase_after_visit"),
    )
    return counts.withColumn(
        "percent_purchase_after_visit",
        pct(F.col("purchase_after_visit"), F.col("all_visits"), 1),
    )


def _among_purchases(table: DataFrame, condition: Column, count_name: str, pct_name: str):
    buying = table.where(F.col("purchase_flag") == 1)
    counts = buying.agg(
        F.count("*").alias("num_purchases"), F.sum(condition.cast("int")).alias(count_name)
    )
    return counts.withColumn(pct_name, pct(F.col(count_name), F.col("num_purchases"), 1))


def purchases_after_impression(cs: Clickstream, table: DataFrame | None = None) -> DataFrame:
    """Purchasing rows, the exposed ones among them (a sum of unknowns is NULL), and their
    share (1 decimal)."""
    return _among_purchases(
        _table(cs, table), exposed(), "num_impressions", "percent_of_purchases_after_impressions"
    )


def purchases_after_impression_no_click(
    cs: Clickstream, table: DataFrame | None = None
) -> DataFrame:
    """Purchasing rows, those exposed without a click, and their share (1 decimal)."""
    return _among_purchases(
        _table(cs, table),
        exposed() & (F.col("click") == 0),
        "num_impressions_no_clicks",
        "percent_of_purchases_after_impressions_no_clicks",
    )


def _rate_over(
    table: DataFrame, subset: Column, flag: int, names: tuple[str, str, str]
) -> DataFrame:
    total, hits, share = names
    counts = table.where(subset).agg(
        F.count("*").alias(total), F.count_if(F.col("purchase_flag") == flag).alias(hits)
    )
    return counts.withColumn(share, pct(F.col(hits), F.col(total), 1))


def campaign_conversion(cs: Clickstream, table: DataFrame | None = None) -> DataFrame:
    """Exposed rows, the purchasing ones, and their share (1 decimal)."""
    return _rate_over(
        _table(cs, table),
        exposed(),
        1,
        (
            "num_visits_from_campaign",
            "num_visits_from_campaign_with_purchase",
            "percent_visits_from_campaign_with_purchase",
        ),
    )


def campaign_non_conversion(cs: Clickstream, table: DataFrame | None = None) -> DataFrame:
    """Exposed rows, those without a purchase, and their share (1 decimal)."""
    return _rate_over(
        _table(cs, table),
        exposed(),
        0,
        (
            "num_visits_from_impressions",
            "num_visits_from_campaign_no_purchase",
            "percent_visits_from_campaign_no_purchase",
        ),
    )


def non_campaign_conversion(cs: Clickstream, table: DataFrame | None = None) -> DataFrame:
    """Unexposed rows, the purchasing ones, and their share (1 decimal)."""
    return _rate_over(
        _table(cs, table),
        unexposed(),
        1,
        (
            "num_visits_not_from_campaign",
            "num_visits_aside_campaign_with_purchase",
            "percent_visits_aside_campaign_with_purchase",
        ),
    )


def _avg_cart_items(table: DataFrame, subset: Column) -> DataFrame:
    items = table.where(subset & F.col("cart_products").isNotNull())
    per_visit = items.groupBy("user_id", "visit_id").agg(F.sum(cart_item_count()).alias("n"))
    mean = rounded_mean_units(F.sum("n"), F.count("*"))
    return per_visit.agg(units_to_double(mean, 0).alias("avg_cart_items"))


def avg_cart_items_campaign(cs: Clickstream, table: DataFrame | None = None) -> DataFrame:
    """Mean cart items per exposed (user, visit) with a cart, rounded to a whole number."""
    return _avg_cart_items(_table(cs, table), exposed())


def avg_cart_items_non_campaign(cs: Clickstream, table: DataFrame | None = None) -> DataFrame:
    """Mean cart items per unexposed (user, visit) with a cart, rounded to a whole number."""
    return _avg_cart_items(_table(cs, table), unexposed())


def total_cart_items_campaign(cs: Clickstream, table: DataFrame | None = None) -> DataFrame:
    """Cart items over exposed rows, purchased or not; NULL when none has a cart."""
    rows = _table(cs, table).where(exposed())
    return rows.agg(F.sum(cart_item_count()).cast("long").alias("total_num_purchases"))


def total_cart_items_non_campaign(cs: Clickstream, table: DataFrame | None = None) -> DataFrame:
    """Cart items over unexposed rows, purchased or not; NULL when none has a cart."""
    rows = _table(cs, table).where(unexposed())
    return rows.agg(F.sum(cart_item_count()).cast("long").alias("total_num_purchases"))


visit_count_job = on_tables(visit_count)
impression_visit_share_job = on_tables(impression_visit_share)
purchase_visit_share_job = on_tables(purchase_visit_share)
purchases_after_impression_job = on_tables(purchases_after_impression)
purchases_after_impression_no_click_job = on_tables(purchases_after_impression_no_click)
campaign_conversion_job = on_tables(campaign_conversion)
campaign_non_conversion_job = on_tables(campaign_non_conversion)
non_campaign_conversion_job = on_tables(non_campaign_conversion)
avg_cart_items_campaign_job = on_tables(avg_cart_items_campaign)
avg_cart_items_non_campaign_job = on_tables(avg_cart_items_non_campaign)
total_cart_items_campaign_job = on_tables(total_cart_items_campaign)
total_cart_items_non_campaign_job = on_tables(total_cart_items_non_campaign)


# --- The same results as plain SQL over the five tables (DuckDB dialect) -------------------

_CTC = f"({CAMPAIGN_TO_CART_SQL}) ctc"
_EXPOSED = "impression = 1"
_UNEXPOSED = "(impression IS NULL OR impression = 0)"

VISIT_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS num_visits FROM {_CTC}"

IMPRESSION_VISIT_SHARE_SQL = f"""
SELECT all_visits, visits_after_impression,
       {pct_sql("visits_after_impression", "all_visits", 1)} AS percent_visits_after_impression
FROM (SELECT CAST(count(*) AS BIGINT) AS all_visits,
             CAST(count(*) FILTER (WHERE {_EXPOSED}) AS BIGINT) AS visits_after_impression
      FROM {_CTC}) c
"""

PURCHASE_VISIT_SHARE_SQL = f"""
SELECT all_visits, purchase_after_visit,
       {pct_sql("purchase_after_visit", "all_visits", 1)} AS percent_purchase_after_visit
FROM (SELECT CAST(count(*) AS BIGINT) AS all_visits,
             CAST(count(*) FILTER (WHERE purchase_flag = 1) AS BIGINT) AS purchase_after_visit
      FROM {_CTC}) c
"""

PURCHASES_AFTER_IMPRESSION_SQL = f"""
SELECT num_purchases, num_impressions,
       {pct_sql("num_impressions", "num_purchases", 1)}
           AS percent_of_purchases_after_impressions
FROM (SELECT CAST(count(*) AS BIGINT) AS num_purchases,
             CAST(sum(CAST({_EXPOSED} AS INTEGER)) AS BIGINT) AS num_impressions
      FROM {_CTC} WHERE purchase_flag = 1) c
"""

PURCHASES_AFTER_IMPRESSION_NO_CLICK_SQL = f"""
SELECT num_purchases, num_impressions_no_clicks,
       {pct_sql("num_impressions_no_clicks", "num_purchases", 1)}
           AS percent_of_purchases_after_impressions_no_clicks
FROM (SELECT CAST(count(*) AS BIGINT) AS num_purchases,
             CAST(sum(CAST({_EXPOSED} AND click = 0 AS INTEGER)) AS BIGINT)
                 AS num_impressions_no_clicks
      FROM {_CTC} WHERE purchase_flag = 1) c
"""


def _rate_over_sql(subset: str, flag: int, total: str, hits: str, share: str) -> str:
    return f"""
SELECT {total}, {hits}, {pct_sql(hits, total, 1)} AS {share}
FROM (SELECT CAST(count(*) AS BIGINT) AS {total},
             CAST(count(*) FILTER (WHERE purchase_flag = {flag}) AS BIGINT) AS {hits}
      FROM {_CTC} WHERE {subset}) c
"""


CAMPAIGN_CONVERSION_SQL = _rate_over_sql(
    _EXPOSED,
    1,
    "num_visits_from_campaign",
    "num_visits_from_campaign_with_purchase",
    "percent_visits_from_campaign_with_purchase",
)
CAMPAIGN_NON_CONVERSION_SQL = _rate_over_sql(
    _EXPOSED,
    0,
    "num_visits_from_impressions",
    "num_visits_from_campaign_no_purchase",
    "percent_visits_from_campaign_no_purchase",
)
NON_CAMPAIGN_CONVERSION_SQL = _rate_over_sql(
    _UNEXPOSED,
    1,
    "num_visits_not_from_campaign",
    "num_visits_aside_campaign_with_purchase",
    "percent_visits_aside_campaign_with_purchase",
)


def _avg_cart_items_sql(subset: str) -> str:
    return f"""
WITH items AS (
    SELECT user_id, visit_id, unnest(string_split(cart_products, ', ')) AS item
    FROM {_CTC} WHERE {subset} AND cart_products IS NOT NULL
),
per_visit AS (SELECT user_id, visit_id, count(item) AS n FROM items GROUP BY user_id, visit_id)
SELECT CASE WHEN count(*) > 0 THEN
    CAST((2 * sum(n) + count(*)) // (2 * count(*)) AS DOUBLE) END AS avg_cart_items
FROM per_visit
"""


AVG_CART_ITEMS_CAMPAIGN_SQL = _avg_cart_items_sql(_EXPOSED)
AVG_CART_ITEMS_NON_CAMPAIGN_SQL = _avg_cart_items_sql(_UNEXPOSED)


def _total_cart_items_sql(subset: str) -> str:
    return f"""
SELECT CAST(sum(len(string_split(cart_products, ', '))) AS BIGINT) AS total_num_purchases
FROM {_CTC} WHERE {subset}
"""


TOTAL_CART_ITEMS_CAMPAIGN_SQL = _total_cart_items_sql(_EXPOSED)
TOTAL_CART_ITEMS_NON_CAMPAIGN_SQL = _total_cart_items_sql(_UNEXPOSED)
