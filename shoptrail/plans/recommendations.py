"""Products to recommend to each user, learned from what all users view, add to carts and buy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.events import ADD_TO_CART, PURCHASE, page_events
from shoptrail.operators.owners import with_latest_owner
from shoptrail.plans.runner import on_tables
from shoptrail.session import checkpointed
from shoptrail.sources.tables import Clickstream

# How much more an add to the cart, and a bought one, says about a user's taste than a view.
ADD_WEIGHT = 3.0
BOUGHT_WEIGHT = 6.0
USER_BUCKETS = 1024


def product_interest(cs: Clickstream) -> DataFrame:
    """user_id, product_id, strength and bought: what each user did with each product.

    A user's interest grows with the logarithm of what they did, so a crawler's endless views don't
    outweigh everyone else's.
    """
    of_visit = Window.partitionBy("visit_id")
    added = F.count_if(F.col("event_name") == ADD_TO_CART)
    products = (
        page_events(cs, ["cookie_id"], ["product_id"])
        .groupBy("visit_id", "cookie_id", "product_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            added.alias("adds"),
            F.bool_or(F.col("event_name") == PURCHASE).alias("purchase"),
        )
        .withColumn("purchase", F.max("purchase").over(of_visit))
        .where("product_id IS NOT NULL")
        .groupBy("visit_id", "cookie_id", "purchase")
        .agg(F.collect_list(F.struct("product_id", "events", "adds")).alias("products"))
    )
    weight = F.col("events") + F.col("adds") * F.when(F.col("purchase"), BOUGHT_WEIGHT).otherwise(ADD_WEIGHT)
    return (
        with_latest_owner(products, cs.users)
        .select("user_id", "purchase", F.inline("products"))
        .groupBy("user_id", "product_id")
        .agg(F.log1p(F.sum(weight)).alias("strength"), F.bool_or(F.col("purchase") & (F.col("adds") > 0)).alias("bought"))
    )


def numbered_users(interest: DataFrame) -> DataFrame:
    """user_id and a number from 0 for every user, counted bucket by bucket. The factorisation takes no
    64-bit ids."""
    users = interest.select("user_id").distinct().withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    starts = users.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("user_id"))
    return users.withColumn("place", place).join(F.broadcast(starts), "bucket").select(
        "user_id", (F.col("start") + F.col("place") - 1).cast("int").alias("user")
    )


def recommend_products(cs: Clickstream, num_products: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """Up to ``num_products`` products for every user that they haven't bought yet, best first.

    Users and products get ``rank`` factors each by implicit-feedback matrix factorisation (alternating
    least squares), regularised strongly enough that users without a taste of their own get what most
    others buy. Every user is then scored against all products in one pass; the product factors,
    whose number the page dimension bounds, go to all tasks. Ties go to the smaller product_id.
    """
    interest = product_interest(cs)
    interest = checkpointed(interest.join(numbered_users(interest), "user_id"))
    result = "user_id long, rank int, product_id int, score double"
    if interest.isEmpty():
        return cs.spark.createDataFrame([], result)
    model = ALS(
        rank=rank, maxIter=10, regParam=0.5, alpha=1.0, implicitPrefs=True, seed=seed,
        userCol="user", itemCol="product_id", ratingCol="strength",
        intermediateStorageLevel="MEMORY_AND_DISK",
    ).fit(interest)
    items = model.itemFactors.orderBy("id").collect()
    ids = np.array([r["id"] for r in items])
    factors = np.array([r["features"] for r in items]).T

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for users in frames:
            if users.empty:
                continue
            scores = np.stack(users["features"].to_numpy()) @ factors
            for row, bought in zip(scores, users["bought"], strict=True):
                row[np.isin(ids, bought)] = -np.inf
            top = np.argsort(-scores, axis=1, kind="stable")[:, :num_products]
            found = pd.DataFrame(
                {
                    "user_id": np.repeat(users["user_id"].to_numpy(), top.shape[1]),
                    "rank": np.tile(np.arange(1, top.shape[1] + 1), len(users)),
                    "product_id": ids[top].ravel(),
                    "score": np.take_along_axis(scores, top, axis=1).ravel(),
                }
            )
            yield found[found["score"] > -np.inf]

    bought = interest.groupBy("user_id", "user").agg(
        F.collect_list(F.when(F.col("bought"), F.col("product_id"))).alias("bought")
    )
    return (
        bought.join(model.userFactors.withColumnRenamed("id", "user"), "user")
        .select("user_id", "features", "bought")
        .mapInPandas(best, result)
    )


recommend_products_job = on_tables(recommend_products)
