"""Cookie ownership.

``shop_users`` grows with the data, so it is never broadcast by hint; the planner broadcasts it
only when its measured size allows, and otherwise shuffles it by ``cookie_id``. Events are always
reduced to visit grain before meeting it, so the one very active cookie does not drag all of its
events into one task; adaptive execution splits what skew is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cookie_owners(users: DataFrame) -> DataFrame:
    """Distinct ``(cookie_id, user_id)`` links."""
    return users.select("cookie_id", "user_id").dropDuplicates()


def with_latest_owner(visits: DataFrame, users: DataFrame) -> DataFrame:
    """``visits`` (one row per visit_id, with its cookie_id) of registered cookies, with the user_id
    of the cookie's owner with the latest start_date, ties going to the highest user_id.

    The plain ownership rows are joined and the owner is picked per visit afterwards: only then can
    adaptive execution split the visits of one very active cookie over several tasks.
    """
    newest = Window.partitionBy("visit_id").orderBy(
        F.desc_nulls_last("start_date"), F.desc_nulls_last("user_id")
    )
    return (
        visits.join(users.select("cookie_id", "start_date", "user_id"), "cookie_id")
        .withColumn("owner_rank", F.row_number().over(newest))
        .where("owner_rank = 1")
        .drop("owner_rank", "start_date")
    )
