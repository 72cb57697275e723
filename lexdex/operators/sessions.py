"""What searchers did after a search that found nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .timeline import with_next


def reformulations(answers: DataFrame) -> DataFrame:
    """(failed, followed_by, n_requests, n_sessions): texts that found nothing, and the text that next found something.

    ``answers`` has request_id, session_id, issued_at, text and found.  A session is read in
    order of issue; requests with an empty text don't count as failed.
    """
    timed = with_next(answers, "session_id", "issued_at", "request_id", F.when(F.col("found"), F.col("text")), "followed_by")
    failed = timed.where(~F.col("found") & (F.col("text") != "") & F.col("followed_by").isNotNull())
    return failed.groupBy(F.col("text").alias("failed"), "followed_by").agg(
        F.count(F.lit(1)).alias("n_requests"), F.countDistinct("session_id").alias("n_sessions")
    )
