"""Checks on the business over time: unusual ping volume, and whether lead scores foretell sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadframe.functions.columns import as_of_ts, count_if
from leadframe.plans.ingest import accepted_postbacks
from leadframe.plans.rollups import lead_scores
from leadframe.settings import LEAD_SCORE_TTL_DAYS
from leadframe.sources.tables import Tables

# Scores are checked against the sales of the month after this day.
BACKTEST_DAY = "2024-05-01 00:00:00"


def volume_alerts(pings: DataFrame, as_of: str | None = None, days: int = 28, spreads: int = 3) -> DataFrame:
    """Each publisher's pings per UTC day up to the day before ``as_of``, against its ``days`` days before.

    ``alert`` is 'low' or 'high' when a day lies more than ``spreads`` standard deviations off their mean.
    Days without pings count as 0.  Pings are counted per day first, so a large publisher costs one row a day.
    """
    today = F.to_date(as_of_ts(as_of))
    daily = pings.filter(F.col("publisher_id").isNotNull() & (F.col("created_at") < today)).groupBy(
        "publisher_id", F.to_date("created_at").alias("stat_date")).agg(F.count(F.lit(1)).alias("pings"))
    calendar = daily.groupBy("publisher_id").agg(F.min("stat_date").alias("first")).select(
        "publisher_id", F.explode(F.sequence("first", F.date_sub(today, 1))).alias("stat_date"))
    before = Window.partitionBy("publisher_id").orderBy("stat_date").rowsBetween(-days, -1)
    counted = calendar.join(daily, ["publisher_id", "stat_date"], "left").fillna(0, ["pings"]).select(
        "*", F.avg("pings").over(before).alias("expected"), F.stddev_samp("pings").over(before).alias("spread"),
        F.count("pings").over(before).alias("_days"))
    off = spreads * F.col("spread")
    alert = F.when(F.col("pings") < F.col("expected") - off, "low").when(F.col("pings") > F.col("expected") + off, "high")
    return counted.filter(F.col("_days") == days).drop("_days").withColumn("alert", alert)


def volume_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return volume_alerts(Tables(spark, root).pings)


def score_backtest(pings: DataFrame, responses: DataFrame, mappings: DataFrame, sales: DataFrame, as_of: str = BACKTEST_DAY,
                   days: int = LEAD_SCORE_TTL_DAYS) -> DataFrame:
    """Share of the leads scored at ``as_of`` that bought while their score was valid, per vertical and tier.

    Only what was known at ``as_of`` enters the scores.  ``lift`` compares a tier with its whole vertical.
    """
    now = as_of_ts(as_of)
    known = [table.filter(F.col("created_at") < now) for table in (pings, responses)]
    buyers = sales.filter((F.col("received_at") >= now) & (F.col("received_at") < now + F.make_dt_interval(F.lit(days)))).select(
        F.col("phone").alias("_buyer")).distinct()
    tiers = lead_scores(*known, mappings, as_of).select("phone", "vertical", "tier").join(
        buyers, F.col("phone") == F.col("_buyer"), "left").groupBy("vertical", "tier").agg(
        F.count(F.lit(1)).alias("leads"), count_if(F.col("_buyer").isNotNull()).alias("buyers"))
    vertical = Window.partitionBy("vertical")
    rate, bought = F.col("buyers") / F.col("leads"), F.sum("buyers").over(vertical)
    return tiers.select("*", rate.alias("buy_rate"), F.when(bought > 0, rate / (bought / F.sum("leads").over(vertical))).alias("lift"))


def score_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return score_backtest(t.pings, t.bid_responses, t.category_mappings, accepted_postbacks(t.postbacks))
