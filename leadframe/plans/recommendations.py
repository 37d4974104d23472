"""Next follow-up steps of each lead, from how phones of its campaign responded on each channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.functions.columns import count_if, days_before
from leadframe.operators.latest import latest_by
from leadframe.plans.postbacks import active_dnc
from leadframe.settings import SUPPRESSION_DAYS
from leadframe.sources.store import TableStore, new_store


def channel_steps(messages: DataFrame) -> DataFrame:
    """Per campaign the channels it was sent on, best response rate first (``steps``: channel and response_rate)."""
    sent = messages.filter((F.col("direction") == "outbound") & F.col("sent_at").isNotNull())
    rates = sent.groupBy("campaign", "channel").agg(
        (count_if(F.col("status") == "responded") / F.count(F.lit(1))).alias("response_rate"))
    best_first = F.sort_array(F.collect_list(F.struct((-F.col("response_rate")).alias("order"), "channel", "response_rate")))
    return rates.groupBy(F.col("campaign").alias("_campaign")).agg(best_first.alias("steps"))


def sequence_recommendations(leads: DataFrame, messages: DataFrame, contacts: DataFrame, dnc: DataFrame, list_contacts: DataFrame,
                             as_of: str | None = None, days: int = SUPPRESSION_DAYS) -> DataFrame:
    """One row per phone and step, for the phone's latest lead.

    Phones texted within ``days`` get no 'sms' step.  Phones that must not be contacted, or
    have no channel left, get the single step 'hold'.
    """
    latest = latest_by(leads, ["phone"], ["created_at", "id"], ["campaign"])
    texted = contacts.filter((F.col("contact_type") == "sms") & (F.col("contacted_at") >= days_before(as_of, days)))
    held = active_dnc(dnc, as_of).select("phone").unionByName(list_contacts.filter(F.col("enroll_status") == "opted_out").select("phone"))
    flagged = latest.join(channel_steps(messages), F.col("campaign") == F.col("_campaign"), "left")
    for name, phones in (("_texted", texted), ("_held", held)):
        flagged = flagged.join(phones.select("phone").distinct().withColumn(name, F.lit(True)), "phone", "left")
    allowed = F.when(F.col("_held").isNull(), F.when(
        F.col("_texted"), F.filter("steps", lambda step: step["channel"] != "sms")).otherwise(F.col("steps")))
    steps = flagged.select("phone", F.col("id").alias("mts_id"), "campaign", F.posexplode_outer(allowed).alias("position", "step"))
    action = F.when(F.col("step").isNull(), "hold").when(F.col("step.channel") == "call", "ringba_direct").otherwise("campaignkit_trigger")
    return steps.select("phone", (F.coalesce("position", F.lit(0)) + 1).alias("step_number"), "mts_id", "campaign",
                        "step.channel", action.alias("action"), "step.response_rate")


def record_recommendations(store: TableStore, as_of: str | None = None) -> DataFrame:
    """Write the table sequence_recommendations anew; returns it."""
    tables = (store.read(name) for name in ("mid_term", "messages", "contact_history", "dnc_list", "list_contacts"))
    return store.commit(replaced={"sequence_recommendations": sequence_recommendations(*tables, as_of=as_of)})["sequence_recommendations"]


def sequence_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    return record_recommendations(new_store(spark, root, "recommendations"))
