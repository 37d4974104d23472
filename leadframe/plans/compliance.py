"""Audit of contacts: made to phones on the do-not-contact list, after an opt-out, or too soon after a text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.operators.asof import running_max, with_last_before
from leadframe.settings import SUPPRESSION_DAYS
from leadframe.sources.tables import Tables

CONTACT = ["contact_id", "phone", "contact_type", "contacted_at"]


def against_dnc(contacts: DataFrame, dnc: DataFrame) -> DataFrame:
    """Contacts made while an entry of the phone held, with the time of the latest such entry.

    Mostly that is the last entry made before the contact.  Where it had run out, only
    entries that outlive a later one can still hold; those few are compared one by one.
    """
    entries = dnc.filter(F.col("phone").isNotNull() & F.col("added_at").isNotNull()).select("id", "phone", "added_at", "expires_at")
    holds = F.col("last.expires_at").isNull() | (F.col("last.expires_at") > F.col("contacted_at"))
    found = with_last_before(contacts, entries, "phone", "contacted_at", "added_at", ["id"], ["expires_at"]).filter(F.col("last").isNotNull())

    never = F.lit((1 << 63) - 1)
    entries = entries.withColumn("_end", F.coalesce(F.unix_micros("expires_at"), never)).withColumn("_sooner", -F.col("_end"))
    entries = running_max(entries, ["phone"], "added_at", [F.desc("added_at"), F.desc("id")], "_sooner", "_first_end", inclusive=False, descending=True)
    outliving = entries.filter(F.col("_end") > -F.col("_first_end")).select(F.col("phone").alias("_phone"), "added_at", "_end")
    still = (F.col("phone") == F.col("_phone")) & (F.col("added_at") <= F.col("contacted_at")) & (F.col("_end") > F.unix_micros("contacted_at"))
    older = found.filter(~holds).join(outliving, still).groupBy(*CONTACT).agg(F.max("added_at").alias("since"))
    return found.filter(holds).select(*CONTACT, F.col("last.added_at").alias("since")).unionByName(older)


def after_opt_out(contacts: DataFrame, list_contacts: DataFrame, messages: DataFrame) -> DataFrame:
    """Contacts to phones that had opted out of any list or channel, with the time of the last opt-out before them."""
    answers = messages.filter(F.col("status") == "opted_out").select("phone", F.col("responded_at").alias("opted_out_at"))
    opt_outs = list_contacts.select("phone", "opted_out_at").unionByName(answers).dropna()
    found = with_last_before(contacts, opt_outs, "phone", "contacted_at", "opted_out_at", [], [])
    return found.filter(F.col("last").isNotNull()).select(*CONTACT, F.col("last.opted_out_at").alias("since"))


def too_soon(contacts: DataFrame, days: int = SUPPRESSION_DAYS) -> DataFrame:
    """Texts at most ``days`` after an earlier text to the phone, with the time of the last one before them."""
    texts = contacts.filter(F.col("contact_type") == "sms")
    texts = running_max(texts, ["phone"], "contacted_at", ["contacted_at", "contact_id"], "contacted_at", "since", inclusive=False)
    return texts.filter(F.unix_micros("contacted_at") - F.unix_micros("since") <= days * 86_400_000_000).select(*CONTACT, "since")


def contact_breaches(contacts: DataFrame, dnc: DataFrame, list_contacts: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per contact and rule that it broke: 'dnc', 'opted_out' or 'too_soon'; contacts without a phone break none."""
    contacts = contacts.filter(F.col("phone").isNotNull()).select(F.col("id").alias("contact_id"), *CONTACT[1:])
    rules = {"dnc": against_dnc(contacts, dnc), "opted_out": after_opt_out(contacts, list_contacts, messages), "too_soon": too_soon(contacts)}
    first, *others = (broken.select("contact_id", F.lit(rule).alias("rule"), *CONTACT[1:], "since") for rule, broken in rules.items())
    for broken in others:
        first = first.unionByName(broken)
    return first


def contact_breaches_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return contact_breaches(t.contact_history, t.dnc_list, t.list_contacts, t.messages)
