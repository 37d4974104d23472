"""The nightly rollup job: six rollups, each upserted into its table, failures isolated.

Pings and responses are joined for new days only.  Their partial results per day
(:mod:`leadframe.plans.daily_parts`) are kept in a table partitioned by day, and the
lifetime rollups are put together from all parts.  Each result is persisted once
(memory and disk), counted, merged into its current table version and committed as a
new version, so a rerun leaves the same tables (upserts are idempotent; the outcome
delta inserts nothing the second time).  A failing rollup is reported and the others run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadframe.functions.columns import as_of_ts
from leadframe.operators.merge import merge
from leadframe.plans import daily_parts, rollups
from leadframe.plans.admin import DAILY_KEY
from leadframe.plans.ingest import ingest_postbacks
from leadframe.plans.postbacks import outcome_delta
from leadframe.session import work_dir
from leadframe.settings import DEFAULT_AS_OF, LEAD_SCORE_TTL_DAYS
from leadframe.sources.sinks import PartitionedTable, VersionedTable
from leadframe.sources.tables import Tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Night:
    """What the rollups of one run are built from: pings of the days read anew, and the parts of all days."""

    tables: Tables
    as_of: str | None
    new_pings: DataFrame
    parts: PartitionedTable


@dataclass(frozen=True)
class Rollup:
    name: str
    keys: tuple[str, ...]
    build: Callable[[Night], DataFrame] | None
    null_safe: bool = False
    insert_only: bool = False


def _daily_stats(n: Night) -> DataFrame:
    return rollups.daily_stats(n.new_pings, n.tables.bid_responses, n.tables.category_mappings, n.tables.contact_history)


def _lead_scores(n: Night) -> DataFrame:
    now = as_of_ts(n.as_of)
    return daily_parts.lead_scores(n.parts.read(), n.tables.category_mappings, n.as_of).withColumn("scored_at", now).withColumn(
        "expires_at", now + F.make_dt_interval(F.lit(LEAD_SCORE_TTL_DAYS))
    )


ROLLUPS = (
    Rollup("daily_stats", tuple(DAILY_KEY), _daily_stats, null_safe=True),
    Rollup("publisher_quality", ("publisher_id", "vertical"),
           lambda n: daily_parts.publisher_quality(n.parts.read(), n.tables.category_mappings)),
    Rollup("phone_profile", ("phone",),
           lambda n: daily_parts.phone_profile(n.parts.read(), n.tables.contact_history, n.tables.sequence_triggers, n.as_of)),
    Rollup("geo_intelligence", ("zip",), lambda n: daily_parts.geo_intelligence(n.parts.read())),
    Rollup("outcome_delta", ("source", "source_key"), None, insert_only=True),
    Rollup("lead_scores", ("phone", "vertical"), _lead_scores),
)


def _upsert(table: VersionedTable, rollup: Rollup, fresh: DataFrame) -> None:
    if not table.exists():
        table.commit(fresh)
        return
    current = table.read()
    if rollup.name == "phone_profile":
        merged = merge(current, fresh, list(rollup.keys),
                       update={"zip": lambda t, s: F.coalesce(s("zip"), t("zip"))})
    else:
        merged = merge(current, fresh, list(rollup.keys), null_safe=rollup.null_safe)
    table.commit(merged)


def first_new_day(stored: list[str], as_of: str | None, days: int | None) -> str | None:
    """The first UTC day to read anew; None for all days.

    That is ``days`` before the clock, or the newest day with parts if it is earlier, as
    the night that stored it may have seen only some of its hours.
    """
    if days is None or not stored:
        return None
    wanted = datetime.fromisoformat(as_of or DEFAULT_AS_OF) - timedelta(days=days)
    return min(f"{wanted:%Y-%m-%d}", max(stored))


def run_nightly(spark: SparkSession, root: str, store: str, as_of: str | None = None,
                jobs: tuple[Rollup, ...] = ROLLUPS, days: int | None = None, parallel: bool = True) -> DataFrame:
    """Run every rollup into ``store/<name>``; returns (job, ok, rows_written) per job.

    With ``days``, only pings of the last ``days`` whole UTC days are read, and any
    days since the last run: their daily stats are upserted over the earlier rows, and
    their parts replace the earlier ones.  Choose ``days`` so that it covers how late
    pings and responses arrive.  Without it, all days are read anew.

    The rollups are independent once the parts are written, so with ``parallel`` they
    are submitted as concurrent Spark jobs from a thread pool: the cluster runs one
    rollup's small final stages while another's scan is still going.
    """
    t = Tables(spark, root)
    parts = PartitionedTable(spark, f"{store}/daily_parts", "day")
    stored = sorted(parts.manifest())
    since = first_new_day(stored, as_of, days)

    def new_pings() -> DataFrame:
        return t.pings if since is None else t.pings.filter(F.col("created_at") >= F.to_timestamp(F.lit(since)))

    try:
        fresh = daily_parts.daily_parts(rollups.joined_base(new_pings(), t.bid_responses))
        if since is None:
            parts.create(fresh)
        else:
            parts.replace(fresh, [day for day in stored if day >= since])
        usable = True
    except Exception:  # the rollups that need the parts fail one by one; the others still run
        log.exception("pings can't be joined with their responses")
        usable = False

    def run(job: Rollup) -> tuple[str, bool, int]:
        if job.build is not None and not usable:
            return job.name, False, 0
        return _run_one(spark, t, job, store, lambda: Night(t, as_of, new_pings(), parts))

    if parallel:
        with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
            results = list(pool.map(run, jobs))
    else:
        results = [run(job) for job in jobs]
    return spark.createDataFrame(results, "job string, ok boolean, rows_written bigint")


def _run_one(spark: SparkSession, t: Tables, job: Rollup, store: str, night: Callable[[], Night]) -> tuple[str, bool, int]:
    """Run one rollup into its table; a failure is reported, not raised."""
    table = VersionedTable(spark, f"{store}/{job.name}")
    fresh = None
    try:
        if job.insert_only:
            existing = table.read() if table.exists() else None
            fresh = outcome_delta(t.sequence_triggers, ingest_postbacks(t.postbacks), existing)
        else:
            fresh = job.build(night())
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        n = fresh.count()
        if job.insert_only:
            combined = fresh if not table.exists() else table.read().unionByName(fresh)
            if n or not table.exists():
                table.commit(combined)
        else:
            _upsert(table, job, fresh)
        return job.name, True, n
    except Exception:
        log.exception("rollup %s failed", job.name)
        return job.name, False, 0
    finally:
        if fresh is not None:
            fresh.unpersist()


def nightly_rollups_job(spark: SparkSession, root: str) -> DataFrame:
    return run_nightly(spark, root, work_dir(spark, "nightly"))
