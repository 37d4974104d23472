"""Ordered pass/fail stages evaluated as columns.

A stage is a name and a column that is true when the row fails it.  Running
the stages is a single projection: the first failing enabled stage decides
the outcome, and the trace lists the stages that ran up to and including it.
Because every check is a column computed beforehand by joins over the whole
batch, no row is ever processed one at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Stage:
    key: str
    fails: Column
    reason: Column | None = None  # why a row fails it


def run_stages(
    df: DataFrame,
    stages: Sequence[Stage],
    enabled: Mapping[str, bool] | None = None,
    success_stage: str | None = None,
    success_action: str = "enrolled",
    done_action: str = "completed",
) -> DataFrame:
    """Add ``final_action`` and ``stages_run`` (array of stage keys, in order).

    Disabled stages are skipped.  The first failing stage stops the run with
    ``rejected_<key>``.  A run that passes every stage ends with
    ``success_action`` when ``success_stage`` ran, else ``done_action``.
    """
    enabled = dict(enabled or {})
    active = [s for s in stages if enabled.get(s.key, True)]
    if not active:
        return df.withColumn("final_action", F.lit(done_action)).withColumn(
            "stages_run", F.array().cast("array<string>")
        )
    keys = F.array(*[F.lit(s.key) for s in active])
    first_fail = F.lit(None).cast("int")
    for i in reversed(range(len(active))):
        first_fail = F.when(F.coalesce(active[i].fails, F.lit(False)), F.lit(i + 1)).otherwise(first_fail)
    df = df.withColumn("_first_fail", first_fail)
    ran = F.slice(keys, F.lit(1), F.coalesce(F.col("_first_fail"), F.lit(len(active))))
    ok_action = success_action if success_stage in {s.key for s in active} else done_action
    action = F.when(
        F.col("_first_fail").isNotNull(), F.concat(F.lit("rejected_"), F.element_at(keys, F.col("_first_fail")))
    ).otherwise(F.lit(ok_action))
    return df.withColumn("final_action", action).withColumn("stages_run", ran).drop("_first_fail")


def trace_stages(
    df: DataFrame,
    stages: Sequence[Stage],
    table: DataFrame,
    success_stage: str | None = None,
    success_action: str = "enrolled",
    done_action: str = "completed",
) -> DataFrame:
    """One row per row of ``df`` and stage of ``table``, with the result and the reason of each.

    ``table`` (step_order, stage_key, enabled) decides at run time which stages
    run and in which order; it is read to the driver, as it holds a line per
    stage.  A disabled stage, and one that ``stages`` doesn't define, is
    skipped.  The first failing stage ends the trace.  Adds step_order,
    stage_key, result ('pass', 'fail', 'skip'), reason and final_action, which is
    ``success_action`` when the last passed stage is ``success_stage``.
    """
    known = {s.key: s for s in stages}
    steps = []
    for step in table.select("step_order", "stage_key", "enabled").orderBy("step_order", "stage_key").collect():
        stage = known.get(step["stage_key"])
        if stage is None or not step["enabled"]:
            result, reason = F.lit("skip"), F.lit("no such stage" if stage is None else "switched off")
        else:
            failed = F.coalesce(stage.fails, F.lit(False))
            result = F.when(failed, "fail").otherwise("pass")
            reason = F.when(failed, F.coalesce(F.lit(None) if stage.reason is None else stage.reason, F.lit("failed"))).otherwise("nothing found")
        steps.append(F.struct(F.lit(step["step_order"]).cast("int").alias("step_order"), F.lit(step["stage_key"]).alias("stage_key"),
                              result.alias("result"), reason.alias("reason")))
    empty = "array<struct<step_order: int, stage_key: string, result: string, reason: string>>"
    df = df.withColumn("_steps", F.array(*steps).cast(empty))
    ends = F.array_position(F.transform("_steps", lambda s: s["result"]), "fail").cast("int")
    df = df.withColumn("_steps", F.when(ends > 0, F.slice("_steps", F.lit(1), ends)).otherwise(F.col("_steps")))
    last = F.try_element_at("_steps", F.lit(-1))
    last_passed = F.try_element_at(F.filter("_steps", lambda s: s["result"] == "pass"), F.lit(-1))["stage_key"]
    action = F.when(last["result"] == "fail", F.concat(F.lit("rejected_"), last["stage_key"])).when(
        last_passed == F.lit(success_stage), success_action).otherwise(done_action)
    return df.withColumn("final_action", action).select(*df.drop("_steps").columns, "final_action", F.inline("_steps"))
