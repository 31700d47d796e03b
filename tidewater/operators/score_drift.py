"""Drift of model scores between the last two finished training runs of each model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import ratio
from tidewater.operators.forecast import PSI_ALERT, PSI_FLOOR, PSI_MIN_VALUES, PSI_QUANTILES
from tidewater.sources.store import written
from tidewater.sources.tables import Tables

#: Equal steps of a group's range, each ranked in its own task.
RANGE_STEPS = 1000


def last_two_runs(runs: DataFrame) -> DataFrame:
    """Per model, the last finished run and the one before it, with their reported metrics; null where missing."""
    order = Window.partitionBy("model", "status").orderBy(F.desc("trained_at"), F.desc("run_key"))
    place = F.when(F.col("status") == "finished", F.row_number().over(order))
    return runs.withColumn("place", place).groupBy("model").agg(*[
        F.max(F.when(F.col("place") == n, F.col(value))).alias(f"{side}_{name}")
        for n, side in ((1, "current"), (2, "previous")) for value, name in (("run_key", "run"), ("metric_value", "metric"))])


def exact_quantiles(values: DataFrame, group: str, value: str, quantiles: list[float]) -> DataFrame:
    """Per group, the sorted distinct quantiles of a finite column, interpolated linearly.

    Equal values are counted first.  Their ranks come from the counts of the steps before theirs and from a
    window over their own step, so no task sorts a whole group."""
    counts = values.groupBy(group, F.col(value).alias("v")).agg(F.count("*").alias("n"))
    spans = counts.groupBy(group).agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.sum("n").alias("size"))
    step = F.coalesce(F.floor(ratio(F.col("v") - F.col("lo"), F.col("hi") - F.col("lo")) * RANGE_STEPS), F.lit(0))
    stepped = counts.join(spans, group).withColumn("step", step)
    steps = stepped.groupBy(group, "step").agg(F.sum("n").alias("in_step"))
    steps = steps.withColumn("before", F.sum("in_step").over(Window.partitionBy(group).orderBy("step")) - F.col("in_step"))
    end = F.col("before") + F.sum("n").over(Window.partitionBy(group, "step").orderBy("v"))
    ranked = stepped.join(steps, [group, "step"]).withColumn("end", end).withColumn("start", F.col("end") - F.col("n"))

    def at(rank):
        return F.max(F.when((F.col("start") <= rank) & (rank < F.col("end")), F.col("v")))

    places = [(F.col("size") - 1) * q for q in quantiles]
    found = ranked.groupBy(group, "size").agg(*[
        side.alias(f"{name}{i}") for i, place in enumerate(places)
        for name, side in (("low", at(F.floor(place))), ("high", at(F.ceil(place))))])
    cuts = [F.col(f"low{i}") + (F.col(f"high{i}") - F.col(f"low{i}")) * (place - F.floor(place))
            for i, place in enumerate(places)]
    return found.select(group, F.array_sort(F.array_distinct(F.array(*cuts))).alias("cuts"))


def model_scores_drift(runs: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per model: how far its current run's scores moved from the previous run's, and its metric with them.

    The latest score of a row in a run counts; null, NaN and infinite scores do not.  The population stability
    index takes its bins from the previous run's deciles."""
    pairs = last_two_runs(runs)
    wanted = pairs.select("model", F.explode(F.array(
        F.struct(F.col("previous_run").alias("run_key"), F.lit(False).alias("is_current")),
        F.struct(F.col("current_run").alias("run_key"), F.lit(True).alias("is_current")))).alias("r")).select("model", "r.*")
    latest = (scores.join(wanted, "run_key").groupBy("model", "is_current", "score_key")
              .agg(F.max_by("score", "scored_at").alias("score"))
              .where(F.col("score").isNotNull() & ~F.isnan("score") & (F.abs("score") < float("inf"))))
    cuts = exact_quantiles(latest.where(~F.col("is_current")), "model", "score", PSI_QUANTILES)

    last = F.element_at("cuts", -1)
    inside = (F.col("score") >= F.col("cuts")[0]) & (F.col("score") <= last)
    at = F.least(F.size(F.filter("cuts", lambda c: c <= F.col("score"))), F.size("cuts") - 1)
    cells = latest.join(cuts, "model", "left").groupBy("model", F.size("cuts").alias("n_cuts"), F.when(inside, at).alias("bin")).agg(*[
        f.alias(f"{name}_{side}") for side, mine in (("previous", ~F.col("is_current")), ("current", F.col("is_current")))
        for name, f in (("n", F.count_if(mine)), ("sum", F.sum(F.when(mine, F.col("score")))))])

    def share(side: str):
        kept = F.when(F.col("bin").isNotNull(), F.col(f"n_{side}"))
        return F.greatest(F.coalesce(ratio(kept, F.sum(kept).over(Window.partitionBy("model"))), F.lit(0.0)), F.lit(PSI_FLOOR))

    cells = cells.withColumns({"e": share("previous"), "a": share("current")})
    term = F.when(F.col("bin").isNotNull(), (F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e")))
    moved = cells.groupBy("model").agg(
        F.sum("n_previous").alias("n_previous"), F.sum("n_current").alias("n_current"), F.max("n_cuts").alias("n_cuts"),
        F.sum(term).alias("index"), F.sum(F.when(F.col("bin").isNull(), F.col("n_current")).otherwise(0)).alias("outside"),
        (ratio(F.sum("sum_current"), F.sum("n_current")) - ratio(F.sum("sum_previous"), F.sum("n_previous"))).alias("mean_change"))
    enough = F.least("n_previous", "n_current") >= PSI_MIN_VALUES
    psi = F.when(enough, F.when(F.col("n_cuts") < 3, 0.0).otherwise(F.col("index")))
    return pairs.join(moved, "model", "left").select(
        "model", "previous_run", "current_run", F.coalesce("n_previous", F.lit(0)).alias("n_previous"),
        F.coalesce("n_current", F.lit(0)).alias("n_current"), psi.alias("psi"),
        F.coalesce(psi > PSI_ALERT, F.lit(False)).alias("flag"),
        F.when(F.col("n_previous") > 0, ratio("outside", "n_current")).alias("outside_share"), "mean_change",
        (F.col("current_metric") - F.col("previous_metric")).alias("metric_change"))


def model_scores_drift_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return written(model_scores_drift(t.raw("model_runs"), t.raw("model_scores")), "model_scores_drift")
