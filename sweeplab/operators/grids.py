"""Experiment grids: declared axes expanded into configurations and planned trials.

An axis row stands for start, start+step, ... strictly below stop, and for
nothing when step <= 0 or stop <= start.  The reference sweeps were nested
loops; here every grid is a table built with joins on ``experiment_id``, so
each experiment's combinations are produced where its rows live.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sweeplab.functions.columns import SETTING_KEYS, norm_scheduler, scheduler_rank

AXIS_NAMES = ("partitions", "parallelism", "shuffle_partitions")


def axis_is_empty() -> F.Column:
    return (F.col("step") <= 0) | (F.col("stop") <= F.col("start"))


def axis_value_array() -> F.Column:
    """Values of an axis row as an array (empty for an empty axis)."""
    return F.when(axis_is_empty(), F.array().cast("array<int>")).otherwise(
        F.sequence(F.col("start"), F.col("stop") - 1, F.col("step")))


def axis_values(axes: DataFrame) -> DataFrame:
    """One row per axis row and value: experiment_id, scheduler, axis, value, idx."""
    return axes.select("experiment_id", "scheduler", "axis",
                       F.posexplode(axis_value_array()).alias("idx", "value")) \
        .select("experiment_id", "scheduler", "axis", F.col("value").cast("int"),
                F.col("idx").cast("int"))


def experiment_schedulers(experiments: DataFrame, distinct: bool = True) -> DataFrame:
    """(experiment_id, scheduler) from each experiment's schedulers list, trimmed and upper-cased.

    Without ``distinct`` every list entry is kept, with its list position as ``__slot``.
    """
    rows = experiments.select("experiment_id", F.posexplode("schedulers").alias("__slot", "scheduler")) \
        .select("experiment_id", "__slot", norm_scheduler("scheduler").alias("scheduler"))
    return rows.select("experiment_id", "scheduler").distinct() if distinct else rows


def _combine(p: DataFrame, d: DataFrame, s: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every combination of three value lists per key (an equi-join on the keys)."""
    return (p.withColumnRenamed("value", "partitions")
            .join(d.withColumnRenamed("value", "parallelism"), list(keys))
            .join(s.withColumnRenamed("value", "shuffle_partitions"), list(keys)))


def full_grid(experiments: DataFrame, axes: DataFrame) -> DataFrame:
    """All combinations of the shared partitions/parallelism/shuffle axes per 'full' experiment."""
    exps = experiments.where(F.col("grid") == "full").select("experiment_id", "schedulers")
    values = (axis_values(axes.where(F.col("scheduler").isNull()))
              .join(exps.select("experiment_id"), "experiment_id", "left_semi")
              .select("experiment_id", "axis", "value").distinct())
    lists = [values.where(F.col("axis") == a).select("experiment_id", "value") for a in AXIS_NAMES]
    combos = _combine(*lists, keys=["experiment_id"])
    return (experiment_schedulers(exps).join(combos, "experiment_id")
            .select("experiment_id", "scheduler", *SETTING_KEYS))


def tied_grid(experiments: DataFrame, axes: DataFrame) -> DataFrame:
    """One value copied into all three settings, once per scheduler, per 'tied' experiment."""
    exps = experiments.where(F.col("grid") == "tied").select("experiment_id", "schedulers")
    values = (axis_values(axes.where(F.col("axis") == "tied"))
              .join(exps.select("experiment_id"), "experiment_id", "left_semi")
              .select("experiment_id", "value").distinct())
    return (experiment_schedulers(exps).join(values, "experiment_id")
            .select("experiment_id", "scheduler", *[F.col("value").alias(k) for k in SETTING_KEYS]))


def _scoped_axis_rows(experiments: DataFrame, axes: DataFrame, distinct_schedulers: bool) -> DataFrame:
    """Axis rows that apply to each (experiment, scheduler).

    A row whose scheduler matches (trimmed, case-insensitive) applies to that
    scheduler only and replaces the shared rows (null scheduler) of the same
    axis name; shared rows apply to every scheduler lacking such a row.
    """
    scheds = experiment_schedulers(experiments, distinct=distinct_schedulers)
    rows = axes.select("experiment_id", norm_scheduler("scheduler").alias("__scope"), "axis",
                       "start", "stop", "step")
    scoped = (rows.where(F.col("__scope").isNotNull()).join(scheds, "experiment_id")
              .where(F.col("__scope") == F.col("scheduler")))
    shared = rows.where(F.col("__scope").isNull()).join(scheds, "experiment_id")
    sched_keys = ["experiment_id", "scheduler"] + (["__slot"] if not distinct_schedulers else [])
    overridden = scoped.select(*sched_keys, "axis").distinct()
    shared = shared.join(overridden, [*sched_keys, "axis"], "left_anti")
    cols = [*sched_keys, "axis", "start", "stop", "step"]
    return scoped.select(*cols).unionByName(shared.select(*cols))


def concat_sweeps(experiments: DataFrame, axes: DataFrame) -> DataFrame:
    """Each scheduler's own sweep of an 'uneven' experiment, labelled and appended.

    Nothing is merged: repeated axis rows give repeated output rows.
    """
    exps = experiments.where(F.col("grid") == "uneven").select("experiment_id", "schedulers")
    rows = _scoped_axis_rows(exps, axes.join(exps.select("experiment_id"), "experiment_id", "left_semi"),
                             distinct_schedulers=False)
    keys = ["experiment_id", "scheduler", "__slot"]
    values = rows.select(*keys, "axis", F.explode(axis_value_array()).alias("value"))
    lists = [values.where(F.col("axis") == a).select(*keys, "value") for a in AXIS_NAMES]
    return _combine(*lists, keys=keys).select("experiment_id", "scheduler", *SETTING_KEYS)


def resolved_axes(experiments: DataFrame, axes: DataFrame) -> DataFrame:
    """Per (experiment, scheduler): which axis names apply and the union of their values.

    A row whose scheduler matches (trimmed, case-insensitive) applies to that
    scheduler only and replaces the shared rows (null scheduler) of the same
    axis name.  One join of axis rows with schedulers and one aggregation
    produce, for each axis name ``a``, ``has_<a>`` (some row applies, even an
    empty one) and ``<a>_values`` (sorted distinct values).  Schedulers with
    no axis row at all are kept with nothing applying.
    """
    scheds = experiment_schedulers(experiments)
    rows = axes.select("experiment_id", norm_scheduler("scheduler").alias("__scope"), "axis",
                       axis_value_array().alias("__vals"))
    j = rows.join(scheds, "experiment_id").where(
        F.col("__scope").isNull() | (F.col("__scope") == F.col("scheduler")))
    scoped = F.col("__scope").isNotNull()
    aggs = []
    for a in (*AXIS_NAMES, "tied"):
        is_a = F.col("axis") == a
        aggs += [F.max(is_a & scoped).alias(f"__scoped_{a}"), F.max(is_a).alias(f"has_{a}"),
                 F.flatten(F.collect_list(F.when(is_a & scoped, F.col("__vals")))).alias(f"__sv_{a}"),
                 F.flatten(F.collect_list(F.when(is_a & ~scoped, F.col("__vals")))).alias(f"__hv_{a}")]
    per = j.groupBy("experiment_id", "scheduler").agg(*aggs)
    cols = []
    for a in (*AXIS_NAMES, "tied"):
        chosen = F.when(F.col(f"__scoped_{a}"), F.col(f"__sv_{a}")).otherwise(F.col(f"__hv_{a}"))
        cols += [F.coalesce(F.col(f"has_{a}"), F.lit(False)).alias(f"has_{a}"),
                 F.coalesce(F.array_sort(F.array_distinct(chosen)), F.array().cast("array<int>"))
                 .alias(f"{a}_values")]
    return scheds.join(per, ["experiment_id", "scheduler"], "left").select("experiment_id", "scheduler", *cols)


def plan_configurations(experiments: DataFrame, axes: DataFrame) -> DataFrame:
    """Distinct configurations each experiment plans, with its iteration count ``k``.

    A 'tied' axis gives partitions = parallelism = shuffle_partitions; otherwise
    every combination of the three axes.  Repeated axis rows give the union of
    their values; a missing or empty axis gives no configuration.  The
    combinations are generated by chained explodes of each (experiment,
    scheduler)'s value lists, so no join multiplies rows.
    """
    res = resolved_axes(experiments.select("experiment_id", "schedulers"), axes)
    keys = ["experiment_id", "scheduler"]
    tied = (res.where("has_tied").select(*keys, F.explode("tied_values").alias("v"))
            .select(*keys, *[F.col("v").alias(k) for k in SETTING_KEYS]))
    combos = (res.where(~F.col("has_tied"))
              .select(*keys, "parallelism_values", "shuffle_partitions_values",
                      F.explode("partitions_values").alias("partitions"))
              .select(*keys, "partitions", "shuffle_partitions_values",
                      F.explode("parallelism_values").alias("parallelism"))
              .select(*keys, "partitions", "parallelism",
                      F.explode("shuffle_partitions_values").alias("shuffle_partitions")))
    configs = tied.unionByName(combos)
    return configs.join(experiments.select("experiment_id", F.col("iterations").alias("k")), "experiment_id")


def repeat_trials(configs: DataFrame, k_col: str = "k", keep_single: bool = False,
                  iterations: int | None = None) -> DataFrame:
    """Numbered trials 1..k per configuration.

    k is the column ``k_col``, or the fixed count ``iterations`` when given.
    With ``keep_single`` a null k gives one trial with a null iteration;
    otherwise configurations with null k are left out.  A k below 1 is an error.
    """
    if iterations is not None:
        if iterations < 1:
            raise ValueError("iterations must be at least 1")
        configs = configs.withColumn(k_col, F.lit(iterations))
    k = F.col(k_col)
    checked = F.when(k < 1, F.raise_error(F.lit("iterations must be at least 1"))).otherwise(k)
    iterations = F.sequence(F.lit(1), checked)
    if keep_single:
        iterations = F.when(k.isNull(), F.array(F.lit(None).cast("int"))).otherwise(iterations)
        src = configs
    else:
        src = configs.where(k.isNotNull())
    exploded = src.withColumn("iteration", F.explode(iterations))
    return exploded.withColumn("iteration", F.col("iteration").cast("int")).drop(k_col)


def numbered_trials(trials: DataFrame, **totals: Column) -> DataFrame:
    """Each experiment's trials numbered ``seq`` in sweep order, with ``totals`` over all of them.

    A plain window numbers each experiment's trials: a grid's size is declared
    by its axes and does not grow with the data.
    """
    order = [*[F.col(k).asc() for k in SETTING_KEYS], scheduler_rank("scheduler").asc(),
             F.col("scheduler").asc_nulls_last(), F.col("iteration").asc_nulls_first()]
    in_order = Window.partitionBy("experiment_id").orderBy(*order)
    every = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return trials.select("*", F.row_number().over(in_order).cast("bigint").alias("seq"),
                         *[total.over(every).alias(name) for name, total in totals.items()])


def trial_plan(experiments: DataFrame, axes: DataFrame, numbered: bool = True) -> DataFrame:
    """Planned trials of every non-soak experiment, numbered ``seq`` in sweep order."""
    exps = experiments.where(F.col("grid") != "soak")
    ax = axes.join(exps.select("experiment_id"), "experiment_id", "left_semi")
    trials = repeat_trials(plan_configurations(exps, ax), keep_single=True)
    return numbered_trials(trials) if numbered else trials


def literal_axes_grid(schedulers: DataFrame, partitions: Sequence[int], parallelism: Sequence[int],
                      shuffle_partitions: Sequence[int]) -> DataFrame:
    """The reference sweep grid from literal axis lists, numbered in nested-loop order.

    ``schedulers`` has one row per loop entry with columns (scheduler, slot),
    slot being the 0-based loop position.  Each axis list is exploded with its
    position, and seq follows from the positions arithmetically: partitions
    outermost, then parallelism, then shuffle partitions, then scheduler.
    """
    lists = [("partitions", partitions), ("parallelism", parallelism),
             ("shuffle_partitions", shuffle_partitions)]
    n_sched = schedulers.select(F.count(F.lit(1))).scalar()
    grid = schedulers
    for name, values in lists:
        literal = F.array(*[F.lit(int(v)) for v in values]) if values else F.array().cast("array<int>")
        grid = grid.select("*", F.posexplode(literal).alias(f"__{name}_i", name))
    sizes = [len(v) for _, v in lists]
    position = ((F.col("__partitions_i") * sizes[1] + F.col("__parallelism_i")) * sizes[2]
                + F.col("__shuffle_partitions_i")) * n_sched + F.col("slot") + 1
    return grid.select("scheduler", *[F.col(k).cast("int") for k in SETTING_KEYS],
                       position.cast("bigint").alias("seq"))
