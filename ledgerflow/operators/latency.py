"""Request-latency analytics of load-test exports: per-run summaries and per-stage profiles.

Quantiles use the linear interpolation between closest ranks: for sorted values
v[0..n-1] the p-quantile sits at rank (n-1)p.  The approximate profile looks the
neighbouring ranks up on a fixed grid of approximate quantiles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from ledgerflow.operators.quantiles import exact_quantiles

SETUP_GROUP = "::setup"


@dataclass(frozen=True)
class Stage:
    number: int
    label: str
    lo_seconds: float
    hi_seconds: float | None
    nominal_seconds: float


# The load profile's ramp stages: half-open [lo, hi) on seconds since the run's first point.
DEFAULT_STAGES = (
    Stage(1, "Ramp 50->500 TPS", 0.0, 15.0, 15.0),
    Stage(2, "Ramp 500->1000 TPS", 15.0, 45.0, 30.0),
    Stage(3, "Ramp 1000->2000 TPS", 45.0, 75.0, 30.0),
    Stage(4, "Ramp-down 2000->0 TPS", 75.0, None, 15.0),
)
QUANTILES = (0.5, 0.95, 0.99)
# Steps of the approximate profile's quantile grid, and the accuracy of each of its values.
GRID_STEPS = 1000
APPROX_ACCURACY = 10000


def _not_setup(tags: Column) -> Column:
    group = tags.getItem("group")
    return group.isNull() | (group != SETUP_GROUP)


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def run_starts(points: DataFrame) -> DataFrame:
    """export_file -> start: earliest kept request-duration time (one row per run)."""
    return latency_base(points).groupBy("export_file").agg(F.min("time").alias("start"))


def latency_base(points: DataFrame) -> DataFrame:
    kept = points.filter((F.col("type") == "Point") & (F.col("metric") == "http_req_duration")
                         & F.col("data.time").isNotNull() & F.col("data.value").isNotNull()
                         & _not_setup(F.col("data.tags")))
    return kept.select("export_file", F.col("data.time").alias("time"),
                       F.col("data.value").alias("duration_ms"),
                       F.col("data.tags").getItem("status").alias("status"))


def latency_points(points: DataFrame) -> DataFrame:
    """Request-duration points with seconds since their run's first point.

    The per-run start is an aggregate joined back (not a window per run), so a
    huge run is not gathered into one task.
    """
    return with_elapsed(latency_base(points))


def with_elapsed(base: DataFrame) -> DataFrame:
    starts = base.groupBy("export_file").agg(F.min("time").alias("_start"))
    return (base.join(starts, "export_file")
            .withColumn("elapsed_s", _seconds_between(F.col("time"), F.col("_start")))
            .drop("_start"))


def stage_of(elapsed: Column, stages=DEFAULT_STAGES) -> Column:
    expr = None
    for s in stages:
        cond = elapsed >= s.lo_seconds
        if s.hi_seconds is not None:
            cond = cond & (elapsed < s.hi_seconds)
        expr = F.when(cond, F.lit(s.number)) if expr is None else expr.when(cond, F.lit(s.number))
    return expr


def _stage_grid(files: DataFrame, stages) -> DataFrame:
    """Every file with every stage, built by exploding a literal array (no join)."""
    lit_stages = F.array(*[F.struct(F.lit(s.number).alias("stage"), F.lit(s.label).alias("label"),
                                    F.lit(float(s.nominal_seconds)).alias("nominal")) for s in stages])
    return files.select("export_file", F.explode(lit_stages).alias("_s")).select(
        "export_file", "_s.stage", "_s.label", "_s.nominal")


def _staged(lat: DataFrame, stages) -> DataFrame:
    return lat.withColumn("stage", stage_of(F.col("elapsed_s"), stages)).filter(F.col("stage").isNotNull())


def _profile(lat: DataFrame, stages, measured: DataFrame) -> DataFrame:
    """Every run with every stage; ``measured`` has requests and quantiles of the stages with points."""
    grid = _stage_grid(lat.select("export_file").distinct(), stages)
    out = grid.join(measured, ["export_file", "stage"], "left")
    requests = F.coalesce(F.col("requests"), F.lit(0)).cast("long")
    return out.select("export_file", "stage", "label", requests.alias("requests"),
                      (requests / F.col("nominal")).alias("rate"),
                      *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("p50", "p95", "p99"))])


def stage_latency_profile(lat: DataFrame, stages=DEFAULT_STAGES) -> DataFrame:
    """Per run and stage: requests, rate over the nominal length, exact p50/p95/p99."""
    staged, keys = _staged(lat, stages), ["export_file", "stage"]
    requests = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"))
    return _profile(lat, stages, requests.join(exact_quantiles(staged, keys, "duration_ms", list(QUANTILES)), keys))


def stage_latency_profile_approx(lat: DataFrame, stages=DEFAULT_STAGES, steps: int = GRID_STEPS) -> DataFrame:
    """As ``stage_latency_profile`` in one pass with bounded memory, from a grid of quantiles per run and stage.

    The rank error is at most half a step of the grid and 1/APPROX_ACCURACY of the stage's points. In a
    stage with fewer points than steps every point is on the grid, so the quantiles are exact.
    """
    last = F.col("requests") - 1

    def value_at(rank: Column) -> Column:
        return F.get("_grid", F.round((rank + 0.5) / F.col("requests") * steps).cast("int"))

    def interpolated(q: float) -> Column:
        rank = last * F.lit(q)
        part = rank - F.floor(rank)
        return (1 - part) * value_at(F.floor(rank)) + part * value_at(F.ceil(rank))

    measured = _staged(lat, stages).groupBy("export_file", "stage").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("duration_ms", [i / steps for i in range(steps + 1)], APPROX_ACCURACY).alias("_grid"))
    return _profile(lat, stages, measured.select("export_file", "stage", "requests",
                                                 F.array(*[interpolated(q) for q in QUANTILES]).alias("quantiles")))


def run_summary(lat: DataFrame, p99_limit_ms: float = 500.0, failure_limit: float = 0.01) -> DataFrame:
    """Per run: count, rate, latency distribution, failure rate and the pass thresholds."""
    agg = lat.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("requests"), F.min("time").alias("_t0"), F.max("time").alias("_t1"),
        F.min("duration_ms").alias("min"), F.avg("duration_ms").alias("avg"),
        F.max("duration_ms").alias("max"),
        F.avg(F.when(F.coalesce(F.col("status") == "200", F.lit(False)), 0.0).otherwise(1.0)).alias("failure_rate"))
    duration = _seconds_between(F.col("_t1"), F.col("_t0"))
    quantiles = exact_quantiles(lat, ["export_file"], "duration_ms", [0.5, 0.9, 0.95, 0.99])
    return (agg.join(quantiles.withColumnRenamed("quantiles", "_q"), "export_file").withColumn("duration_s", duration)
            .select("export_file", "requests", "duration_s",
                    F.when(F.col("duration_s") > 0, F.col("requests") / F.col("duration_s")).alias("rate"),
                    "min", F.col("_q")[0].alias("med"), "avg", F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p95"), F.col("_q")[3].alias("p99"), "max", "failure_rate")
            .withColumn("passed", (F.col("p99") < p99_limit_ms) & (F.col("failure_rate") < failure_limit)))


def stage_outcome_mix(points: DataFrame, stages=DEFAULT_STAGES) -> DataFrame:
    """Per run, stage and recorded outcome: number of outcome points."""
    starts = run_starts(points)
    outcomes = points.filter((F.col("type") == "Point") & (F.col("metric") == "payment_outcomes")
                             & F.col("data.time").isNotNull() & _not_setup(F.col("data.tags")))
    staged = (outcomes.join(starts, "export_file")
              .withColumn("_e", _seconds_between(F.col("data.time"), F.col("start")))
              .withColumn("stage", stage_of(F.col("_e"), stages))
              .filter(F.col("stage").isNotNull()))
    return staged.groupBy("export_file", "stage", F.col("data.tags").getItem("outcome").alias("outcome")).agg(
        F.count(F.lit(1)).alias("points"))
