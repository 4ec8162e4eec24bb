"""Model governance over the registry tables.

The registry is three append-only tables: tracked runs, model versions per
site and the moves of each site's ``champion`` alias.  The serving model is
the version the alias points at, not the newest.  All of these are small
joins and per-site top-k windows; the as-of lookup of the champion at a
scoring time is a sort of events and scores together per site, so no range
join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gaugewise.functions.columns import is_finite, round_binary

CHAMPION = "champion"
GATE_TOLERANCE = 0.02


def versions_once(versions: DataFrame) -> DataFrame:
    """One row per site and version; repeated rows are exact copies."""
    return versions.dropDuplicates(["site_id", "version"])


def resolve_champion(alias_events: DataFrame, versions: DataFrame) -> DataFrame:
    """Each site's serving version: the latest ``champion`` alias event wins.

    Ties on time go to the greater event id.  Sites without a champion give no
    row, and forecasting for them is refused.
    """
    ev = alias_events.where(F.col("alias") == CHAMPION)
    latest = ev.groupBy("site_id").agg(F.max(F.struct("at", "event_id", "version")).alias("e")) \
        .select("site_id", F.col("e.version").alias("version"))
    v = versions_once(versions)
    newest = v.groupBy("site_id").agg(F.max("version").alias("newest"))
    return (latest.join(v.select("site_id", "version", "run_id", "registered_at"), ["site_id", "version"], "left")
            .join(newest, "site_id", "left")
            .select("site_id", "version", "run_id", "registered_at",
                    F.coalesce(F.col("version") == F.col("newest"), F.lit(False)).alias("is_newest")))


def age_days(later: F.Column, earlier: F.Column) -> F.Column:
    """Fractional days between two instants."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / 86_400_000_000.0


def model_age(champions: DataFrame, runs: DataFrame, at: F.Column) -> DataFrame:
    """Age in days of each site's serving model at ``at``; NULL if its run is unknown."""
    r = runs.select("run_id", "started_at")
    return (champions.join(r, "run_id", "left")
            .select("site_id", "version", "run_id", age_days(at, F.col("started_at")).alias("model_age_days")))


def model_age_at(ticks: DataFrame, alias_events: DataFrame, versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Age in days of the model that served each tick (``site_id``, ``at``); NULL without a known run.

    Alias moves and ticks are interleaved by time, and the last move is carried
    forward, so no range join is needed.
    """
    moves = alias_events.where(F.col("alias") == CHAMPION).select(
        "site_id", "at", F.lit(0).alias("kind"), "event_id", F.struct("version").alias("move"))
    so_far = Window.partitionBy("site_id").orderBy("at", "kind", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    served = moves.unionByName(ticks.select("site_id", "at", F.lit(1).alias("kind")), allowMissingColumns=True) \
        .withColumn("move", F.last("move", ignorenulls=True).over(so_far)).where("kind = 1") \
        .select("site_id", "at", "move.version")
    started = versions_once(versions).select("site_id", "version", "run_id").join(
        runs.groupBy("run_id").agg(F.max("started_at").alias("started_at")), "run_id").drop("run_id")
    return served.join(started, ["site_id", "version"], "left").select(
        "site_id", "at", round_binary(age_days(F.col("at"), F.col("started_at")), 2).alias("model_age_days"))


def system_health(merged_scores: DataFrame, ages: DataFrame, start: str, end: str,
                  duration_s: float) -> DataFrame:
    """Health of a scoring pass: rows, duration, throughput, non-finite predictions, age."""
    rows = merged_scores.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    dur = F.lit(round(float(duration_s), 3))
    agg = rows.groupBy("site_id").agg(F.count("*").alias("rows_scored"),
                                      F.count_if(~is_finite("prediction")).alias("nonfinite_predictions"))
    return (agg.join(ages.select("site_id", "model_age_days"), "site_id", "left")
            .select("site_id", "rows_scored", dur.alias("duration_s"),
                    F.when(dur != 0, round_binary(F.try_divide(F.col("rows_scored"), dur), 1)).alias("rows_per_s"),
                    "nonfinite_predictions", round_binary("model_age_days", 2).alias("model_age_days")))


def _fmt(x: F.Column) -> F.Column:
    return F.format_string("%+.4f", x)


def gate_verdict(c: F.Column, h: F.Column, has_champion: F.Column,
                 tolerance: float = GATE_TOLERANCE) -> tuple[F.Column, F.Column, F.Column]:
    """(promote, reason, margin) of a candidate score ``c`` against a champion score ``h``.

    In order: a non-finite candidate is rejected; with no champion it is
    promoted; with an unmeasurable champion it is promoted; otherwise it is
    promoted when ``c - h >= -tolerance``, compared as doubles.
    """
    margin = c - h
    last_rule = is_finite(c) & has_champion & is_finite(h)
    promote = (F.when(~is_finite(c), False).when(~has_champion, True).when(~is_finite(h), True)
               .otherwise(margin >= -tolerance))
    verb = F.when(margin >= 0, "beats").when(margin >= -tolerance, "is within tolerance of").otherwise("loses to")
    reason = (F.when(~is_finite(c), F.lit("candidate pi is not finite"))
              .when(~has_champion, F.lit("no champion yet - first model is promoted by default"))
              .when(~is_finite(h), F.lit("champion pi is not measurable on this window"))
              .otherwise(F.format_string("candidate pi %s %s champion %s (margin %s, tolerance %s)",
                                         _fmt(c), verb, _fmt(h), _fmt(margin), F.lit(f"{tolerance:g}"))))
    return promote, reason, F.when(last_rule, margin)


def promotion_gate(versions: DataFrame, runs: DataFrame, alias_events: DataFrame,
                   tolerance: float = GATE_TOLERANCE) -> DataFrame:
    """Gate every ungated candidate against its site's champion by hold-out PI.

    The champion's score on the same hold-out is recorded on the candidate's
    run; a champion exists when the site's alias moved before the candidate
    was registered.
    """
    cand = versions_once(versions).where(F.col("promoted").isNull()) \
        .select("site_id", "version", "run_id", "registered_at")
    m = runs.select("run_id", F.try_element_at("metrics", F.lit("test_pi")).alias("c"),
                    F.try_element_at("metrics", F.lit("champion_test_pi")).alias("h"))
    first_event = alias_events.groupBy("site_id").agg(F.min("at").alias("first_at"))
    j = cand.join(m, "run_id", "left").join(first_event, "site_id", "left")
    has_champion = F.coalesce(F.col("first_at") < F.col("registered_at"), F.lit(False))
    promote, reason, margin = gate_verdict(F.col("c"), F.col("h"), has_champion, tolerance)
    return j.select("site_id", "version", F.col("c").alias("candidate_pi"), F.col("h").alias("champion_pi"),
                    margin.alias("margin"), promote.alias("promote"), reason.alias("reason"))


def record_gate(versions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Versions with the gate's verdict and reason filled in for gated candidates."""
    v = versions_once(versions)
    g = verdicts.select("site_id", "version", F.col("promote").alias("_p"), F.col("reason").alias("_r"))
    return (v.join(g, ["site_id", "version"], "left")
            .select("site_id", "version", "run_id", "registered_at",
                    F.coalesce("promoted", "_p").alias("promoted"), F.coalesce("reason", "_r").alias("reason")))


def alias_moves(alias_events: DataFrame, moves: DataFrame, action: str) -> DataFrame:
    """New ``champion`` alias events for ``moves`` (site_id, version, at), ids after the last."""
    base = alias_events.agg(F.coalesce(F.max("event_id"), F.lit(0)).alias("base"))
    seq = F.row_number().over(Window.orderBy("site_id", "version"))
    return (moves.crossJoin(base).select(
        (F.col("base") + seq).cast("bigint").alias("event_id"), "site_id", F.lit(CHAMPION).alias("alias"),
        F.col("version").cast("int"), F.lit(action).alias("action"), F.col("at").cast("timestamp")))


def rollback_targets(versions: DataFrame, champions: DataFrame) -> DataFrame:
    """The version a rollback would move each site's alias to.

    The greatest gate-passed version below the current champion (or the
    greatest passed one when there is no champion).  ``ok`` is false when there
    is none, and the site keeps its champion.
    """
    v = versions_once(versions).select("site_id", "version", "promoted")
    cur = champions.select("site_id", F.col("version").alias("current_version"))
    j = v.join(cur, "site_id", "left")
    eligible = F.coalesce(F.col("promoted"), F.lit(False)) & (
        F.col("current_version").isNull() | (F.col("version") < F.col("current_version")))
    out = j.groupBy("site_id").agg(F.first("current_version").alias("current_version"),
                                   F.max(F.when(eligible, F.col("version"))).alias("rollback_to"))
    return out.select("site_id", F.col("current_version").cast("int"), F.col("rollback_to").cast("int"),
                      F.col("rollback_to").isNotNull().alias("ok"))


def version_history(versions: DataFrame, runs: DataFrame, champions: DataFrame, limit: int = 10) -> DataFrame:
    """Each site's newest versions with champion flag, short run id and hold-out scores."""
    v = versions_once(versions)
    rank = F.row_number().over(Window.partitionBy("site_id").orderBy(F.desc("version")))
    top = v.withColumn("rank", rank).where(F.col("rank") <= limit)
    m = runs.select("run_id", F.try_element_at("metrics", F.lit("test_pi")).alias("pi"),
                    F.try_element_at("metrics", F.lit("test_rmse")).alias("rmse"))
    ch = champions.select("site_id", F.col("version").alias("_champ"))
    return (top.join(m, "run_id", "left").join(ch, "site_id", "left")
            .select("site_id", F.col("rank").cast("int"), "version",
                    F.coalesce(F.col("version") == F.col("_champ"), F.lit(False)).alias("champion"),
                    F.substring("run_id", 1, 8).alias("run_id_short"), "pi", "rmse", "promoted", "reason"))


def champion_timeline(alias_events: DataFrame, versions: DataFrame) -> DataFrame:
    """Which version held each site's champion alias over time."""
    ev = alias_events.where(F.col("alias") == CHAMPION)
    nxt = F.lead("at").over(Window.partitionBy("site_id").orderBy("at", "event_id"))
    v = versions_once(versions).select("site_id", "version", "run_id")
    return (ev.select("site_id", "event_id", F.col("at").alias("valid_from"), nxt.alias("valid_to"),
                      "version", "action")
            .join(v, ["site_id", "version"], "left")
            .select("site_id", "event_id", "valid_from", "valid_to", "version", "action", "run_id"))


def score_provenance(merged_scores: DataFrame, alias_events: DataFrame, versions: DataFrame) -> DataFrame:
    """For every stored score, the champion at its scoring time and whether it scored it.

    An as-of lookup written as one sort per site: alias events and scores are
    interleaved by time (events first on equal times, then by event id), and
    the last event version seen so far is carried forward.
    """
    ev = alias_events.where(F.col("alias") == CHAMPION).select(
        "site_id", F.col("at").alias("ts"), F.lit(0).alias("kind"), "event_id", "version",
        F.lit(None).cast("date").alias("date"), F.lit(None).cast("string").alias("model_run_id"))
    sc = merged_scores.select("site_id", F.col("scored_at").alias("ts"), F.lit(1).alias("kind"),
                              F.lit(None).cast("bigint").alias("event_id"), F.lit(None).cast("int").alias("version"),
                              "date", "model_run_id")
    w = (Window.partitionBy("site_id").orderBy("ts", "kind", "event_id", "date")
         .rowsBetween(Window.unboundedPreceding, 0))
    both = ev.unionByName(sc).withColumn("champion_version", F.last("version", ignorenulls=True).over(w))
    rows = both.where(F.col("kind") == 1)
    v = versions_once(versions).select("site_id", F.col("version").alias("champion_version"),
                                       F.col("run_id").alias("champion_run_id"))
    return (rows.join(v, ["site_id", "champion_version"], "left")
            .select("site_id", "date", F.col("ts").alias("scored_at"), "model_run_id", "champion_version",
                    "champion_run_id",
                    F.coalesce(F.col("model_run_id") == F.col("champion_run_id"), F.lit(False)).alias("by_champion")))


def recent_alerts(alerts: DataFrame, limit: int = 8) -> DataFrame:
    """Each site's most recent monitoring decisions; reruns count separately."""
    order = [F.desc("logged_at"), F.desc("as_of"), F.asc_nulls_last("status"), F.asc_nulls_last("action"),
             F.asc_nulls_last("reason")]
    rank = F.row_number().over(Window.partitionBy("site_id").orderBy(*order))
    return (alerts.withColumn("rank", rank).where(F.col("rank") <= limit)
            .select("site_id", F.col("rank").cast("int"), "logged_at", "as_of", "status", "action", "reason",
                    "pi", "drift_share", "is_anomaly"))


QUIET_STATUSES = ("ok", "insufficient_history")


def alert_transitions(alerts: DataFrame) -> DataFrame:
    """Each change of a site's monitoring status between consecutive logged decisions.

    Decisions are taken in logging order, the reverse of ``recent_alerts``; a
    rerun of a day is a decision of its own.  Every status but the quiet ones
    is an alarm.
    """
    order = [F.asc("logged_at"), F.asc("as_of"), F.desc_nulls_first("status"), F.desc_nulls_first("action"),
             F.desc_nulls_first("reason")]
    site = Window.partitionBy("site_id").orderBy(*order)
    so_far = site.rowsBetween(Window.unboundedPreceding, 0)
    rows = alerts.select("site_id", "logged_at", "as_of", "status", "action", "reason",
                         F.lag("status").over(site).alias("from_status"))
    changed = F.col("from_status") != F.col("status")
    begins = F.when(F.col("from_status").isNull() | changed, F.col("logged_at"))
    rows = rows.withColumns({"changed": changed, "since": F.last(begins, ignorenulls=True).over(so_far),
                             "change_no": F.count_if(changed).over(so_far).cast("int")})
    rows = rows.withColumn("from_since", F.lag("since").over(site)).where("changed")
    was, now = (~F.col(c).isin(*QUIET_STATUSES) for c in ("from_status", "status"))
    return rows.select("site_id", "change_no", "logged_at", "as_of", "from_status", F.col("status").alias("to_status"),
                       "from_since", (now & ~was).alias("entered_alarm"), (was & ~now).alias("left_alarm"))
