"""Build and maintain the usage history, and import and export it as text files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetfit.functions.resources import expand_per_resource, explode_resources
from fleetfit.functions.sql import with_column_exprs, to_aliased_columns
from fleetfit.functions.times import end_of_day, day_of
from fleetfit.operators import usage
from fleetfit.operators.backfill import backfill_history
from fleetfit.operators.features import SERIES_KEYS, clean_samples
from fleetfit.partitioning.joins import skew_join
from fleetfit.runtime import materialize, run_concurrently
from fleetfit.sources import history_files
from fleetfit.sources.history_files import HistoryImport
from fleetfit.sources.store import Draft
from fleetfit.sources.workspace import DataLocation, Workspace

LOADED_DAYS = "usage_by_day.loaded_days"


def usage_history_build(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Compute each user's running demand from the task log and store it as ``usage_history``."""
    tables = Workspace(spark, data_dir, out_dir)
    with tables.publish() as draft:
        return draft.replace(
            "usage_history", usage.usage_timeline(tables.table("task_events"))
        )


def usage_history_with_losses(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Compute each user's running demand, treating lost tasks as ended when their VM failed."""
    tables = Workspace(spark, data_dir, out_dir)
    samples = usage.usage_with_losses(
        tables.table("task_events"), tables.table("vm_events")
    )
    with tables.publish() as draft:
        return draft.replace("usage_history_with_losses", samples)


def usage_history_incremental(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    until: date | None = None,
) -> DataFrame:
    """Incrementally load ``usage_by_day`` one log day at a time, handling late-arriving events.

    Each day up to and including ``until`` is loaded once, in chronological order. The result has
    one row per day and user with events logged that day, summarizing the user as of that load.
    """
    tables = Workspace(spark, data_dir, out_dir)
    event_log = tables.table("task_events")
    log_days = event_log.groupBy(*to_aliased_columns(day=day_of("logged_at"))).agg(
        *to_aliased_columns(since=day_of("min(ts)"))
    )
    # Safe to collect: one row per calendar day, regardless of log size.
    for day, since in sorted(log_days.collect()):
        if str(day) not in tables.marks.get(LOADED_DAYS, []) and day <= (until or day):
            with tables.publish() as draft:
                _load_day(event_log, day, since, draft)
                draft.marks.setdefault(LOADED_DAYS, []).append(str(day))
    if not tables.has("usage_loads"):
        return _summarize_users(
            event_log.limit(0), usage.build_task_runs(event_log.limit(0)), [], date.min
        )
    return tables.table("usage_loads")


def _load_day(event_log: DataFrame, day: date, since: date, draft: Draft) -> None:
    """Recompute each affected user's usage from their earliest new event (on or after ``since``).

    Only runs that had not ended by then are reprocessed, and only recomputed data is written. The
    cost therefore depends on the volume and lateness of new events, not on the size of the history.
    """
    store = draft.store
    day_start = f"TIMESTAMP_NTZ '{day}'"
    event_log = event_log.where(
        f"logged_at < {end_of_day(day_start)} AND ts >= TIMESTAMP_NTZ '{since}'"
    )
    users = materialize(
        event_log.where(f"logged_at >= {day_start}")
        .groupBy("user_id")
        .agg(*to_aliased_columns(start="min(ts)"))
    )
    events = skew_join(event_log, users, ["user_id"], "semi", "ts >= start")
    open_runs = invalidated_runs = usage.build_task_runs(event_log.limit(0))
    prior_totals = []
    if store.has("open_runs"):
        open_runs = store.table("open_runs")
        recent_closed_runs = (
            store.table("closed_runs").where(f"ended_on >= '{since}'").drop("ended_on")
        )
        overlap_condition = "ended_at IS NULL OR ended_at >= start"
        invalidated_runs = materialize(
            skew_join(
                recent_closed_runs.union(open_runs),
                users,
                ["user_id"],
                "semi",
                overlap_condition,
            )
        )
        prior_totals = [store.table("usage_totals", among=users.select("user_id"))]
    prior_submissions = skew_join(
        usage.to_submission_events(invalidated_runs),
        users,
        ["user_id"],
        "semi",
        "ts < start",
    )
    replay_events = events.select(*prior_submissions.columns).union(prior_submissions)
    user_timeline = usage.build_user_timeline(replay_events)
    runs = materialize(usage.build_task_runs(replay_events, user_timeline))

    def upsert_samples() -> None:
        samples = usage.usage_from_runs(runs, user_timeline)
        samples = skew_join(samples, users, ["user_id"], "semi", "ts >= start")
        stale_keys = events.where(f"logged_at < {day_start}").selectExpr(
            explode_resources(seq="seq")
        )
        draft.upsert("usage_by_day", samples, ["seq", "resource"], removed=stale_keys)

    def upsert_closed_runs() -> None:
        closed_runs, stale_closed_runs = (
            with_column_exprs(
                df.where("ended_at IS NOT NULL"), ended_on=day_of("ended_at")
            )
            for df in (runs, invalidated_runs)
        )
        draft.upsert(
            "closed_runs", closed_runs, ["ended_on", "seq"], removed=stale_closed_runs
        )

    def replace_open_runs() -> None:
        unaffected_runs = skew_join(open_runs, users, ["user_id"], "anti")
        draft.replace(
            "open_runs", runs.where("ended_at IS NULL").union(unaffected_runs)
        )

    def upsert_totals() -> None:
        retractions = invalidated_runs.selectExpr(
            "user_id", "-IF(ended_at IS NULL, 1L, 2L) AS n_samples"
        )
        summaries = _summarize_users(users, runs, [*prior_totals, retractions], day)
        draft.upsert(
            "usage_totals", draft.append("usage_loads", summaries), ["user_id"]
        )

    run_concurrently(
        event_log.sparkSession,
        upsert_samples,
        upsert_closed_runs,
        replace_open_runs,
        upsert_totals,
    )


def _summarize_users(
    users: DataFrame, runs: DataFrame, prior_counts: list[DataFrame], day: date
) -> DataFrame:
    """Aggregate open tasks, their demand and sample counts per user from ``runs``.

    The ``n_samples`` values in ``prior_counts`` are added to each user's sample count.
    """
    metrics = runs.selectExpr(
        "user_id",
        "IF(ended_at IS NULL, 1L, 2L) AS n_samples",
        "int(ended_at IS NULL) AS open_tasks",
        *expand_per_resource("IF(ended_at IS NULL, $r, 0) AS $r"),
    )
    agg_exprs = to_aliased_columns(
        **{name: f"coalesce(sum({name}), 0)" for name in metrics.columns[1:]}
    )
    for df in (
        users.select("user_id"),
        *(counts.select("user_id", "n_samples") for counts in prior_counts),
    ):
        metrics = metrics.unionByName(df, allowMissingColumns=True)
    return (
        metrics.groupBy("user_id")
        .agg(*agg_exprs)
        .selectExpr(f"DATE '{day}' AS load_day", "*")
    )


def history_file_ingest(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Ingest history text files into one typed table, quarantining bad lines and unrecognized files.

    Reads from ``folder`` if given, otherwise from the files archived in the ``history_files`` table.
    """
    tables = Workspace(spark, data_dir, out_dir)
    _import_files(tables, folder, by_name=False)
    return tables.table("imported_samples")


def named_user_history_import(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Import history files keyed by user name, and list the loaded series.

    Files are located as in ``history_file_ingest``. Output table names are prefixed with ``named_``.
    """
    imported = _import_files(Workspace(spark, data_dir, out_dir), folder, by_name=True)
    summary_exprs = [
        "n_valid AS n_samples",
        "n_bad",
        "first_ts",
        "last_ts",
        "last_usage",
    ]
    return imported.loaded_files.selectExpr("user_name", "resource", *summary_exprs)


def _import_files(
    tables: Workspace, folder: str | None, by_name: bool
) -> HistoryImport:
    folder = folder or tables.history_folder()
    imported = history_files.read_usage_history(tables.spark, folder, by_name)
    output_tables = {
        "imported_samples": imported.samples,
        "bad_lines": imported.bad_lines,
        "skipped_files": imported.skipped_files,
    }
    prefix = "named_" if by_name else ""
    with tables.publish() as draft:
        draft.write(replace={prefix + name: df for name, df in output_tables.items()})
    return imported


def history_file_export(
    spark: SparkSession,
    data_dir: DataLocation,
    out_dir: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write every usage series as a text file in ``history_export``, and read the files back."""
    tables = Workspace(spark, data_dir, out_dir)
    export_dir = f"{tables.root}/history_export"
    history_files.write_usage_history(tables.table("usage_samples"), export_dir, mode)
    return history_files.read_exported_lines(spark, export_dir).selectExpr(
        *SERIES_KEYS, "line_no", "substring_index(line, ';', 1) AS time_text", "usage"
    )


def history_backfill_merge(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Backfill from the archived history files without duplicating or overwriting stored samples."""
    tables = Workspace(spark, data_dir, out_dir)
    lines = materialize(
        history_files.parse_archived_lines(tables.table("history_files"))
    )
    with tables.publish() as draft:
        if not tables.has("merged_history"):
            stored_samples = with_column_exprs(
                clean_samples(tables.table("usage_samples")), origin="'STORED'"
            )
            draft.replace(
                "merged_history",
                stored_samples.select(*SERIES_KEYS, "ts", "usage", "origin", "seq"),
            )
        history = draft.store.table("merged_history")
        new_samples, conflicts = backfill_history(
            history, history_files.select_valid_samples(lines)
        )
        draft.write(
            replace={
                "backfill_conflicts": conflicts,
                "backfill_bad_lines": history_files.bad_lines(lines),
            },
            append={
                "merged_history": with_column_exprs(new_samples, origin="'IMPORTED'")
            },
        )
    return tables.table("merged_history")


def live_vm_counts(
    spark: SparkSession, data_dir: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Compute the running count of live VMs for each user."""
    return usage.live_vm_counts(Workspace(spark, data_dir, out_dir).table("vm_events"))
