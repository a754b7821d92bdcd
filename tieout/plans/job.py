"""The config-driven job: from exports to staged summaries and a reconciliation report."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tieout.config import EXACT, ConfigError, JobConfig, SystemConfig
from tieout.functions.text import column, normalize_header
from tieout.operators.file_audits import found_headers, missing_columns, rejections
from tieout.operators.line_audits import left_out_rows, unreadable_amounts
from tieout.operators.reconcile import build_exact_report, build_tolerance_report
from tieout.operators.standardize import to_source_rows, standardize, union_by_name
from tieout.operators.summarize import aggregate_by_period, summarize
from tieout.sinks.tables import is_workbook, clear_stale_output, write_table
from tieout.sources.delimited import is_uniform, read_uniform_sheets
from tieout.sources.folders import read_tree
from tieout.sources.sheets import (
    file_records,
    read_exports,
    sheets_to_lines,
    sheets_to_source_rows,
    store_sheets,
)
from tieout.sources.workbooks import ledger_files, read_ledger
from tieout.storage import run_concurrently, new_folder, scratch

_log = logging.getLogger(__name__)

# Per-system outcomes. NO_DATA produces no summary, and only READY systems can be reconciled.
NO_DATA = "no_data"
NO_PERIOD = "no_period"
NO_MEASURES = "no_measures"
READY = "ready"

# Sort keys for the combined outputs: the system's index in the config, then practitioner and period.
_SORT_COLUMNS = ["_system", "_practitioner", "_period"]


@dataclass(frozen=True)
class JobResult:
    """The outputs of a run, each read back from its output path.

    Attributes:
        outcomes: The outcome per system: ``no_data``, ``no_period``, ``no_measures`` or ``ready``.
        summaries: The staged summary of each system that had a readable export.
        totals: The summaries with ``source_system`` added and the key columns renamed to
            ``practitioner`` and ``period``.
        combined_summary: None unless it is configured and at least one system has a summary.
        report: None unless reconciliation is enabled and at least one system is ready.
        audits: The audit tables by name. Only populated for file-based runs.
    """

    outcomes: Mapping[str, str]
    summaries: Mapping[str, DataFrame]
    totals: Mapping[str, DataFrame]
    combined_summary: DataFrame | None
    report: DataFrame | None
    audits: Mapping[str, DataFrame]


@dataclass(frozen=True)
class _SystemInput:
    """A system's source rows (None if nothing was readable) and the headers found in its input."""

    system: SystemConfig
    rows: DataFrame | None
    headers: frozenset[str]

    @property
    def present(self) -> set[str]:
        return {
            name
            for header, name in self.system.mapping.items()
            if header in self.headers
        }

    @property
    def period(self) -> str | None:
        return self.system.period_column(self.present)

    def outcome(self, config: JobConfig) -> str:
        if self.rows is None:
            return NO_DATA
        if self.period is None:
            return NO_PERIOD
        amount_cols = set(self.system.amount_columns)
        if config.require_measures:
            amount_cols &= self.present
        if reductions := self.system.reductions:
            amount_cols = {
                output for source, _, output in reductions if source in amount_cols
            }
        required_cols = map(self.system.measure_column, config.measures)
        return READY if amount_cols.issuperset(required_cols) else NO_MEASURES


def run_job(
    spark: SparkSession,
    config: JobConfig,
    exports: DataFrame | str | None = None,
    ledger: DataFrame | str | None = None,
) -> JobResult:
    """Standardize each configured system's files, stage its summary and optionally reconcile.

    The job is idempotent: every output is rebuilt from the inputs, so it is safe to rerun, even
    after an interruption. Unreadable exports are reported and skipped. An invalid ledger raises
    ``LedgerError`` before any output is modified.

    Args:
        exports: The export tree as a root folder or a file table. Defaults to ``root_directory``.
        ledger: A workbook, a folder or file table of workbooks, or a DataFrame of entries.
            Defaults to the configured ledger path.
    """
    with scratch(spark):
        if isinstance(exports, DataFrame):
            sheets = read_exports(exports, config.systems)
        else:
            config = replace(config, root_directory=exports or config.root_directory)
            sheets = _read_folder_sheets(
                spark,
                _require_path(config.root_directory, "root_directory"),
                config.systems,
            )
        load_tasks = partial(store_sheets, sheets), partial(
            _load_ledger_entries, spark, config, ledger
        )
        return _run_on_sheets(spark, config, *run_concurrently(spark, load_tasks))


def _read_folder_sheets(
    spark: SparkSession, root: str, systems: Sequence[SystemConfig]
) -> DataFrame:
    files = read_tree(spark, root)
    decoded = read_exports(files.filter(~is_uniform(systems)), systems)
    return union_by_name([decoded, *read_uniform_sheets(files, root, systems)])


def _run_on_sheets(
    spark: SparkSession, config: JobConfig, sheets: DataFrame, entries: DataFrame | None
) -> JobResult:
    system_stats = _collect_system_stats(sheets, config.systems)
    system_inputs = [
        _SystemInput(
            system,
            (
                sheets_to_source_rows(sheets, system)
                if stats.exports > stats.rejected
                else None
            ),
            frozenset(stats.headers),
        )
        for system, stats in zip(config.systems, system_stats)
    ]

    audit_dir = config.destination(config.audit_folder or new_folder(spark, "audit"))
    _log.info(
        "%d exports rejected; see %s",
        sum(stats.rejected for stats in system_stats),
        audit_dir,
    )
    audit_builders = {
        "rejected_files": partial(rejections, sheets),
        "headers": partial(found_headers, sheets, config.systems),
        "missing_columns": partial(missing_columns, sheets, config.systems),
        "status": partial(
            _build_status_report, sheets, config, system_inputs, system_stats
        ),
    }

    def audit_all_systems(audit: Callable[..., DataFrame]) -> DataFrame:
        return union_by_name(
            audit(sheets_to_source_rows(sheets, item.system), item.system, item.period)
            for item in system_inputs
        )

    if config.audit_lines:
        audit_builders["dropped_lines"] = partial(audit_all_systems, left_out_rows)
        audit_builders["failed_amounts"] = partial(
            audit_all_systems, unreadable_amounts
        )

    def write_audit(name: str) -> DataFrame:
        return write_table(audit_builders[name](), f"{audit_dir}/{name}")

    main_task = partial(_stage_and_reconcile, spark, config, system_inputs, entries)
    result, *audit_tables = run_concurrently(
        spark, [main_task, *(partial(write_audit, name) for name in audit_builders)]
    )
    return replace(result, audits=dict(zip(audit_builders, audit_tables)))


def run_job_on_tables(
    spark: SparkSession,
    config: JobConfig,
    tables: Mapping[str, DataFrame],
    ledger: DataFrame | str | None = None,
) -> JobResult:
    """Run the job on already parsed exports: one table per system, with its headers as columns.

    Each table also needs a ``practitioner`` column, plus ``file_id`` and ``row_no`` if a reducer
    depends on row order.
    """

    def build_system_input(system: SystemConfig) -> _SystemInput:
        table = tables.get(system.name)
        if table is None or table.isEmpty():
            return _SystemInput(system, None, frozenset())
        headers = frozenset(map(normalize_header, table.columns))
        return _SystemInput(system, to_source_rows(table, system), headers)

    with scratch(spark):
        entries = _load_ledger_entries(spark, config, ledger)
        system_inputs = run_concurrently(
            spark, (partial(build_system_input, system) for system in config.systems)
        )
        return _stage_and_reconcile(spark, config, system_inputs, entries)


def _require_path(path: str | None, setting: str) -> str:
    if not path:
        raise ConfigError(f"the config has no {setting} and none was given")
    return path


def _load_ledger_entries(
    spark: SparkSession, config: JobConfig, ledger: DataFrame | str | None
) -> DataFrame | None:
    if not config.reconcile:
        return None
    if not isinstance(ledger, DataFrame):
        config = replace(
            config, ledger=replace(config.ledger, path=ledger or config.ledger.path)
        )
        ledger = ledger_files(spark, _require_path(config.ledger.path, "ledger path"))
    if "matchkey" in ledger.columns:
        return ledger
    entries = read_ledger(
        ledger, config.ledger, config.measures, keep_others=config.reconcile != EXACT
    )
    return entries.drop("file_path", "row_no")


def _collect_system_stats(
    sheets: DataFrame, systems: Sequence[SystemConfig]
) -> list[Row]:
    """Return each system's file and line counts and the mapped headers found, in ``systems`` order."""
    mapped_headers = sorted({header for system in systems for header in system.mapping})
    present_headers = (
        F.when(F.bool_or(F.array_contains("headers", h)), F.lit(h))
        for h in mapped_headers
    )
    stats_df = (
        file_records(sheets)
        .groupBy("source_system")
        .agg(
            F.count("*").alias("exports"),
            F.count("reason").alias("rejected"),
            F.sum("line_count").alias("lines"),
            F.array_compact(F.array(*present_headers)).alias("headers"),
        )
    )
    stats_by_system = {row.source_system: row for row in stats_df.collect()}
    empty_stats = Row(exports=0, rejected=0, lines=0, headers=[])
    return [stats_by_system.get(system.name, empty_stats) for system in systems]


def _build_status_report(
    sheets: DataFrame,
    config: JobConfig,
    intakes: Sequence[_SystemInput],
    stock: Sequence[Row],
) -> DataFrame:
    """Build a status row per configured system, optionally counting dated lines and practitioner-months."""
    count_cols = ("exports", "rejected", "lines")
    status_data = {
        "source_system": [system.name for system in config.systems],
        **{name: [stats[name] for stats in stock] for name in count_cols},
        "outcome": [system_input.outcome(config) for system_input in intakes],
    }
    status = sheets.sparkSession.createDataFrame(pa.table(status_data))
    dated_count_cols = ("dated_lines", "summary_rows")
    if config.count_dated_lines:
        lines = sheets_to_lines(
            sheets,
            [
                system_input.system.dated_by(system_input.period)
                for system_input in intakes
            ],
        )
        dated_counts = (
            aggregate_by_period(lines)
            .groupBy("source_system")
            .agg(F.sum("lines"), F.count("*"))
        )
        status = status.join(
            dated_counts.toDF("source_system", *dated_count_cols),
            "source_system",
            "left",
        ).fillna(0)
    else:
        status = status.withColumns(
            dict.fromkeys(dated_count_cols, F.when(F.col("lines") == 0, F.col("lines")))
        )
    return status.select("source_system", *count_cols, *dated_count_cols, "outcome")


def _stage_and_reconcile(
    spark: SparkSession,
    config: JobConfig,
    intakes: Sequence[_SystemInput],
    ledger: DataFrame | None,
) -> JobResult:
    outcomes = {
        system_input.system.name: system_input.outcome(config)
        for system_input in intakes
    }
    _log.info("outcome by system: %s", outcomes)
    with_data = {
        system_input.system.name: system_input
        for system_input in intakes
        if system_input.rows is not None
    }
    for system in config.systems:
        if system.name not in with_data:
            clear_stale_output(spark, config.staging_path(system))
    staged = run_concurrently(
        spark,
        (
            partial(_stage_summary, config, system_input)
            for system_input in with_data.values()
        ),
    )
    summaries = dict(zip(with_data, staged))

    tagged = {
        name: _with_system_columns(summaries[name], system_input, config)
        for name, system_input in with_data.items()
    }
    totals = {
        name: _summary_to_totals(tagged[name], system_input, config)
        for name, system_input in with_data.items()
    }
    ready_totals = [df for name, df in totals.items() if outcomes[name] == READY]
    summary_task = partial(_write_combined_summary, config, list(tagged.values()))
    combined_summary, report = run_concurrently(
        spark, [summary_task, partial(_write_report, config, ready_totals, ledger)]
    )
    for output, path in (
        (combined_summary, config.combined_summary_path),
        (report, config.combined_output_path),
    ):
        if output is None and path:
            clear_stale_output(spark, config.destination(path), "source_system")
    return JobResult(
        outcomes=outcomes,
        summaries=summaries,
        totals={name: df.drop(*_SORT_COLUMNS) for name, df in totals.items()},
        combined_summary=combined_summary,
        report=report,
        audits={},
    )


def _stage_summary(config: JobConfig, intake: _SystemInput) -> DataFrame:
    system, period = intake.system, intake.period
    return write_table(
        summarize(standardize(intake.rows, system, period), system, period),
        config.staging_path(system),
        order_by=[name for name in (system.entity_column, period) if name],
        rows_per_workbook=config.rows_per_workbook,
    )


def _with_system_columns(
    summary: DataFrame, intake: _SystemInput, config: JobConfig
) -> DataFrame:
    """Add ``source_system`` and the sort columns used by the combined outputs."""
    system = intake.system
    period = column(intake.period) if intake.period else F.lit("")
    sort_exprs = (
        F.lit(config.systems.index(system)),
        column(system.entity_column),
        period,
    )
    tagged = summary.select(F.lit(system.name).alias("source_system"), "*")
    return tagged.withColumns(dict(zip(_SORT_COLUMNS, sort_exprs)))


def _summary_to_totals(
    summary: DataFrame, intake: _SystemInput, config: JobConfig
) -> DataFrame:
    rename_map = intake.system.standard_names(config.measures, intake.period)
    return summary.toDF(*(rename_map.get(name, name) for name in summary.columns))


def _write_combined(config: JobConfig, df: DataFrame, path: str) -> DataFrame:
    """Write a table partitioned by system, or a workbook with the systems in config order."""
    drop_cols = (
        [*_SORT_COLUMNS, "source_system"] if is_workbook(path) else _SORT_COLUMNS
    )
    return write_table(
        df,
        config.destination(path),
        "source_system",
        _SORT_COLUMNS,
        config.rows_per_workbook,
        drop_cols,
    )


def _write_combined_summary(
    config: JobConfig, summaries: Sequence[DataFrame]
) -> DataFrame | None:
    if not (config.combined_summary_path and summaries):
        return None
    return _write_combined(
        config, union_by_name(summaries), config.combined_summary_path
    )


def _write_report(
    config: JobConfig, totals: Sequence[DataFrame], ledger: DataFrame | None
) -> DataFrame | None:
    """Write the report using a single ledger join. Totals are never summed across systems."""
    if ledger is None or not totals:
        return None
    combined = union_by_name(totals)
    threshold = config.percentage_threshold
    if config.reconcile == EXACT:
        report = build_exact_report(
            combined, ledger, config.measures, keep=["source_system", *_SORT_COLUMNS]
        )
    else:
        report = build_tolerance_report(
            combined, ledger, threshold, config.measures, config.strict
        )
    report = report.toDF(
        *(config.report_headers.get(name, name) for name in report.columns)
    )
    return _write_combined(config, report, config.combined_output_path)
