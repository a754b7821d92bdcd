"""Job configuration: inputs, per-system column mappings and output destinations.

Configs are validated on construction, so an invalid job fails before any data is read.
"""

from __future__ import annotations

import json
import math
import posixpath
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from itertools import combinations, product
from pathlib import Path
from typing import Any

from tieout.functions.amounts import AMOUNT_TYPE, MEASURES, prefix_measures
from tieout.functions.dates import (
    DATE_PATTERNS,
    validate_date_pattern,
    to_spark_date_format,
)
from tieout.functions.reducers import REDUCERS, TEXT_REDUCERS, Reduction
from tieout.functions.text import normalize_header

# Output column names that identify a system's date column, in order of precedence.
POSTING_DATE = "Date Post"
MONTH = "Month"
PERIOD_COLUMNS = (POSTING_DATE, MONTH)

# Value sources for add_columns: the name of the practitioner folder or its parent system folder.
FOLDER_NAME = "folder_name"
PARENT_FOLDER = "parent_folder_before_last"

NOT_EMPTY = "not_empty"
EXACT = "exact"
TOLERANCE = "tolerance"

MAX_SHEET_ROWS = 1_048_575

_RESERVED_NAMES = {"source_system", "file_path", "file_id", "row_no"}

# System settings that can be set at the job level as defaults for all systems.
_SHARED_SETTINGS = (
    "entity_column",
    "text_columns",
    "measure_columns",
    "date_patterns",
    "amount_type",
    "default_sum",
    "text_reducer",
)


class ConfigError(ValueError):
    """Raised when a config is invalid."""


def _require(condition: object, message: str) -> None:
    if not condition:
        raise ConfigError(message)


def _find_duplicate_names(names: Iterable[str]) -> list[str]:
    """Return duplicate names in lowercase, comparing case-insensitively as Spark does."""
    lowercase_names = [name.lower() for name in names]
    return sorted({name for name in lowercase_names if lowercase_names.count(name) > 1})


def _build_config(config_class: type, error_prefix: str, settings: Mapping[str, Any]):
    unknown_keys = sorted(
        set(settings) - {config_field.name for config_field in fields(config_class)}
    )
    _require(not unknown_keys, f"{error_prefix}: unknown settings {unknown_keys}")
    return config_class(**settings)


def _validate_amount_type(amount_type: str) -> None:
    _require(
        re.fullmatch(r"double|decimal\(\d+, ?\d+\)", amount_type),
        f"amounts cannot be {amount_type!r}",
    )


def validate_threshold(threshold: object) -> None:
    """Raise ``ConfigError`` unless the threshold is a finite, non-negative percentage."""
    is_number = isinstance(threshold, (int, float)) and not isinstance(threshold, bool)
    _require(
        is_number and math.isfinite(threshold) and threshold >= 0,
        f"a tolerance needs a percentage threshold of 0 or more, not {threshold!r}",
    )


@dataclass(frozen=True)
class SystemConfig:
    """Settings for standardizing and summarizing one source system's exports.

    Attributes:
        name: The system's folder under the export root.
        columns: Source header to output name. Header matching ignores case and surrounding whitespace.
        staging_folder, output_filename: Summary destination. The file extension determines the format.
        date_format: strftime format of the period. If unset, the raw date value is kept.
        aggregate_functions: Output name to a reducer name or list of reducer names.
        add_columns: Output name to ``folder_name`` or ``parent_folder_before_last``.
        filter_conditions: Source header to ``not_empty``.
        entity_column: The output column that identifies the practitioner.
        text_columns: Mapped columns that contain text. All others except the period are amounts.
        measure_columns: Measure to output name, where the two differ.
        date_patterns: Fallback date patterns, tried in order after ``yyyy-M-d``.
        amount_type: A decimal type, or ``double``.
        default_sum: Whether to aggregate by sum when a system has a ``Month`` column but no reducers.
        text_reducer: Reducer for text under ``default_sum``: ``sum`` concatenates, ``first`` keeps the first value.
        uniform_delimited: Assume that all CSV exports share one header, all TSV exports share one
            header, and there are no multiline fields. Spark's native reader then splits the files
            across tasks, and a malformed file fails the run instead of being rejected.
    """

    name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    staging_folder: str | None = None
    output_filename: str | None = None
    date_format: str | None = None
    aggregate_functions: Mapping[str, str | Sequence[str]] = field(default_factory=dict)
    add_columns: Mapping[str, str] = field(default_factory=dict)
    filter_conditions: Mapping[str, str] = field(default_factory=dict)
    entity_column: str = "Practitioner Name"
    text_columns: Sequence[str] = (
        "db_practice_name",
        "DBPracticeName",
        "Practice Name",
    )
    measure_columns: Mapping[str, str] = field(default_factory=dict)
    date_patterns: Sequence[str] = DATE_PATTERNS
    amount_type: str = AMOUNT_TYPE
    default_sum: bool = True
    text_reducer: str = "sum"
    uniform_delimited: bool = False

    def __post_init__(self) -> None:
        try:
            self._check_columns()
            self._check_values()
            self._check_reducers()
        except ValueError as error:
            raise ConfigError(f"system {self.name!r}: {error}") from None

    @property
    def mapping(self) -> dict[str, str]:
        """Mapping from normalized source header to output column name."""
        return {normalize_header(header): name for header, name in self.columns.items()}

    @property
    def source_headers(self) -> list[str]:
        """Normalized headers referenced by the column mapping or filters."""
        return list(
            dict.fromkeys(
                map(normalize_header, [*self.columns, *self.filter_conditions])
            )
        )

    @property
    def output_columns(self) -> list[str]:
        return list(dict.fromkeys([*self.columns.values(), *self.add_columns]))

    @property
    def amount_columns(self) -> list[str]:
        non_amount_columns = {
            self.entity_column,
            *PERIOD_COLUMNS,
            *self.text_columns,
            *self.add_columns,
        }
        return [
            name for name in self.columns.values() if name not in non_amount_columns
        ]

    @property
    def reductions(self) -> list[Reduction]:
        """Configured aggregations. A list of reducers produces columns named ``<column>_<reducer>``."""
        reductions = []
        for name, reducers in self.aggregate_functions.items():
            if isinstance(reducers, str):
                reductions.append(Reduction(name, reducers, name))
            else:
                reductions.extend(
                    Reduction(name, reducer, f"{name}_{reducer}")
                    for reducer in reducers
                )
        return reductions

    @property
    def summary_columns(self) -> list[str]:
        if not self.aggregate_functions:
            return self.output_columns
        return [
            self.entity_column,
            self.period_column(),
            *(r.output for r in self.reductions),
        ]

    @property
    def roles(self) -> dict[str, str]:
        """Mapping from role (``date``, a measure or ``name``) to its source header, as configured."""
        columns_by_role = {
            "date": [self.period_column()],
            **{measure: [self.measure_column(measure)] for measure in MEASURES},
            "name": self.text_columns,
        }
        roles = {}
        for header, name in self.columns.items():
            unassigned_roles = (
                role
                for role, names in columns_by_role.items()
                if name in names and role not in roles
            )
            roles[next(unassigned_roles, name)] = header
        return roles

    def measure_column(self, measure: str) -> str:
        return self.measure_columns.get(measure, measure)

    def period_column(
        self, available_columns: Iterable[str] | None = None
    ) -> str | None:
        """Return ``Date Post``, or else ``Month``, if among the given columns (default: all mapped columns)."""
        names = set(
            self.columns.values() if available_columns is None else available_columns
        )
        return next((name for name in PERIOD_COLUMNS if name in names), None)

    def dated_by(self, period: str | None) -> SystemConfig:
        """Return this config without its ``Date Post`` mapping if the exports use another period column."""
        if period in (None, self.period_column()):
            return self
        return replace(
            self,
            columns={
                h: name for h, name in self.columns.items() if name != POSTING_DATE
            },
        )

    def is_grouped(self, period: str | None) -> bool:
        """Return whether the summary has one row per practitioner and period, rather than per line."""
        return bool(self.aggregate_functions) or (self.default_sum and period == MONTH)

    def standard_names(
        self, measures: Sequence[str], period: str | None = None
    ) -> dict[str, str]:
        """Map output column names to the canonical names used in reconciliation."""
        return {
            self.entity_column: "practitioner",
            period or self.period_column(): "period",
            **{self.measure_column(measure): measure for measure in measures},
        }

    def _check_columns(self) -> None:
        _require(
            self.name and "/" not in self.name, "the name must be that of one folder"
        )
        _require(
            isinstance(self.columns, Mapping) and self.columns, "no columns are mapped"
        )
        names = [*self.columns, *self.filter_conditions, *self.output_columns]
        _require(
            all(isinstance(name, str) and normalize_header(name) for name in names),
            "headers and output names must be text and not blank",
        )
        duplicates = _find_duplicate_names(map(normalize_header, self.columns))
        _require(not duplicates, f"headers {duplicates} are mapped twice")
        duplicates = _find_duplicate_names(
            self.columns.values()
        ) or _find_duplicate_names(self.output_columns)
        _require(not duplicates, f"several columns are mapped to {duplicates}")
        reserved = sorted(
            _RESERVED_NAMES & {name.lower() for name in self.output_columns}
        )
        _require(not reserved, f"the names {reserved} are reserved")
        _require(
            self.entity_column in self.output_columns,
            f"there is no practitioner column: map or add {self.entity_column!r}",
        )

    def _check_values(self) -> None:
        for name, source in self.add_columns.items():
            _require(
                source in (FOLDER_NAME, PARENT_FOLDER),
                f"cannot fill {name!r} with {source!r}",
            )
        for header, condition in self.filter_conditions.items():
            _require(
                condition == NOT_EMPTY, f"unknown filter {condition!r} on {header!r}"
            )
        _validate_amount_type(self.amount_type)
        if self.date_format is not None:
            to_spark_date_format(self.date_format)
        for pattern in self.date_patterns:
            validate_date_pattern(pattern)

    def _check_reducers(self) -> None:
        _require(
            self.text_reducer in TEXT_REDUCERS,
            f"{self.text_reducer!r} cannot reduce text",
        )
        _require(
            self.period_column() or not self.aggregate_functions,
            f"reducers need a column mapped to one of {PERIOD_COLUMNS}",
        )
        value_columns = set(self.output_columns) - {self.entity_column, *PERIOD_COLUMNS}
        for source, reducer, _ in self.reductions:
            _require(
                reducer in REDUCERS,
                f"unknown reducer {reducer!r}; choose from {REDUCERS}",
            )
            _require(
                source in value_columns,
                f"{source!r} is not a column that can be reduced",
            )
            _require(
                source in self.amount_columns or reducer in TEXT_REDUCERS,
                f"{reducer!r} cannot reduce the text in {source!r}",
            )
        duplicates = _find_duplicate_names(
            reduction.output for reduction in self.reductions
        )
        _require(not duplicates, f"several reducers give {duplicates}")


@dataclass(frozen=True)
class LedgerConfig:
    """Location and column mapping of the ledger workbooks. Headers must match exactly.

    ``columns`` must map to ``matchkey`` and to ``ledger_<measure>`` for each measure. Workbooks may
    omit ``optional_columns``. The tolerance report includes optional and extra columns as strings.
    """

    path: str | None = None
    columns: Mapping[str, str] = field(
        default_factory=lambda: {
            "Matchkey": "matchkey",
            "Ledger_Charges": "ledger_charges",
            "Ledger_Payments": "ledger_payments",
            "Ledger_Adjustments": "ledger_adjustments",
        }
    )
    optional_columns: Mapping[str, str] = field(
        default_factory=lambda: {"Memo": "memo"}
    )
    amount_type: str = AMOUNT_TYPE

    def __post_init__(self) -> None:
        duplicates = _find_duplicate_names(
            [*self.columns.values(), *self.optional_columns.values()]
        )
        _require(not duplicates, f"ledger: several headers are mapped to {duplicates}")
        _validate_amount_type(self.amount_type)


@dataclass(frozen=True)
class JobConfig:
    """Settings for a job that summarizes export files and optionally reconciles them with a ledger.

    Attributes:
        systems: Source systems, in the order they appear in output workbooks.
        root_directory: Export root, laid out as ``<system>/<practitioner>/<export>``.
        output_directory: Base directory for relative destinations.
        reconcile: ``exact``, ``tolerance``, or None to skip reconciliation.
        percentage_threshold: Inclusive tolerance, as a percentage of the total.
        strict: Treat missing entries, null ledger amounts and large differences on negative totals as failures.
        measures: The amounts to compare.
        require_measures: Exclude a system from the report if a measure's header is missing from all
            of its exports. Otherwise that measure is compared as 0.
        ledger: The ledger workbooks to reconcile against.
        combined_summary_path: Optional output path for the union of all summaries.
        combined_output_path: Output path for the report.
        report_headers: Report column to output header, where the two differ.
        audit_folder: Output folder for the audits of rejected files, headers and run status.
        audit_lines: Also audit lines excluded from the summaries and cells with unparseable amounts.
        count_dated_lines: Add each system's dated line and practitioner-month counts to the status.
            This requires another pass over the lines, so the counts are null by default.
        rows_per_workbook: Maximum rows per workbook for an ``.xlsx`` destination.
    """

    systems: Sequence[SystemConfig]
    root_directory: str | None = None
    output_directory: str | None = None
    reconcile: str | None = None
    percentage_threshold: float | None = None
    strict: bool = False
    measures: Sequence[str] = MEASURES
    require_measures: bool = True
    ledger: LedgerConfig = field(default_factory=LedgerConfig)
    combined_summary_path: str | None = None
    combined_output_path: str | None = None
    report_headers: Mapping[str, str] = field(default_factory=dict)
    audit_folder: str | None = None
    audit_lines: bool = False
    count_dated_lines: bool = False
    rows_per_workbook: int = MAX_SHEET_ROWS

    def __post_init__(self) -> None:
        _require(self.systems, "no systems are configured")
        names = [system.name for system in self.systems]
        _require(len(set(names)) == len(names), "a system is configured twice")
        _require(
            isinstance(self.rows_per_workbook, int)
            and 0 < self.rows_per_workbook <= MAX_SHEET_ROWS,
            f"rows_per_workbook must lie between 1 and {MAX_SHEET_ROWS}",
        )
        self._check_reconciliation()
        self._check_destinations()

    @classmethod
    def from_dict(cls, settings: Mapping[str, Any]) -> JobConfig:
        """Build a config from a dictionary, with ``systems`` keyed by name."""
        job_settings = dict(settings)
        shared_settings = {
            name: job_settings.pop(name)
            for name in _SHARED_SETTINGS
            if name in job_settings
        }
        _require(
            isinstance(job_settings.get("systems"), Mapping),
            "systems must map names to settings",
        )
        job_settings["systems"] = tuple(
            _build_config(
                SystemConfig,
                f"system {name!r}",
                {**shared_settings, **system_settings, "name": name},
            )
            for name, system_settings in job_settings["systems"].items()
        )
        ledger = {
            "amount_type": shared_settings.get("amount_type", AMOUNT_TYPE),
            **job_settings.get("ledger", {}),
        }
        job_settings["ledger"] = _build_config(LedgerConfig, "ledger", ledger)
        return _build_config(cls, "job", job_settings)

    @classmethod
    def from_file(cls, path: str | Path, **overrides: Any) -> JobConfig:
        """Read a JSON config. Keyword arguments override its top-level settings."""
        try:
            settings = json.loads(Path(path).read_text(encoding="utf-8-sig"))
        except json.JSONDecodeError as error:
            raise ConfigError(f"{path} is not JSON: {error}") from None
        return cls.from_dict({**settings, **overrides})

    def destination(self, path: str) -> str:
        """Resolve a configured destination against ``output_directory``."""
        is_absolute = re.match(r"/|[A-Za-z][A-Za-z0-9+.-]*:/", path)
        if is_absolute or not self.output_directory:
            return path
        return posixpath.join(self.output_directory, path)

    def staging_path(self, system: SystemConfig) -> str:
        return self.destination(
            posixpath.join(system.staging_folder, system.output_filename)
        )

    def _check_reconciliation(self) -> None:
        _require(
            self.reconcile in (None, EXACT, TOLERANCE),
            f"reconcile must be {EXACT!r} or {TOLERANCE!r}, not {self.reconcile!r}",
        )
        if self.reconcile == TOLERANCE:
            validate_threshold(self.percentage_threshold)
        _require(
            self.measures
            and all(re.fullmatch(r"\w+", measure) for measure in self.measures),
            "measures must be named by letters, digits and underscores",
        )
        for system in self.systems:
            rename_map = system.standard_names(self.measures)
            duplicates = _find_duplicate_names(
                rename_map.get(name, name) for name in system.summary_columns
            )
            _require(
                not duplicates,
                f"system {system.name!r}: two columns would be reported as {duplicates}",
            )
        if self.reconcile:
            _require(
                self.combined_output_path, "reconciling needs a combined_output_path"
            )
            required_columns = {"matchkey", *prefix_measures("ledger", self.measures)}
            unmapped_columns = sorted(
                required_columns - set(self.ledger.columns.values())
            )
            _require(
                not unmapped_columns,
                f"ledger: no header is mapped to {unmapped_columns}",
            )

    def _check_destinations(self) -> None:
        """Reject output paths that overlap, would overwrite an input, or would be read by the next run."""
        for system in self.systems:
            _require(
                system.staging_folder and (system.output_filename or "").strip("./"),
                f"system {system.name!r}: staging_folder and output_filename are required",
            )
        optional_paths = (
            self.combined_summary_path,
            self.combined_output_path,
            self.audit_folder,
        )
        outputs = [self.staging_path(system) for system in self.systems]
        outputs += [self.destination(path) for path in optional_paths if path]
        for path_a, path_b in combinations(outputs, 2):
            _require(
                not (_contains_path(path_a, path_b) or _contains_path(path_b, path_a)),
                f"the destinations {path_a} and {path_b} overlap",
            )
        sources = [self.ledger.path] if self.ledger.path else []
        if self.root_directory:
            sources += [
                posixpath.join(self.root_directory, system.name)
                for system in self.systems
            ]
        for output, source in product(outputs, sources):
            _require(
                not _contains_path(output, source),
                f"writing {output} would replace {source}",
            )
            _require(
                not _contains_path(source, output),
                f"{output} would be read as input from {source}",
            )


def _contains_path(folder: str, path: str) -> bool:
    return f"{posixpath.normpath(path)}/".startswith(
        f"{posixpath.normpath(folder).rstrip('/')}/"
    )
