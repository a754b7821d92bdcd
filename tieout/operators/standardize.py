"""Standardization of a source system's rows to the configured column names and types.

The input is a DataFrame of *source rows*, regardless of the original format:

- ``source_system`` and ``practitioner``: the two folders that the row was read from;
- ``file_path`` or ``file_id``, and ``row_no``: the row's position in the source;
- ``cells``: a struct with a field for each normalized header in the system's config.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tieout.config import FOLDER_NAME, MONTH, SystemConfig
from tieout.functions.amounts import MEASURES, parse_amount
from tieout.functions.comparison import all_of
from tieout.functions.dates import clean_month_text, format_period
from tieout.functions.text import column, is_filled, normalize_header, quote_identifier
from tieout.operators.dating import parse_date_column

_NULL_CELL_SQL = "CAST(NULL AS string)"
_POSITION_COLUMNS = ("file_path", "file_id", "row_no")

# Maps each role to the line column that holds its raw cell text.
ROLE_CELLS = {
    "date": "date_cell",
    **{m: f"{m}_cell" for m in MEASURES},
    "name": "db_practice_name",
}


def position_columns(df: DataFrame) -> list[str]:
    """The columns that say where a row stood, and so order the rows of a group."""
    existing_cols = df.columns
    return [name for name in _POSITION_COLUMNS if name in existing_cols]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def to_source_rows(
    df: DataFrame, system: SystemConfig, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert a DataFrame whose column names are the system's headers to source rows.

    Requires a ``practitioner`` column. Missing headers produce null cells. ``keep`` lists
    additional columns to pass through unchanged.
    """
    column_by_header: dict[str | None, str] = {}
    for name in df.columns:
        if column_by_header.setdefault(normalize_header(name), name) != name:
            raise ValueError(
                f"two columns are named {normalize_header(name)!r} once normalized"
            )
    cell_exprs = (
        f"{quote_identifier(column_by_header[header]) if header in column_by_header else _NULL_CELL_SQL} AS {quote_identifier(header)}"
        for header in system.source_headers
    )
    return df.select(
        F.lit(system.name).alias("source_system"),
        *position_columns(df),
        "practitioner",
        *keep,
        F.expr(f"struct({', '.join(cell_exprs)}) AS cells"),
    )


def _cell(header: str | None, data_type: str = "string") -> str:
    """Build SQL that casts a header's cell to ``data_type``, or yields null if there is no header."""
    cell_sql = (
        f"cells.{quote_identifier(normalize_header(header))}"
        if header
        else _NULL_CELL_SQL
    )
    return f"try_cast({cell_sql} AS {data_type})"


def _numeric_headers(df: DataFrame) -> set[str]:
    cells_schema = df.schema["cells"].dataType
    return {
        field.name for field in cells_schema if isinstance(field.dataType, NumericType)
    }


def passes_filters(system: SystemConfig) -> Column:
    """Return whether a source row meets the system's ``not_empty`` conditions."""
    return all_of(
        [
            F.lit(True),
            *(is_filled(cell_text(header)) for header in system.filter_conditions),
        ]
    )


def cell_text(header: str | None) -> Column:
    """Return a source row's cell for ``header`` as a string; null if there is no header."""
    return F.expr(_cell(header))


def apply_filters(df: DataFrame, system: SystemConfig) -> DataFrame:
    return df.filter(passes_filters(system)) if system.filter_conditions else df


def map_columns(df: DataFrame, system: SystemConfig, *extra_cols: Column) -> DataFrame:
    """Select, cast and rename the mapped cells, and add the folder-derived columns.

    All renames apply at once, so one column's output name may be another's source header. A
    folder-derived column overwrites a mapped column of the same name.
    """
    numeric_headers = _numeric_headers(df)
    output_cols = {}
    for header, name in system.mapping.items():
        if name not in system.amount_columns:
            output_cols[name] = F.expr(_cell(header))
        elif header in numeric_headers:
            output_cols[name] = F.expr(_cell(header, system.amount_type))
        else:
            output_cols[name] = parse_amount(F.expr(_cell(header)), system.amount_type)
    for name, folder in system.add_columns.items():
        output_cols[name] = F.col(
            "practitioner" if folder == FOLDER_NAME else "source_system"
        )
    return df.select(
        *position_columns(df),
        *(v.alias(name) for name, v in output_cols.items()),
        *extra_cols,
    )


def label_period(df: DataFrame, system: SystemConfig, period: str | None) -> DataFrame:
    """Replace the dates in the ``period`` column with period labels; null where there is no date.

    Without a ``date_format``, values are unchanged and each distinct string is a separate period.
    """
    if period is None or system.date_format is None:
        return df
    date_text = clean_month_text(column(period)) if period == MONTH else column(period)
    format_label = partial(format_period, date_format=system.date_format)
    return parse_date_column(df, period, date_text, system.date_patterns, format_label)


def standardize(
    df: DataFrame, system: SystemConfig, period: str | None = None
) -> DataFrame:
    """Filter, map and label source rows. ``period`` defaults to the system's period column."""
    mapped_df = map_columns(apply_filters(df, system), system)
    return label_period(mapped_df, system, period or system.period_column())


def group_by_parsing_rules(systems: Iterable[SystemConfig]) -> list[list[SystemConfig]]:
    """Group systems by date patterns and amount type, so each group can share parsing expressions."""
    groups: dict[tuple, list[SystemConfig]] = {}
    for system in systems:
        groups.setdefault((*system.date_patterns, system.amount_type), []).append(
            system
        )
    return list(groups.values())


def to_lines(sources: Sequence[tuple[SystemConfig, DataFrame]]) -> DataFrame:
    """Conform source rows from multiple systems to the common schema used by the analyses.

    Instead of ``cells``, *lines* have ``date_cell`` and its parsed ``line_date``, each measure's amount
    with its raw text in ``<measure>_cell`` (null for numeric sources), and ``db_practice_name``.
    """
    dfs_by_system = {
        system.name: _select_role_cells(apply_filters(df, system), system)
        for system, df in sources
    }
    return union_by_name(
        parse_role_cells(
            union_by_name(dfs_by_system[system.name] for system in group), group
        )
        for group in group_by_parsing_rules(system for system, _ in sources)
    )


def _select_role_cells(df: DataFrame, system: SystemConfig) -> DataFrame:
    roles = system.roles
    numeric_headers = _numeric_headers(df)
    cell_exprs = []
    for role, name in ROLE_CELLS.items():
        header = roles.get(role)
        if role in MEASURES and normalize_header(header) in numeric_headers:
            cell_exprs.append(f"{_cell(header, system.amount_type)} AS {role}")
        else:
            cell_exprs.append(f"{_cell(header)} AS {name}")
    return df.selectExpr("* EXCEPT (cells)", *cell_exprs)


def parse_role_cells(df: DataFrame, systems: Sequence[SystemConfig]) -> DataFrame:
    """Parse rows with ``ROLE_CELLS`` columns, or numeric amounts in their place, into lines.

    All systems must share the same parsing rules (see ``group_by_parsing_rules``).
    """
    existing_cols = set(df.columns)
    reference_system = systems[0]
    amount_cols = {}
    for measure in MEASURES:
        cell_col = ROLE_CELLS[measure]
        if cell_col in existing_cols:
            parsed = parse_amount(F.col(cell_col), reference_system.amount_type)
            amount_cols[measure] = (
                F.coalesce(measure, parsed) if measure in existing_cols else parsed
            )
        else:
            amount_cols[cell_col] = F.lit(None).cast("string")
    monthly_systems = [
        system.name for system in systems if system.period_column() == MONTH
    ]
    date_text = F.col("date_cell")
    date_text = F.when(
        F.col("source_system").isin(monthly_systems), clean_month_text(date_text)
    ).otherwise(date_text)
    return parse_date_column(
        df.withColumns(amount_cols),
        "line_date",
        date_text,
        reference_system.date_patterns,
    )
