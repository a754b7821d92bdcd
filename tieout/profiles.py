"""Configuration for the five source systems that the built-in jobs support.

Source column headers are defined only in this module. To add a system, write a config like these.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from tieout.config import (
    FOLDER_NAME,
    MONTH,
    NOT_EMPTY,
    PARENT_FOLDER,
    POSTING_DATE,
    SystemConfig,
)
from tieout.functions.amounts import MEASURES
from tieout.functions.dates import ISO_MONTH

SYSTEMS = ("a", "b", "c", "d", "e")
DAILY_SYSTEMS = ("a", "b", "e")
MONTHLY_SYSTEMS = ("c", "d")
TEXT_AMOUNT_SYSTEMS = ("b", "d")

# Reconciliation tolerance for the built-in jobs, in percent.
THRESHOLD = 25

SUM_MEASURES = dict.fromkeys(MEASURES, "sum")

_PERIOD_COLUMN = {
    "a": POSTING_DATE,
    "b": MONTH,
    "c": MONTH,
    "d": MONTH,
    "e": POSTING_DATE,
}

# Each system's source file headers, in order: date, charges, payments, adjustments and name.
_FILE_HEADERS = {
    "a": (
        "Date Post",
        "Amount Charge",
        "Payments",
        "Amount Adjust",
        "Practitioner Name",
    ),
    "b": (
        "Transaction Date",
        "Charges",
        "Payments",
        "Adjustments",
        "Practitioner Name",
    ),
    "c": (
        "Month",
        "Billed Charge",
        "Payment",
        "Contractual Adjustment",
        "Practitioner Name",
    ),
    "d": ("Ledger Date by Month", "Charge", "Total Payment", "Adjustment"),
    "e": ("PostingDate", "Charges", "Amount1", "Amount", "PracticeName"),
}

# The corresponding column names in the tables of loaded sheets.
_TABLE_COLUMNS = {
    "a": (
        "date_post",
        "amount_charge",
        "payments",
        "amount_adjust",
        "practitioner_name",
    ),
    "b": (
        "transaction_date",
        "charges",
        "payments",
        "adjustments",
        "practitioner_name",
    ),
    "c": (
        "month_text",
        "billed_charge",
        "payment",
        "contractual_adjustment",
        "practitioner_name",
    ),
    "d": ("ledger_date_by_month", "charge", "total_payment", "adjustment"),
    "e": ("postingdate", "charges", "amount1", "amount", "practicename"),
}


def _systems(headers: Mapping[str, Sequence[str]]) -> dict[str, SystemConfig]:
    return {
        name: SystemConfig(
            name=name,
            columns=dict(
                zip(
                    headers[name], (_PERIOD_COLUMN[name], *MEASURES, "db_practice_name")
                )
            ),
            staging_folder=f"staging/{name}",
            output_filename="summary.parquet",
            date_format=ISO_MONTH,
            add_columns={"practitioner": FOLDER_NAME},
            entity_column="practitioner",
        )
        for name in SYSTEMS
    }


FILE_SYSTEMS = _systems(_FILE_HEADERS)
LOADED_SYSTEMS = _systems(_TABLE_COLUMNS)

# Configs for system a's files with explicit sum aggregations, by posting date and by accounting month.
A_BY_POSTING_DATE = replace(
    FILE_SYSTEMS["a"],
    aggregate_functions=SUM_MEASURES,
    add_columns={"practitioner": FOLDER_NAME, "Source System": PARENT_FOLDER},
)
A_BY_MONTH = replace(
    A_BY_POSTING_DATE,
    columns={
        "Month": MONTH,
        **{
            header: name
            for header, name in A_BY_POSTING_DATE.columns.items()
            if name != POSTING_DATE
        },
    },
)


def _with_delivered_layout(system: SystemConfig) -> SystemConfig:
    headers = list(system.columns)
    return replace(
        system,
        columns=dict(zip(headers, (MONTH, "charge", "total_payment", "adjustment"))),
        filter_conditions={headers[0]: NOT_EMPTY},
    )


# Configs for system d that drop subtotal rows and keep its own amount columns, which are not reconciled.
D_AS_DELIVERED = _with_delivered_layout(FILE_SYSTEMS["d"])
LOADED_D_AS_DELIVERED = _with_delivered_layout(LOADED_SYSTEMS["d"])
