"""Input tables for the built-in jobs, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.amounts import AMOUNT_TYPE
from tieout.storage import read_parquet

_FILE_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"
_LINE_DDL = "file_id bigint, row_no int, practitioner string, received_at timestamp_ntz"
_POSTING_DDL = "account_id bigint, procedure_code string, notes string"
_LEDGER_AMOUNTS_DDL = f"ledger_charges {AMOUNT_TYPE}, ledger_payments {AMOUNT_TYPE}, ledger_adjustments {AMOUNT_TYPE}"

SCHEMAS = {
    "export_files": _FILE_SCHEMA,
    "ledger_files": _FILE_SCHEMA,
    "export_a": f"""{_LINE_DDL}, date_post string,
        amount_charge {AMOUNT_TYPE}, payments {AMOUNT_TYPE}, amount_adjust {AMOUNT_TYPE},
        practitioner_name string, month_text string, {_POSTING_DDL}""",
    "export_b": f"""{_LINE_DDL}, transaction_date string,
        charges string, payments string, adjustments string,
        practitioner_name string, {_POSTING_DDL}""",
    "export_c": f"""{_LINE_DDL}, month_text string,
        billed_charge {AMOUNT_TYPE}, payment {AMOUNT_TYPE}, contractual_adjustment {AMOUNT_TYPE},
        practitioner_name string, procedure_code string""",
    "export_d": f"""{_LINE_DDL}, ledger_date_by_month string,
        charge string, total_payment string, adjustment string""",
    "export_e": f"""{_LINE_DDL}, postingdate string,
        charges {AMOUNT_TYPE}, amount1 {AMOUNT_TYPE}, amount {AMOUNT_TYPE}, practicename string""",
    "ledger_entries": f"matchkey string, {_LEDGER_AMOUNTS_DDL}, memo string",
    "ledger_changes": f"""change_id bigint, matchkey string, is_delete boolean, {_LEDGER_AMOUNTS_DDL},
        changed_at timestamp_ntz, received_at timestamp_ntz""",
    "review_notes": """note_id bigint, concat_key string, noted_at timestamp_ntz,
        cause string, comment_text string""",
    "folder_renames": """rename_id bigint, old_name string, new_name string,
        renamed_at timestamp_ntz""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a Parquet file or folder using its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])
