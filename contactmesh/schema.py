"""Fixed schemas of the source tables and of the contact table.

The contact table is the one denormalised output of the loader: one row per
party (policy holder, insured or beneficiary) with cleaned contact fields,
lineage columns copied from the source row and two audit timestamps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 15 columns of the contact table, in table order.
CONTACT_SCHEMA = T.StructType(
    [
        T.StructField("role_type", T.IntegerType(), False),
        T.StructField("list_id", T.LongType(), False),
        T.StructField("policy_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("certi_code", T.StringType(), True),
        T.StructField("mobile_tel", T.StringType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("update_time", T.TimestampNTZType(), True),
        T.StructField("address_id", T.LongType(), True),
        T.StructField("address_1", T.StringType(), True),
        T.StructField("insert_timestamp", T.TimestampNTZType(), True),
        T.StructField("update_timestamp", T.TimestampNTZType(), True),
        T.StructField("scn", T.LongType(), True),
        T.StructField("commit_scn", T.LongType(), True),
        T.StructField("row_id", T.StringType(), True),
    ]
)
CONTACT_COLUMNS = [f.name for f in CONTACT_SCHEMA.fields]

# Columns that must never be NULL in the contact table, and its intended key.
NOT_NULL_COLUMNS = ("role_type", "list_id")
PRIMARY_KEY = ("role_type", "list_id")

# Width limits of the contact table's string columns, in UTF-8 bytes.
BYTE_LIMITS = {
    "name": 300,
    "certi_code": 50,
    "mobile_tel": 40,
    "email": 100,
    "address_1": 600,
    "row_id": 18,
}

# Columns a lookup layout may cluster on and index (compared ignoring case).
LOOKUP_COLUMNS = (
    "address_1",
    "email",
    "mobile_tel",
    "certi_code",
    "policy_id",
    "update_time",
    "update_timestamp",
)

# Role codes of the contact table.
ROLE_HOLDER, ROLE_INSURED, ROLE_BENEFICIARY = 1, 2, 3


@dataclass(frozen=True)
class PartyTable:
    """One of the six party source tables."""

    name: str
    role_type: int
    source: str  # "base" or "log"

    @property
    def key(self) -> str:
        """Column by which the table is split into load ranges."""
        return "log_id" if self.source == "log" else "list_id"

    @property
    def is_log(self) -> bool:
        return self.source == "log"


PARTY_TABLES = (
    PartyTable("t_policy_holder", ROLE_HOLDER, "base"),
    PartyTable("t_insured_list", ROLE_INSURED, "base"),
    PartyTable("t_contract_bene", ROLE_BENEFICIARY, "base"),
    PartyTable("t_policy_holder_log", ROLE_HOLDER, "log"),
    PartyTable("t_insured_list_log", ROLE_INSURED, "log"),
    PartyTable("t_contract_bene_log", ROLE_BENEFICIARY, "log"),
)
BASE_TABLES = tuple(t for t in PARTY_TABLES if not t.is_log)
LOG_TABLES = tuple(t for t in PARTY_TABLES if t.is_log)

CONTRACT_TABLE = "t_contract_master"
CHANGE_TABLE = "t_policy_change"
ADDRESS_TABLE = "t_address"


def party_table(name: str) -> PartyTable:
    """Look a party table up by name, ignoring case; unknown names raise."""
    wanted = name.strip().lower()
    for table in PARTY_TABLES:
        if table.name == wanted:
            return table
    raise ValueError(
        f"unknown party table {name!r}; expected one of "
        + ", ".join(t.name.upper() for t in PARTY_TABLES)
    )


# Columns every party table carries, with the types the loads read.
BASE_PARTY_COLUMNS = (
    ("list_id", "bigint"),
    ("policy_id", "bigint"),
    ("name", "string"),
    ("certi_code", "string"),
    ("mobile_tel", "string"),
    ("email", "string"),
    ("update_time", "timestamp_ntz"),
    ("address_id", "bigint"),
    ("src_rowid", "string"),
    ("src_scn", "bigint"),
)
LOG_EXTRA_COLUMNS = (
    ("log_id", "bigint"),
    ("policy_chg_id", "bigint"),
    ("last_cmt_flg", "string"),
)

# Expected columns of each source table, as (column, Spark simple type name).
SOURCE_COLUMNS = {
    **{t.name: BASE_PARTY_COLUMNS for t in BASE_TABLES},
    **{t.name: BASE_PARTY_COLUMNS + LOG_EXTRA_COLUMNS for t in LOG_TABLES},
    CONTRACT_TABLE: (("policy_id", "bigint"), ("liability_state", "int")),
    CHANGE_TABLE: (("policy_chg_id", "bigint"), ("policy_chg_status", "int")),
    ADDRESS_TABLE: (("address_id", "bigint"), ("address_1", "string")),
}

# Columns read from each source table: the load columns, plus the contract a
# policy change belongs to (used by the dangling-reference report).
READ_COLUMNS = {
    **SOURCE_COLUMNS,
    CHANGE_TABLE: SOURCE_COLUMNS[CHANGE_TABLE] + (("policy_id", "bigint"),),
}

# Source columns of a log row, in log-table order.
LOG_ROW_COLUMNS = (
    "log_id",
    "list_id",
    "policy_id",
    "name",
    "certi_code",
    "mobile_tel",
    "email",
    "update_time",
    "address_id",
    "src_rowid",
    "src_scn",
    "policy_chg_id",
    "last_cmt_flg",
)
BASE_ROW_COLUMNS = tuple(c for c, _ in BASE_PARTY_COLUMNS)

# Default gate codes: contracts kept by base loads, changes kept by log loads.
IN_FORCE_STATE = 0
COMPLETED_CHANGE_STATUS = 2
COMMITTED_FLAG = "Y"

# Default width of a fixed key range.
RANGE_STEP = 100_000
