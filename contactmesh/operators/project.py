"""Mapping party rows to the 15 contact columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactmesh.functions.fields import (
    empty_to_null,
    normalize_email,
    trim_address,
    truncate_to_day,
)
from contactmesh.schema import ROLE_BENEFICIARY


def load_timestamp(load_ts: dt.datetime | str | None) -> dt.datetime:
    """The audit time of one load: the given value, else now (job start)."""
    if load_ts is None:
        return dt.datetime.now().replace(tzinfo=None)
    if isinstance(load_ts, str):
        return dt.datetime.fromisoformat(load_ts)
    if isinstance(load_ts, dt.date) and not isinstance(load_ts, dt.datetime):
        return dt.datetime(load_ts.year, load_ts.month, load_ts.day)
    return load_ts.replace(tzinfo=None)


def audit_time(load_ts: dt.datetime) -> Column:
    """One literal for both audit columns of a load, as a zone-less timestamp.
    It goes through text: a datetime would pass the machine's time zone."""
    return F.lit(load_ts.isoformat(sep=" ")).cast("timestamp_ntz")


def contact_columns(
    role: Column | int,
    load_ts: dt.datetime,
    keep_time: bool = False,
    role_name: str = "role_type",
) -> list[Column]:
    """Select list turning a party row (with ``address_1`` attached) into a
    contact row.

    ``role`` is a literal role code or a column holding one. Name, certificate
    code and mobile pass through, '' becoming NULL; e-mail is lower-cased,
    stripped and NULL for beneficiaries; the address is stripped; update time
    is cut to midnight unless ``keep_time``; both SCN columns copy the source
    commit number (NULL as 0); row_id copies the source row address.
    """
    role_col = (F.lit(role) if isinstance(role, int) else role).cast("int")
    ts = audit_time(load_ts)
    update_time = F.col("update_time").cast("timestamp_ntz")
    if not keep_time:
        update_time = truncate_to_day(update_time)
    if isinstance(role, int):
        email = F.lit(None).cast("string") if role == ROLE_BENEFICIARY else normalize_email("email")
    else:
        email = F.when(role_col != F.lit(ROLE_BENEFICIARY), normalize_email("email"))
    scn = F.coalesce(F.col("src_scn").cast("long"), F.lit(0).cast("long"))
    cols = [
        role_col.alias("role_type"),
        F.coalesce(F.col("list_id").cast("long"), F.lit(0).cast("long")).alias("list_id"),
        F.col("policy_id").cast("long").alias("policy_id"),
        empty_to_null("name").alias("name"),
        empty_to_null("certi_code").alias("certi_code"),
        empty_to_null("mobile_tel").alias("mobile_tel"),
        email.alias("email"),
        update_time.alias("update_time"),
        F.col("address_id").cast("long").alias("address_id"),
        trim_address("address_1").alias("address_1"),
        ts.alias("insert_timestamp"),
        ts.alias("update_timestamp"),
        scn.alias("scn"),
        scn.alias("commit_scn"),
        empty_to_null("src_rowid").alias("row_id"),
    ]
    return cols


def project_contact(
    df: DataFrame,
    role: Column | int | str,
    load_ts: dt.datetime | str | None = None,
    keep_time: bool = False,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Project party rows (address attached) to the contact table's columns.

    ``role`` may be a role code, or the name of a column holding it. Columns
    named in ``extra`` (for example ``log_id``) are kept after the 15.
    """
    role_arg = F.col(role) if isinstance(role, str) else role
    cols = contact_columns(role_arg, load_timestamp(load_ts), keep_time)
    return df.select(*cols, *[F.col(c) for c in extra])
