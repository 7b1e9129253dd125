"""Jobs on contacts that are published in one step: a folder of their own,
which `contactmesh.operators.published` describes, instead of a catalog table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from contactmesh.jobs.sql import ALL_CONTACTS_SQL, BASE_CONTACTS_SQL, LOG_CONTACTS_SQL, VIOLATION_SQL
from contactmesh.operators.published import CONTACTS, live_files, merge_small_files, publish, read_published
from contactmesh.plans.loads import contacts
from contactmesh.plans.nightly import run_nightly_update
from contactmesh.session import job_load_ts, run_folder
from contactmesh.sources.tables import Sources

log = logging.getLogger(__name__)


def refresh_contact_table(spark: SparkSession, folder: str, load_ts=None, target: str | None = None) -> DataFrame:
    """Rebuild the contacts in the folder `target` from the six party tables,
    replacing all previous rows in one step; until then, and if the job fails,
    readers see the old ones."""
    store = target or run_folder(spark, "refresh")
    rows = contacts(Sources(spark, folder), load_ts=job_load_ts(spark, load_ts))
    publish(spark, store, {CONTACTS: rows}, live_files(spark, store))
    return read_published(spark, store)


def compact_contact_table(spark: SparkSession, folder: str, target_mb: float = 128) -> DataFrame:
    """Merge the small files that many appends have left in the published contacts
    in `folder`, and return the contacts, which stay the same."""
    report = merge_small_files(spark, folder, target_mb)
    log.info("%s: %s", folder, ", ".join(f"{k} {v}" for k, v in report.items()))
    return read_published(spark, folder)


def nightly_contact_update(spark: SparkSession, folder: str, load_ts=None, target: str | None = None) -> DataFrame:
    """One nightly run on the contacts in the folder `target`: the first stores the
    base contacts, later ones merge the new log rows. Returns the contacts."""
    store = target or run_folder(spark, "nightly")
    run_nightly_update(Sources(spark, folder), store, job_load_ts(spark, load_ts))
    return read_published(spark, store)


# The contacts after a refresh or after small files were merged: the full load.
PUBLISHED_CONTACTS_SQL = ALL_CONTACTS_SQL

# The contacts after the last nightly run: of each key, the newest valid row.
NIGHTLY_CONTACTS_SQL = f"""
SELECT DISTINCT * FROM ({BASE_CONTACTS_SQL}
UNION ALL
{LOG_CONTACTS_SQL}) WHERE NOT {VIOLATION_SQL}
QUALIFY row_number() OVER (PARTITION BY role_type, list_id
        ORDER BY scn DESC, update_time DESC NULLS LAST, row_id DESC) = 1"""
