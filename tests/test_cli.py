"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from contactmesh.__main__ import available_jobs, main


def test_lists_the_jobs():
    jobs = available_jobs()
    assert {"load_all_contacts", "check_schema", "person_clusters", "key_bounds"} <= set(jobs)
    assert "fresh_contact_table" not in jobs


def test_writes_a_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="contactmesh-cli-") + "/bounds"
    assert main(["key_bounds", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 6
