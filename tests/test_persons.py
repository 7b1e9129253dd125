"""Jobs on persons' details against reference SQL, and the tokens' secrecy."""

from __future__ import annotations

import hashlib
import hmac
from collections import defaultdict

import pytest

from contactmesh.jobs import persons as P
from contactmesh.jobs.loading import contact_rows
from contactmesh.operators.privacy import pseudonymise_contacts

from conftest import assert_same_rows

CASES = [
    (P.complete_contacts, P.COMPLETED_CONTACTS_SQL),
    (P.outdated_contacts, P.OUTDATED_CONTACTS_SQL),
    (P.match_changed_contacts, P.MATCHED_CHANGES_SQL),
    (P.merge_addresses, P.MERGED_ADDRESSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), duck_odd, sql)


def test_ways_of_writing_an_address(spark):
    texts = ["臺北市 中正區１２號", "台北市中正區12號", "Ａb\u00a0C", "aBc", None, " \u3000", "x\x00y"]
    rows = spark.createDataFrame(list(enumerate(texts)), "address_id long, address_1 string")
    found = {r["address_id"]: (r["main_address_id"], r["addresses"]) for r in P.sharing.merge_addresses(rows).collect()}
    assert found == {0: (0, 2), 1: (0, 2), 2: (2, 2), 3: (2, 2), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


SECRET = b"made up for this test"


def test_tokens_are_keyed_hashes(spark, odd, tmp_path):
    copy = P.pseudonymise_contacts(spark, odd, SECRET, str(tmp_path / "copy"))
    rows = contact_rows(spark, odd)
    assert copy.columns == ["role_type", "list_id", "policy_id", "person", "name", "mobile_tel", "email", "address_1", "update_time"]
    names = {r["name"] for r in rows.select("name").distinct().collect()}
    tokens = {hmac.new(SECRET, f"name:{n}".encode(), hashlib.sha256).hexdigest() if n else None for n in names}
    assert {r["name"] for r in copy.select("name").distinct().collect()} == tokens
    assert copy.count() == rows.count()
    other = pseudonymise_contacts(rows.limit(50), b"another one")
    assert not {r["name"] for r in other.collect()} & (tokens - {None})
    with pytest.raises(ValueError):
        pseudonymise_contacts(rows, b"")


def test_secret_shows_nowhere(spark, odd, tmp_path, capfd):
    copy = pseudonymise_contacts(contact_rows(spark, odd), SECRET)
    copy.write.parquet(str(tmp_path / "copy"))
    copy.explain("extended")
    copy.explain("codegen")
    plans = capfd.readouterr().out.encode() + copy._jdf.queryExecution().toString().encode()
    written = b"".join(f.read_bytes() for f in (tmp_path / "copy").iterdir())
    shown = defaultdict(bytes, plans=plans, written=written)
    for pad in (0, 0x36, 0x5C):
        key = bytes(b ^ pad for b in SECRET)
        for form in (key, key.hex().encode(), key.hex().upper().encode(), ", ".join(map(str, key)).encode()):
            assert not [where for where, text in shown.items() if form in text]
