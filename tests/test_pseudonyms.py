"""An export without members' ids and names decodes as the archive does, and gives none of them away."""

import hashlib
import hmac

import pytest

from conftest import DATA_ROOT, data_dir
from musterboard.operators.decode import DECODED_COLUMNS, decode_rows
from musterboard.operators.pseudonyms import Pseudonyms, hide_in_payloads
from musterboard.plans import upkeep
from musterboard.sources.tables import Tables

KEY = b"made up for the test"


def pseudonym(value, kind="id:", sign="U-"):
    return value and sign + hmac.new(KEY, (kind + value).encode(), hashlib.sha256).hexdigest().upper()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_decodes_as_the_archive(spark, scratch, scale):
    folder = f"{DATA_ROOT}/{scale}"
    got, old = upkeep.pseudonymous_export(spark, folder, f"{scratch}/{scale}", KEY), Tables(spark, folder)
    new = Tables(spark, f"{scratch}/{scale}")
    columns = DECODED_COLUMNS
    want = []
    for r in decode_rows(old.interactions).select(columns).collect():
        r = r.asDict()
        r["new_q_pax_id"] = pseudonym(r["new_q_pax_id"])
        r["actor_id"] = None if r["reason"] == "malformed" else pseudonym(r["actor_id"])
        want.append(tuple(r[c] for c in columns))
    assert sorted(map(tuple, decode_rows(got).select(columns).collect()), key=repr) == sorted(want, key=repr)
    assert got.where("payload is null").count() == decode_rows(old.interactions).where("reason = 'malformed'").count()

    for name in ("slots", "members", "rule_requests"):
        before = [r.asDict() for r in getattr(old, name).collect()]
        for r in before:
            for c in {"user_id", "q_pax_id"} & set(r):
                r[c] = pseudonym(r[c])
            for c in {"q_pax_name", "display_name", "real_name"} & set(r):
                r[c] = pseudonym(r[c], "name:", "Member ")
        table = getattr(new, name)
        assert sorted((tuple(r.values()) for r in before), key=repr) == sorted(map(tuple, table.collect()), key=repr)


def test_no_id_or_name_is_left_in_a_payload(spark):
    t = Tables(spark, data_dir("sf0.01"))
    ids = [r[0] for r in t.members.select("user_id").distinct().collect()]
    texts = [r[0] for r in hide_in_payloads(t.interactions, Pseudonyms(KEY)).select("payload").collect() if r[0]]
    words = set().union(*(set(x.replace('"', " ").split()) for x in texts))
    assert texts and not words & set(ids)
    # An edit view made up for the test, with the leader's name in two places.
    edit = ('{"user":{"id":"U1","name":"goose"},"view":{"blocks":[{"text":{"text":"Info:\\\\n2026-03-09 @ 0530 @ Park\\\\nQ: Goose"}},{"text":{"text":"Goose"}}]},'
            '"actions":[{"action_id":"submit_edit_event_button","value":"C1"}]}').replace("\\\\", "\\")
    kept = hide_in_payloads(spark.createDataFrame([(edit,)], "payload string"), Pseudonyms(KEY)).first()[0]
    assert "0530 @ Park" in kept and "oose" not in kept and '"U1"' not in kept


def test_key_must_be_long_enough():
    with pytest.raises(ValueError):
        Pseudonyms(b"short")
