"""Test that owner name matching avoids broadcast joins, regardless of the estimated input size."""

from filingworks.analytics import identity
from filingworks.scratch import materialize
from tests.builders import owner, submission, write_tables
from tests.compare import get_final_plan


def test_names_and_patterns_are_never_broadcast(spark, tmp_path, monkeypatch):
    names = {"O1": "Ann Lee", "O2": "ANN LEE.", "O3": "Anne Lee", "O4": "Bo Ray"}
    owners = [owner("A", cik, rptownername=name) for cik, name in names.items()]
    data_dir = write_tables(tmp_path, submissions=[submission("A")], owners=owners)
    plans = []

    def materialize_spy(df):
        plans.append(get_final_plan(df))
        return materialize(df)

    monkeypatch.setattr(identity, "materialize", materialize_spy)
    matches = materialize_spy(identity.owner_name_matches(spark, data_dir))
    assert sorted(matches.collect()) == [
        ("O1", "O2", 0, 1),
        ("O1", "O3", 1, 1),
        ("O2", "O3", 1, 1),
    ]
    assert not any("Broadcast" in plan for plan in plans)
