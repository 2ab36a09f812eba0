"""Changes between two states of the serving tables, and repeated publications."""

from __future__ import annotations

from mailfold.operators import serving
from mailfold.plans import campaigns
from mailfold.sources import sinks

SCHEMA = "store_id string, title string, sales long, tags array<string>"


def test_changed_columns_of_updates_and_inserts(spark):
    old = [("same", None, 1, ["a", None]), ("null", None, None, None), ("order", "t", 1, ["a", "b"]), ("gone", "t", 1, None), ("case", "T", 1, [])]
    new = [("same", None, 1, ["a", None]), ("null", "", 0, []), ("order", "t", 2, ["b", "a"]), ("new", None, None, None), ("case", "t", 1, [None])]
    old, new = spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)
    found = {r.row_key: (r.change, r.changed_columns) for r in serving.table_changes(new, old, "store_id").collect()}
    assert found == {"null": ("update", ["sales", "tags", "title"]), "order": ("update", ["sales", "tags"]), "new": ("insert", None),
                     "case": ("update", ["tags", "title"])}
    assert serving.table_changes(new, new, "store_id").count() == 0


def test_publishing_twice_sends_nothing_new(spark, sf001, tmp_path, monkeypatch):
    sent = []
    monkeypatch.setattr(sinks, "publish_jdbc", lambda rows, *_: sent.append(rows.count()))
    for _ in range(2):
        campaigns.publish_serving_tables(spark, sf001, "jdbc:none", str(tmp_path / "published"))
    assert sent[0] > 0 == sent[1]
