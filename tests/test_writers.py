"""Table writers run twice: repeated runs add nothing, and a broken change leaves the table readable."""

from __future__ import annotations

import pytest

from mailfold.plans import campaigns
from mailfold.sources import sinks
from mailfold.streaming import ingest as stream


def test_refreshing_the_mart_twice_keeps_its_rows(spark, sf001, tmp_path):
    target = str(tmp_path / "campaigns")
    campaigns.refresh_campaign_mart(spark, sf001, target)
    first = sinks.read_current(spark, target).count()
    campaigns.refresh_campaign_mart(spark, sf001, target)
    assert sinks.read_current(spark, target).count() == first > 0


def test_a_snapshot_stays_current_until_the_next_is_complete(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "table")
    sinks.write_snapshot(spark.range(3), target)

    def crash(*_):
        raise OSError("lost before the pointer moved")

    with monkeypatch.context() as broken:
        broken.setattr(sinks, "_point_to", crash)
        with pytest.raises(OSError):
            sinks.write_snapshot(spark.range(5), target)
    assert sinks.read_current(spark, target).count() == 3
    sinks.write_snapshot(spark.range(5), target)
    assert sinks.read_current(spark, target).count() == 5


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    assert stream.appended_rows(spark, str(tmp_path / "none")).count() == 0
    empty = str(tmp_path / "empty")
    spark.createDataFrame([], stream.APPENDED_SCHEMA).write.partitionBy("batch_id").parquet(f"{empty}/emails")
    assert stream.appended_rows(spark, empty).count() == 0
    (tmp_path / "bad" / "emails").mkdir(parents=True)
    (tmp_path / "bad" / "emails" / "part.parquet").write_text("not a parquet file, made up for this test")
    with pytest.raises(Exception):
        stream.appended_rows(spark, str(tmp_path / "bad")).count()
