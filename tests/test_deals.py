"""The deal board on hand-built deals, odd ones included (companies and addresses are made up)."""

from __future__ import annotations

import datetime as dt

import pytest

from mailfold.operators import deals

SCHEMA = ("id long, company_name string, contact_name string, email string, phone string, deal_value double, "
          "status string, created_at timestamp, churn_date timestamp")
T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)
ROWS = [
    (1, "Acme Shop", "Jane Roe", "jane@acme.io", None, 100.0, "Trial", T0, None),
    (2, "Bolt", "Sam Poe", "sam@bolt.io", "555", 250.0, "Subscribed", T0, None),
    (3, "Cog", "Ann Lee", "ann@cog.io", None, None, "Subscribed", T0, T1),   # churned, no value
    (4, None, "Nobody", None, None, 50.0, "Trial", T0, T1),                   # churned trial, NULL company
    (5, "Dim", "Dee", "dee@dim.io", None, 10.0, "Lead", T0, None),            # in no list
]


@pytest.fixture()
def board(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_board_lists_overlap_and_label_prefers_churned(board):
    got = sorted((r.board, r.id, r.label) for r in deals.filter_deals(board).collect())
    assert got == [("Churned", 3, "Churned"), ("Churned", 4, "Churned"), ("Subscribed", 2, "Subscribed"),
                   ("Subscribed", 3, "Churned"), ("Trial", 1, "Trial"), ("Trial", 4, "Churned")]


def test_search_and_stage_filter(board):
    got = sorted((r.board, r.id) for r in deals.filter_deals(board, "ACME").collect())
    assert got == [("Trial", 1)]
    got = sorted((r.board, r.id) for r in deals.filter_deals(board, "o", "churned").collect())
    # Every deal holds an "o"; the churned filter keeps deals 3 and 4 in each list that shows them.
    assert got == [("Churned", 3), ("Churned", 4), ("Subscribed", 3), ("Trial", 4)]
    assert deals.filter_deals(board, "zzz").count() == 0
    with pytest.raises(ValueError):
        deals.filter_deals(board, "", "lost")


def test_kpis_match_python(board):
    row = deals.deal_kpis(board).collect()[0]
    values = [r[5] or 0.0 for r in ROWS]
    subscribed = [r for r in ROWS if r[6] == "Subscribed"]
    assert (row.deals, row.trial, row.subscribed, row.churned) == (5, 2, 2, 2)
    assert row.subscribed_revenue == sum(r[5] or 0.0 for r in subscribed)
    assert row.avg_deal_value == pytest.approx(sum(values) / len(ROWS))
    assert row.subscribed_pct == pytest.approx(len(subscribed) * 100.0 / len(ROWS))


def test_kpis_of_no_deals(spark):
    row = deals.deal_kpis(spark.createDataFrame([], SCHEMA)).collect()[0]
    assert (row.deals, row.subscribed_revenue, row.avg_deal_value, row.subscribed_pct) == (0, 0.0, 0.0, 0.0)
