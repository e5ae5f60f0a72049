"""A job run again in its folder. All records here are made up for the tests."""

from __future__ import annotations

from shopflow.plans import reports


def test_retained_reports_are_empty_without_records(spark, tables):
    folder = tables()
    for report in (reports.retained_windows, reports.max_price_retained, reports.max_price_latest_window):
        assert report(spark, folder).isEmpty()
