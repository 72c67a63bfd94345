"""Run parameters: windows across year boundaries and session overrides."""

import datetime as dt

from costlens.config import RunParams
from costlens.plans.suite import due_reports

UTC = dt.timezone.utc


def test_windows_cross_year_boundaries():
    p = RunParams(as_of=dt.datetime(2024, 1, 30, 12, tzinfo=UTC))
    assert p.key_metrics_window == (dt.date(2023, 11, 1), dt.date(2024, 2, 1))
    assert p.usage_window == (dt.date(2023, 12, 1), dt.date(2024, 2, 1))
    december = RunParams(as_of=dt.datetime(2023, 12, 31, 23, 59, tzinfo=UTC))
    assert december.key_metrics_window == (dt.date(2023, 10, 1), dt.date(2024, 1, 1))
    assert p.fresh_cutoff == dt.datetime(2024, 1, 28, 12, tzinfo=UTC)
    assert p.stall_cutoff == dt.datetime(2024, 1, 30, 11, 50, tzinfo=UTC)


def test_as_of_in_another_zone_is_read_as_the_same_instant():
    zone = dt.timezone(dt.timedelta(hours=-5))
    p = RunParams(as_of=dt.datetime(2024, 1, 30, 20, 0, tzinfo=zone))
    assert p.as_of_date == dt.date(2024, 1, 31)


def test_session_settings_override_defaults(spark):
    spark.conf.set("costlens.asOf", "2024-02-04T08:00:00Z")
    spark.conf.set("costlens.excludedOrgs", "a, b")
    try:
        p = RunParams.from_conf(spark)
    finally:
        spark.conf.unset("costlens.asOf")
        spark.conf.unset("costlens.excludedOrgs")
    assert p.as_of == dt.datetime(2024, 2, 4, 8, tzinfo=UTC)
    assert p.excluded_orgs == ("a", "b")
    assert RunParams.from_conf(spark) == RunParams()


def test_weekly_reports_are_due_on_sundays_only():
    tuesday = RunParams(as_of=dt.datetime(2024, 1, 30, 12, tzinfo=UTC))
    sunday = RunParams(as_of=dt.datetime(2024, 2, 4, 12, tzinfo=UTC))
    assert len(due_reports(tuesday)) == 37
    assert len(due_reports(sunday)) == 40
    other_namespace = tuesday.replace(namespace="staging")
    assert len(due_reports(other_namespace)) == 37 - 14
