"""Run parameters.

One frozen object carries every value a run depends on: the clock (``as_of``),
the cohort rules and the look-back windows.  Nothing in the library reads the
wall clock, so a rerun with the same parameters reproduces the same results.

Values can be overridden per session through Spark configuration keys
(``costlens.asOf``, ``costlens.houseDomain``, ...), which is how a scheduler
passes the run date to a job.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from dataclasses import dataclass, field

UTC = dt.timezone.utc


def _parse_ts(text: str) -> dt.datetime:
    value = dt.datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def _split(text: str) -> tuple[str, ...]:
    return tuple(part.strip() for part in text.split(",") if part.strip())


@dataclass(frozen=True)
class RunParams:
    """Everything a run depends on besides its input tables.

    The defaults are the production deployment profile: the service operator's
    own e-mail domain, the internal organisations and tenant that are kept out
    of customer metrics, and the snapshot instant the reports are computed for.
    """

    # The instant the run reports on; every "now" in the reports is this value.
    as_of: dt.datetime = dt.datetime(2024, 1, 30, 12, 0, 0, tzinfo=UTC)
    # E-mail domain of the service operator's own staff.
    house_domain: str = "house.example"
    # Organisations that left and whose data has to go.
    departed_orgs: tuple[str, ...] = ("11000004", "11000007")
    # Organisations excluded from the external customer cohort.
    excluded_orgs: tuple[str, ...] = ("11000004", "11000007")
    # Tenants excluded from the key-metrics pipelines.
    excluded_tenants: tuple[str, ...] = ("org11000006",)
    # Tenant schema name prefixes that mark a customer tenant (case-sensitive).
    tenant_prefixes: tuple[str, ...] = ("acct", "org")
    # Provider types that mark a tenant as running clusters.
    cluster_provider_types: tuple[str, ...] = ("OCP",)
    # A provider is fresh when its data arrived within this period.
    freshness: dt.timedelta = dt.timedelta(hours=48)
    # A partly processed manifest counts as stalled after this much silence.
    stall: dt.timedelta = dt.timedelta(minutes=10)
    # Key-metrics window: current month plus this many months before it.
    key_metrics_months: int = 2
    # Usage window (node and size reports): current month plus this many before.
    usage_months: int = 1
    # Namespace label attached to gauge samples and used to select reports.
    namespace: str = "production"
    # Weekday (Monday=0 ... Sunday=6) on which weekly reports are due.
    weekly_day: int = 6
    # Whether the daily key-metrics reports are part of the run.
    run_daily: bool = True
    # Namespace in which the adoption reports run.
    adoption_namespace: str = field(default="production")

    # ---- derived values -------------------------------------------------
    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.astimezone(UTC).date()

    @property
    def fresh_cutoff(self) -> dt.datetime:
        """Instants at or after this are 'within the freshness period'."""
        return self.as_of - self.freshness

    @property
    def stall_cutoff(self) -> dt.datetime:
        return self.as_of - self.stall

    def month_bounds(self, months_back: int) -> tuple[dt.date, dt.date]:
        """Half-open ``[start, end)``: first day of the month ``months_back``
        months before ``as_of``'s month, up to the first day of the next month."""
        first = self.as_of_date.replace(day=1)
        total = first.year * 12 + (first.month - 1) - months_back
        start = dt.date(total // 12, total % 12 + 1, 1)
        total_end = first.year * 12 + first.month
        end = dt.date(total_end // 12, total_end % 12 + 1, 1)
        return start, end

    @property
    def key_metrics_window(self) -> tuple[dt.date, dt.date]:
        return self.month_bounds(self.key_metrics_months)

    @property
    def usage_window(self) -> tuple[dt.date, dt.date]:
        return self.month_bounds(self.usage_months)

    @property
    def weekly_due(self) -> bool:
        return self.as_of_date.weekday() == self.weekly_day

    def replace(self, **changes) -> "RunParams":
        return dataclasses.replace(self, **changes)

    # ---- configuration --------------------------------------------------
    _CONF_KEYS = {
        "as_of": ("costlens.asOf", _parse_ts),
        "house_domain": ("costlens.houseDomain", str),
        "excluded_orgs": ("costlens.excludedOrgs", _split),
        "departed_orgs": ("costlens.departedOrgs", _split),
        "excluded_tenants": ("costlens.excludedTenants", _split),
        "tenant_prefixes": ("costlens.tenantPrefixes", _split),
        "namespace": ("costlens.namespace", str),
        "key_metrics_months": ("costlens.keyMetricsMonths", int),
        "weekly_day": ("costlens.weeklyDay", int),
        "run_daily": ("costlens.runDaily", lambda s: s.strip().lower() == "true"),
    }

    @classmethod
    def from_conf(cls, spark) -> "RunParams":
        """Defaults overridden by any ``costlens.*`` key set on the session."""
        changes = {}
        for name, (key, parse) in cls._CONF_KEYS.items():
            value = spark.conf.get(key, None)
            if value is not None:
                changes[name] = parse(value)
        return cls(**changes)
