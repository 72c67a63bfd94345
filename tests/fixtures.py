"""Build a tiny table folder from hand-written rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from costlens.sources.schemas import TABLES

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def dec(text: str) -> decimal.Decimal:
    return decimal.Decimal(text)


def write_tables(spark, root: str, **tables: list[dict]) -> str:
    """Write every input table under ``root``; unspecified tables are empty.

    ``exchange_rates`` defaults to a usd/eur table when not given.
    """
    tables.setdefault("exchange_rates", [
        {"currency_type": "usd", "exchange_rate": dec("1")},
        {"currency_type": "eur", "exchange_rate": dec("0.8")},
    ])
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        df = spark.createDataFrame(full, schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root


def customer(cid, schema, account="A", org="O1", tenant=1, provisioned=True):
    return {"id": cid, "account_id": account, "org_id": org, "schema_name": schema,
            "date_created": ts("2023-01-01 00:00:00"), "tenant_id": tenant,
            "schema_provisioned": provisioned}


def user(name, email, cid):
    return {"username": name, "email": email, "customer_id": cid, "date_joined": ts("2023-01-01 00:00:00")}


def provider(uuid, cid, ptype="AWS", setup=True, created="2024-01-01 00:00:00", updated="2024-01-30 00:00:00",
             credentials="{}", infra=None):
    return {"uuid": uuid, "name": f"name-{uuid}", "type": ptype, "setup_complete": setup,
            "created_timestamp": ts(created), "data_updated_timestamp": ts(updated) if updated else None,
            "customer_id": cid, "authentication_id": 1, "credentials": credentials,
            "infrastructure_id": None, "infrastructure_type": infra}


def source(sid, provider_uuid, stype="AWS", org="O1", account="A"):
    return {"source_id": sid, "name": f"s{sid}", "source_uuid": f"su{sid}", "provider_uuid": provider_uuid,
            "source_type": stype, "status": None, "account_id": account, "org_id": org}


def manifest(mid, provider_id, created, completed=None, files=(), **extra):
    row = {"id": mid, "provider_id": provider_id, "assembly_id": f"asm{mid}",
           "creation_datetime": ts(created) if created else None,
           "completed_datetime": ts(completed) if completed else None,
           "billing_period_start_datetime": ts("2024-01-01 00:00:00"),
           "file_completed_datetimes": [ts(f) if f else None for f in files]}
    row.update(extra)
    return row
