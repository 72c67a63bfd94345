"""Declared schemas of the input tables.

Inputs are always read with these schemas, never inferred, so a column that is
NULL everywhere still has its type and a changed upstream file fails loudly
instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(24, 9)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, B, TS, D = StringType(), LongType(), BooleanType(), TimestampType(), DateType()

# Shared registry tables.
CUSTOMERS = _schema(
    ("id", L), ("account_id", S), ("org_id", S), ("schema_name", S),
    ("date_created", TS), ("tenant_id", L), ("schema_provisioned", B),
)
USERS = _schema(("username", S), ("email", S), ("customer_id", L), ("date_joined", TS))
PROVIDERS = _schema(
    ("uuid", S), ("name", S), ("type", S), ("setup_complete", B),
    ("created_timestamp", TS), ("data_updated_timestamp", TS), ("customer_id", L),
    ("authentication_id", L), ("credentials", S), ("infrastructure_id", L),
    ("infrastructure_type", S),
)
SOURCES = _schema(
    ("source_id", L), ("name", S), ("source_uuid", S), ("provider_uuid", S),
    ("source_type", S), ("status", S), ("account_id", S), ("org_id", S),
)
MANIFESTS = _schema(
    ("id", L), ("provider_id", S), ("assembly_id", S), ("creation_datetime", TS),
    ("completed_datetime", TS), ("billing_period_start_datetime", TS),
    ("cluster_id", S), ("operator_version", S), ("operator_airgapped", B),
    ("operator_certified", B), ("operator_errors", S),
    ("file_completed_datetimes", ArrayType(TS, True)),
)
EXCHANGE_RATES = _schema(("currency_type", S), ("exchange_rate", DecimalType(12, 6)))
EXCHANGE_RATE_HISTORY = _schema(("currency_type", S), ("effective_date", D), ("exchange_rate", DecimalType(12, 6)))

# Tenant-scoped tables: keys are unique only within one tenant.
CLOUD_COSTS = _schema(
    ("tenant", S), ("cloud", S), ("source_uuid", S), ("usage_start", D),
    ("currency", S), ("cost", MONEY), ("amortized_cost", MONEY), ("credit_amount", MONEY),
)
OCP_USAGE = _schema(
    ("tenant", S), ("report_period_id", L), ("usage_start", D), ("source_uuid", S),
    ("cluster_id", S), ("data_source", S), ("namespace", S), ("node", S),
    ("persistentvolumeclaim", S), ("cost_model_rate_type", S), ("raw_currency", S),
    ("infrastructure_raw_cost", MONEY), ("cost_model_cpu_cost", MONEY),
    ("cost_model_memory_cost", MONEY), ("cost_model_volume_cost", MONEY),
    ("node_capacity_cpu_cores", MONEY), ("node_capacity_memory_gigabytes", MONEY),
    ("cluster_capacity_cpu_core_hours", MONEY),
    ("cluster_capacity_memory_gigabyte_hours", MONEY),
    ("volume_request_storage_gigabyte_months", MONEY),
    ("persistentvolumeclaim_capacity_gigabyte_months", MONEY),
)
COST_MODELS = _schema(
    ("tenant", S), ("uuid", S), ("name", S), ("source_type", S),
    ("created_timestamp", TS), ("updated_timestamp", TS), ("rates", S), ("markup", S),
    ("distribution", S), ("currency", S), ("provider_uuids", ArrayType(S, True)),
)
REPORT_PERIODS = _schema(
    ("tenant", S), ("id", L), ("provider_id", S), ("cluster_id", S),
    ("report_period_start", TS),
)
CLUSTER_INVENTORY = _schema(
    ("tenant", S), ("cluster_uuid", S), ("cluster_id", S), ("resource_type", S),
    ("resource_name", S), ("node_role", S), ("architecture", S),
)
TAG_SUMMARIES = _schema(
    ("tenant", S), ("platform", S), ("label_source", S), ("report_period_id", L),
    ("key", S), ("values", ArrayType(S, True)),
)

CUSTOMER_NOTES = _schema(("note_id", L), ("customer_id", L), ("written_timestamp", TS), ("note", S))

TABLES: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "users": USERS,
    "providers": PROVIDERS,
    "sources": SOURCES,
    "manifests": MANIFESTS,
    "exchange_rates": EXCHANGE_RATES,
    "exchange_rate_history": EXCHANGE_RATE_HISTORY,
    "cloud_costs": CLOUD_COSTS,
    "ocp_usage": OCP_USAGE,
    "cost_models": COST_MODELS,
    "report_periods": REPORT_PERIODS,
    "cluster_inventory": CLUSTER_INVENTORY,
    "tag_summaries": TAG_SUMMARIES,
    "customer_notes": CUSTOMER_NOTES,
}

TENANT_TABLES = (
    "cloud_costs", "ocp_usage", "cost_models", "report_periods",
    "cluster_inventory", "tag_summaries",
)
