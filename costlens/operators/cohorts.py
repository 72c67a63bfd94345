"""Customer cohorts and tenant eligibility.

The cohorts are small dimension tables (one row per customer or tenant); the
fact tables only ever meet them through semi joins or joins on the tenant key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.config import RunParams
from costlens.functions.columns import email_domain, unknown_if_null


def customer_domains(users: DataFrame, house_domain: str) -> DataFrame:
    """One row per distinct (customer_id, domain) of non-house e-mail domains."""
    domain = email_domain("email")
    return (
        users.select("customer_id", domain.alias("domain"))
        .where(F.col("customer_id").isNotNull() & F.col("domain").isNotNull()
               & (F.col("domain") != F.lit(house_domain)))
        .distinct()
    )


def customer_domain_arrays(users: DataFrame, house_domain: str) -> DataFrame:
    """(customer_id, domain array) with the array sorted by byte order.

    Built from the distinct (customer, domain) pairs, so the collected array
    holds one entry per domain and is bounded by the customer's domain count.
    """
    return (
        customer_domains(users, house_domain)
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_list("domain")).alias("domain"))
    )


def _org_allowed(params: RunParams):
    org = F.col("org_id")
    cond = org.isNotNull()
    if params.excluded_orgs:
        cond = cond & ~org.isin(*params.excluded_orgs)
    return cond


def external_customers(customers: DataFrame, users: DataFrame, params: RunParams) -> DataFrame:
    """Customers with a non-house e-mail domain whose organisation is known and
    not excluded.  Columns: id, account_id ('unknown' for NULL), org_id,
    schema_name, domain (sorted distinct array, never empty)."""
    domains = customer_domain_arrays(users, params.house_domain)
    return (
        customers.where(_org_allowed(params))
        .join(domains, customers["id"] == domains["customer_id"], "inner")
        .select(
            "id",
            unknown_if_null("account_id").alias("account_id"),
            "org_id",
            "schema_name",
            "domain",
        )
    )


def cohort_customers(customers: DataFrame, users: DataFrame, params: RunParams) -> DataFrame:
    """Organisation-filtered customers with their (possibly NULL) domain array.

    Unlike :func:`external_customers` a customer without an outside domain is
    kept, with a NULL domain; the cost-model usage report uses this wider set.
    """
    domains = customer_domain_arrays(users, params.house_domain)
    return (
        customers.where(_org_allowed(params))
        .join(domains, customers["id"] == domains["customer_id"], "left")
        .select(
            "id",
            unknown_if_null("account_id").alias("account_id"),
            "org_id",
            "schema_name",
            "domain",
        )
    )


def house_customers(customers: DataFrame, users: DataFrame, params: RunParams) -> DataFrame:
    """Customers with at least one user in the house domain (no org filter)."""
    house_users = users.where(email_domain("email") == F.lit(params.house_domain)).select(
        F.col("customer_id").alias("house_customer_id")
    )
    return customers.join(
        house_users, customers["id"] == house_users["house_customer_id"], "left_semi"
    ).select("id", unknown_if_null("account_id").alias("account_id"), "org_id")


def eligible_tenants(
    customers: DataFrame,
    params: RunParams,
    providers: DataFrame | None = None,
    provider_types: tuple[str, ...] | None = None,
    exclude: tuple[str, ...] = (),
    distinct: bool = True,
) -> DataFrame:
    """Distinct tenant names the cross-tenant jobs may read.

    A tenant qualifies when a customer has a tenant record for it, its schema
    is provisioned and its name starts with one of the tenant prefixes
    (case-sensitive).  Optionally the customer must own a provider of one of
    ``provider_types``, and names in ``exclude`` are dropped.  With
    ``distinct=False`` a name may repeat; that form is enough (and needs no
    shuffle) when the list is only used as the right side of a semi join.
    """
    name = F.col("schema_name")
    prefix = F.lit(False)
    for p in params.tenant_prefixes:
        prefix = prefix | name.startswith(p)
    base = customers.where(
        F.col("tenant_id").isNotNull() & (F.col("schema_provisioned") == F.lit(True)) & prefix
    )
    if exclude:
        base = base.where(~name.isin(*exclude))
    if provider_types is not None:
        owners = providers.where(F.col("type").isin(*provider_types)).select(
            F.col("customer_id").alias("owner_id")
        )
        base = base.join(owners, base["id"] == owners["owner_id"], "left_semi")
    names = base.select(name.alias("tenant"))
    return names.distinct() if distinct else names


def external_cohort(t, params: RunParams) -> DataFrame:
    """The external customers of a run's tables (``t`` is a ``Tables``),
    built once per run when the run shares results (``Tables.shared``)."""
    return t.shared(("external_customers", params),
                    lambda: external_customers(t.customers, t.users, params))


def house_cohort(t, params: RunParams) -> DataFrame:
    """The house customers of a run's tables, built once per run."""
    return t.shared(("house_customers", params),
                    lambda: house_customers(t.customers, t.users, params))
