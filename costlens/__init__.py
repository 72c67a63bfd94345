"""costlens: Spark-native reporting over multi-tenant cloud cost and cluster fleet data.

Every report and staging pipeline is a function from input DataFrames (plus run
parameters) to a lazy DataFrame.  All tenants are processed together: tenant
scoped tables carry a ``tenant`` column that is part of every grouping and join
key, so one plan covers the whole fleet instead of one query per tenant.
"""

from costlens.config import RunParams

__all__ = ["RunParams"]
