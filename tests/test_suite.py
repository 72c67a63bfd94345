"""The daily run publishes what each report returns by itself."""

from __future__ import annotations

import os

from costlens import queries
from costlens.config import RunParams
from costlens.session import checkpoint_dir
from tests.conftest import data_dir


def folders(spark, name):
    top = os.path.join(checkpoint_dir(spark).replace("file:", ""), "costlens", name)
    return sorted(os.listdir(top)) if os.path.isdir(top) else []


def test_shared_cohorts_are_stored_compactly(spark):
    from costlens.operators.cohorts import external_cohort
    from costlens.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.001"))
    expected = sorted(map(tuple, external_cohort(t, RunParams()).collect()))
    t.release_shared()
    before, t.keep_shared = folders(spark, "staging"), True
    try:
        cohort = external_cohort(t, RunParams())
        assert len(folders(spark, "staging")) == len(before) + 1
        assert sorted(map(tuple, cohort.collect())) == expected and cohort.rdd.getNumPartitions() == 1
    finally:
        t.release_shared()
        t.release_staged()
    assert folders(spark, "staging") == before
