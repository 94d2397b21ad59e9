"""The command line runs a query and writes its result."""

from __future__ import annotations

import tempfile

from tripmart.__main__ import main
from tripmart.catalog import QUERIES

from support import sf_dir


def test_catalog_names_match_functions():
    assert all(callable(f) for f in QUERIES.values())
    assert "monthly_revenue" in QUERIES


def test_run_writes_parquet(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/monthly"
    assert main(["run", "monthly_revenue", sf_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
