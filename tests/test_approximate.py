"""Approximate and random jobs checked against exact brute force on the same tables."""

from __future__ import annotations

from collections import Counter

import pytest

from feedpulse.plans import experiments
from tests.conftest import duck


def exact(tables: str, sql: str) -> dict:
    return {tuple(r[:-1]): r[-1] for r in duck(tables).sql(sql).fetchall()}


def test_pvalue_histogram_counts_every_test(spark, sf001):
    bins = experiments.aa_pvalue_histogram(spark, sf001).collect()
    assert all(0 <= r["bin"] < 20 for r in bins)
    pvalues = [r["p_value"] for r in experiments.aa_resample_tests(spark, sf001).collect() if r["p_value"] is not None]
    assert {r["bin"]: r["tests"] for r in bins if r["tests"]} == dict(Counter(min(int(p * 20), 19) for p in pvalues))


