"""The experiment split and the test adjusted by the week before, against NumPy on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from feedpulse.operators import experiments as ex
from feedpulse.plans import experiments
from tests.conftest import duck


def test_split_health_counts_mixed_users_apart(spark):
    rows = [(u, u % 2) for u in range(20)] + [(u, 0) for u in range(20, 30)] + [(99, 0), (99, 1), (None, 1), (3, 1)]
    found = {r.exp_group: r for r in ex.split_health(spark.createDataFrame(rows, "user_id long, exp_group int")).collect()}
    assert [(found[g].users, found[g].mixed_users) for g in (0, 1)] == [(20, 1), (10, 1)]
    assert found[0].chi_square == pytest.approx(10 / 3)
    assert found[1].p_value == pytest.approx(math.erfc(math.sqrt(10 / 6)))  # one degree of freedom


def test_split_health_of_one_group_has_no_test(spark):
    row = ex.split_health(spark.createDataFrame([(1, 5)], "user_id long, exp_group int")).first()
    assert (row.users, row.chi_square, row.p_value) == (1, None, None)


def test_prior_week_explains_part_of_ctr(spark, sf001):
    ctr = "count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0)"
    day = "CAST(timezone('UTC', \"time\") AS DATE)"
    g, y, x = duck(sf001).sql(f"""
        SELECT exp_group, y, x FROM
            (SELECT exp_group, user_id, {ctr} AS y FROM feed_actions
             WHERE {day} BETWEEN DATE '2026-01-19' AND DATE '2026-01-25' AND exp_group IN (1, 2) GROUP BY ALL)
            LEFT JOIN (SELECT user_id, {ctr} AS x FROM feed_actions
                       WHERE {day} BETWEEN DATE '2026-01-12' AND DATE '2026-01-18' GROUP BY ALL) USING (user_id)
        WHERE y IS NOT NULL""").df().astype(float).to_numpy().T
    known = ~np.isnan(x)
    theta = np.cov(y[known], x[known])[0, 1] / np.var(x[known], ddof=1)
    adjusted = np.where(known, y - theta * (x - x[known].mean()), y)
    found = {r.method: r for r in experiments.ab_prior_week_test(spark, sf001).collect()}
    for method, value in (("direct", y), ("adjusted", adjusted)):
        a, b = value[g == 1], value[g == 2]
        assert (found[method].n_control, found[method].n_treatment) == (len(a), len(b))
        assert found[method].effect == pytest.approx(b.mean() - a.mean())
        assert found[method].std_error == pytest.approx(math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b)))
