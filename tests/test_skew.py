"""Jobs stay right when one user holds about a third of all rows.

The hot-user tables are derived from the sf0.01 tables for the test: a third of
the feed rows and of the messages are reassigned to a single user, who then
also carries several profiles, sources and experiment groups.
"""

from __future__ import annotations

import os

import duckdb
import pytest

HOT_USER = 1


@pytest.fixture(scope="module")
def hot_tables(sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("hot-user"))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    hot = f"CASE WHEN hash(user_id, \"time\", receiver) % 3 = 0 THEN {HOT_USER} ELSE user_id END"
    for table, key in [("feed_actions", "post_id"), ("message_actions", "receiver_id")]:
        src = os.path.join(sf001, f"{table}.parquet")
        con.execute(f"COPY (SELECT * REPLACE ({hot.replace('receiver', key)} AS user_id) FROM read_parquet('{src}')) "
                    f"TO '{out}/{table}.parquet' (FORMAT PARQUET)")
    con.execute(f"COPY (SELECT * FROM read_parquet('{sf001}/activity_cube.parquet')) "
                f"TO '{out}/activity_cube.parquet' (FORMAT PARQUET)")
    share = con.sql(f"SELECT avg((user_id = {HOT_USER})::INT) FROM read_parquet('{out}/feed_actions.parquet')").fetchall()[0][0]
    assert 0.3 < share < 0.37
    return out


def test_hot_user_ranks(spark, hot_tables):
    from pyspark.sql import functions as F

    from feedpulse.functions import stats
    from feedpulse.plans import experiments

    users = experiments.user_ctr(spark, hot_tables)
    m = stats.mann_whitney_u(users, "ctr", "exp_group", experiments.CONTROL, experiments.TREATMENT).first()
    a = [r["ctr"] for r in users.where((F.col("exp_group") == 1) & F.col("ctr").isNotNull()).collect()]
    b = [r["ctr"] for r in users.where((F.col("exp_group") == 2) & F.col("ctr").isNotNull()).collect()]
    u = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in a for y in b)
    assert (m["n_a"], m["n_b"]) == (len(a), len(b)) and m["u"] == pytest.approx(u)
