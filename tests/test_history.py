"""Point-in-time features against brute force, on rows made up for the tests."""

import datetime as dt
import random

from tidemark.operators.history import known_before
from tidemark.plans import appointments as A
from tests.oracle import assert_same_rows

DAY = dt.date(2025, 1, 1)


def test_matches_sql(spark, small_dir):
    assert_same_rows(A.appointment_history_features(spark, small_dir), small_dir, A.APPOINTMENT_HISTORY_FEATURES_SQL)


def test_matches_brute_force(spark):
    """Few days, so that many rows share them: made on a known day, known before made, one key with most rows."""
    rng = random.Random(2)
    rows = [
        (k, rng.choice([1, 1, 1, 2, 3]), DAY + dt.timedelta(rng.randrange(9)), DAY + dt.timedelta(rng.randrange(9)), rng.randrange(2))
        for k in range(120)
    ]
    rows.append((120, 4, DAY + dt.timedelta(3), DAY, 1))
    got = known_before(spark.createDataFrame(rows, "id long, who long, made date, known date, hit int"), "who", "made", "known", "hit").collect()
    assert len(got) == len(rows)
    for r in got:
        past = [p for p in rows if p[1] == r.who and p[0] != r.id and p[3] < r.made]
        assert (r.n_past, r.n_hits, r.last_known) == (len(past), sum(p[4] for p in past), max((p[3] for p in past), default=None))


def test_a_key_is_summed_up_before_it_is_ordered(spark, tiny_dir):
    """The window goes over days of a patient, and nothing is joined by range."""
    plan = A.appointment_history_features(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    window = plan.index("Window [")
    assert "Aggregate [patient_id" in plan[window:] and "held" not in plan[window:].split("Aggregate [patient_id")[0]
    assert "<" not in "".join(line for line in plan.splitlines() if "Join" in line)
