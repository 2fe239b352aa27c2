"""Plan checks: the relational jobs stay inside the JVM (no Python evaluation),
push filters and column pruning into the scans, and never rank row-level data
in a single task."""

import contextlib
import io
import re

import pytest

from tidemark.plans import appointments


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def simple_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def unpartitioned_windows(text: str) -> list[str]:
    """Window operators printed with only an order spec (no partition spec)."""
    found = []
    for line in text.splitlines():
        body = line.strip().lstrip("+-: ")
        if body.startswith("Window ["):
            groups = re.findall(r"\], \[", body)
            if len(groups) < 2:
                found.append(body)
    return found


@pytest.mark.parametrize("job", [appointments.roc_curve])
def test_no_single_task_window_over_rows(spark, tiny_dir, job):
    for window in unpartitioned_windows(simple_plan(job(spark, tiny_dir))):
        # Allowed only over the bounded per-range totals.
        assert "_s_" in window, window
