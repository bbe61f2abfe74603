"""Every job of ``reviewhouse.jobs`` runs on the odd tables (nulls, repeats, repeated keys)."""

from __future__ import annotations

import inspect

import pytest

from reviewhouse import jobs

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
)


def test_job_list_is_complete():
    assert len(JOBS) >= 75


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    df.collect()
    assert df.columns
