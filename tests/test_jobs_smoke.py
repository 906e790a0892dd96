"""Every profiling, loading, upload and streaming job runs twice on the
smallest tables with the same columns and number of rows (training jobs have their own tests)."""

import pytest

from tablescope.plans import load_jobs, profile_jobs, stream_jobs

JOBS = sorted(
    (module.__name__.rsplit(".", 1)[1], name)
    for module in (profile_jobs, load_jobs, stream_jobs)
    for name in dir(module)
    if name.endswith("_job")
)
MODULES = {"profile_jobs": profile_jobs, "load_jobs": load_jobs, "stream_jobs": stream_jobs}


@pytest.mark.parametrize("module,name", JOBS)
def test_job_runs(spark, small_dir, module, name):
    job = getattr(MODULES[module], name)
    first, second = job(spark, small_dir), job(spark, small_dir)
    assert second.schema == first.schema
    assert len(set(first.columns)) == len(first.columns)
    assert second.count() == first.count()
