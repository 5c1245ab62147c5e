import pytest

from fleetbar.__main__ import find_job, job_names


def test_every_job_is_listed_and_found():
    names = job_names()
    assert "counter_rate" in names and "status_bar_refresh" in names and "cadence_sample_stream" in names
    assert not any(n.startswith("_") for n in names)
    for n in names:
        assert callable(find_job(n))


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
