"""Building into a used target, and inputs that change in place."""

from __future__ import annotations

import os

from claimstar import jobs
from claimstar.sources import tables


def _copy(spark, source, target, lines=None):
    staging = tables.read_staging(spark, source)
    if lines is not None:
        staging = tables.Staging(medicare=staging.medicare.limit(lines), hospitals=staging.hospitals, icd10=staging.icd10)
    tables.write_staging(staging, target)


def test_rebuild_and_changed_input(spark, sample_dir, tmp_dir):
    source, target = os.path.join(tmp_dir, "raw"), os.path.join(tmp_dir, "star")
    _copy(spark, sample_dir, source)
    first = sorted(map(tuple, jobs.build_star_schema(spark, source, target).collect()))
    assert sorted(map(tuple, jobs.build_star_schema(spark, source, target).collect())) == first
    before = jobs.model(spark, source).fact.count()
    _copy(spark, sample_dir, source, lines=1000)
    assert 0 < jobs.model(spark, source).fact.count() < before


def test_provider_dimension_alone_builds_no_claims(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(jobs, "_MODELS", {})
    alone = jobs.dim_doctors(spark, sample_dir)
    assert not jobs._MODELS
    assert set(alone.collect()) == set(jobs.model(spark, sample_dir).doctors.collect())
