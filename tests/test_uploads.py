"""Uploaded files: status, shape and conformed records against a plain-Python reading."""

from __future__ import annotations

import tempfile

import pytest

from campus_analytics.plans import jobs
from tests.csv_brute_force import conformed, status


def _files(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/upload_files.parquet")


@pytest.fixture(params=["small", "medium", "odd"])
def upload_dir(request, small_dir, medium_dir, odd_dir):
    return {"small": small_dir, "medium": medium_dir, "odd": odd_dir}[request.param]


def test_no_usable_upload(spark):
    """Made-up uploads: none at all, or only files that cannot be used."""
    schema = "file_name string, dataset string, uploaded_at timestamp, content binary"
    empty = {r for r in jobs.build_metrics_from_files(spark, {d: _empty_folder() for d in ("exam", "placement", "faculty")}).collect()}
    for files in ([], [("a.csv", "exam", None, b""), ("b.csv", "faculty", None, b"course\nArt\n")]):
        folder = _empty_folder()
        spark.createDataFrame(files, schema).write.parquet(f"{folder}/upload_files.parquet")
        assert {r for r in jobs.build_metrics_from_uploads(spark, folder).collect()} == empty
        conformed = jobs.conform_uploads(spark, folder)
        assert [(r.file_name, r.fields) for r in conformed.collect()] == [("b.csv", {"course_taught": "Art"})] * bool(files)


def _empty_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
