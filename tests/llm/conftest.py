"""Fixtures for the corpus operators."""

from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import edge_case_rows, get_physical_plan, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    labels = [(-6, 1), (-7, 0), (-7, 1), (-10, 1), (-10, 1), (-11, 1), (-5, 0)]
    labels += [(None, 1), (-8, None)]
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), edge_case_rows(), labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["small_site", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def written_plans():
    """Capture the physical plan of each DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans
