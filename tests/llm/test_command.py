"""Test the CLI for running corpus queries."""

import pytest
from pyspark.errors import AnalysisException

from answerpace.llm.__main__ import main


def test_writes_query_result_and_fails_if_output_exists(spark, small_site, tmp_path):
    argv = ["license_matches", small_site, f"{tmp_path}/out"]
    main(argv)
    assert spark.read.parquet(f"{tmp_path}/out").filter("license = 'MIT'").count() > 0
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
