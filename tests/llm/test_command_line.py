"""Tests for running corpus jobs from the command line."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import create_documents
from tests.support import assert_same_rows
from tillhouse.llm.__main__ import main


def test_job_writes_output_and_fails_if_path_exists(spark, tmp_path):
    create_documents(spark, ["one", "two", "one"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_path = str(tmp_path / "copies")
    argv = ["exact_copies", "--data", str(tmp_path), "--output", output_path]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    assert_same_rows(
        spark.read.parquet(output_path).select("doc_id", "keep_id"),
        [(0, 2), (1, 1), (2, 2)],
    )


@pytest.mark.parametrize("helper", ["read_documents", "training_pieces"])
def test_helpers_are_not_exposed_as_jobs(capsys, helper):
    with pytest.raises(SystemExit):
        main([helper, "--data", "anywhere"])
    assert "near_duplicates" in capsys.readouterr().err
