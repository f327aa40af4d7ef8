import pyarrow.parquet as pq
import pytest

from flightpulse.llm import queries
from flightpulse.llm.__main__ import QUERIES, main
from tests.compare import assert_same_result


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["token_counts", small_dir, str(tmp_path / "counts")])
    assert_same_result(
        pq.read_table(tmp_path / "counts"), queries.token_counts(spark, small_dir)
    )


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {query.__name__ for query in QUERIES} <= set(capsys.readouterr().out.split())
