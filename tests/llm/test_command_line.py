import pytest

from tallydeck.llm.__main__ import QUERIES, main


def test_saves_query_result_as_parquet(spark, sample_dir, tmp_path):
    main(
        ["deduplicated_lines", "--input", sample_dir, "--save", str(tmp_path / "lines")]
    )
    assert spark.read.parquet(str(tmp_path / "lines")).columns == [
        "doc_id",
        "text",
        "lines_removed",
    ]


def test_help_describes_each_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert len(QUERIES) == 10
    assert all(query.__doc__ in help_text for query in QUERIES.values())
