import pytest

from tillmart.llm import cli


@pytest.mark.parametrize(
    ("command", "table", "listing", "column"),
    [
        ("extract_text", "pages", "", "text"),
        ("identify_languages", "documents", "", "mixture"),
        ("filter_quality", "documents", "", "source"),
        ("drop_near_duplicates", "documents", "", "source"),
        ("remove_repeats", "documents", "", "source"),
        ("decontaminate --benchmark {}/benchmark.parquet", "documents", "", "source"),
        ("count_tokens", "documents", "", "n_tokens"),
        ("pack", "documents", "", "ids"),
        ("pack_best_fit", "documents", "", "ids"),
        ("mine_collocations", "documents", "", "phrase"),
        ("build_trie", "conversations", "", "saved_tokens"),
        ("write_shards --key 3", "documents", "index", "first_token"),
    ],
)
def test_command_writes_output_table(
    spark, data_dir, tmp_path, command, table, listing, column
):
    input_dir = data_dir / "sf0.001"
    output_dir = tmp_path / "output"
    args = [arg.format(input_dir) for arg in command.split()]
    assert cli.main([*args, str(input_dir / f"{table}.parquet"), str(output_dir)]) == 0
    assert spark.read.parquet(str(output_dir / listing)).first()[column] is not None


def test_warc_round_trips_and_rejects_non_empty_output(
    spark, data_dir, tmp_path, capsys
):
    pages_path = str(data_dir / "sf0.001" / "pages.parquet")
    warc_dir = str(tmp_path / "archives")
    assert cli.main(["write_warc", pages_path, warc_dir]) == 0
    assert cli.main(["write_warc", pages_path, warc_dir]) == 1
    assert "not empty" in capsys.readouterr().err
    assert cli.main(["read_warc", warc_dir, str(tmp_path / "read")]) == 0
    assert (
        spark.read.parquet(str(tmp_path / "read")).count()
        == spark.read.parquet(pages_path).count()
    )
