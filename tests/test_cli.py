"""Tests for the command-line interface."""

import pytest

from postfeed.cli import build_parser, main
from postfeed.jobs import all_jobs, get_job_options
from tests.support.tables import NOON, make_feed_line, write_tables


def test_every_job_has_subcommand_with_matching_defaults():
    parser = build_parser()
    for name, job in all_jobs().items():
        parsed = vars(parser.parse_args([name, "data"]))
        assert parsed["job"] is job
        assert all(
            parsed[option.name] == option.default
            for option in get_job_options(job).values()
        )


def test_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        main(["top_authors", "data", "--prefix", "x"])
    assert "--prefix" in capsys.readouterr().err


@pytest.mark.parametrize("job", ["top_words", "stream_top_words"])
def test_invalid_input_exits_with_error_message(spark, empty_dir, tmp_path, job):
    with pytest.raises(SystemExit, match="does not exist"):
        main([job, str(tmp_path)])
    with pytest.raises(SystemExit, match="at least one place"):
        main([job, empty_dir, "--size", "0"])


def test_batch_job_saves_and_prints_result(spark, tmp_path, capsys):
    posts = [
        {"id": n, "message": text, "received_at": NOON}
        for n, text in enumerate(["a b", "a"])
    ]
    source = write_tables(tmp_path, forum_posts=posts)
    main(["message_search", source, "--terms", "A", "b", "--save", f"{tmp_path}/found"])
    assert spark.read.parquet(f"{tmp_path}/found").select("id", "hits").collect() == [
        (0, 2)
    ]
    assert "hits" in capsys.readouterr().out


def test_streaming_job_prints_leaderboard_per_batch(spark, tmp_path, capsys):
    source = write_tables(
        tmp_path, feed_lines=[make_feed_line(1, message="ab ab cd e")]
    )
    main(
        ["stream_top_words", source, "--min-length", "2", "--size", "1", "--show", "0"]
    )
    assert capsys.readouterr().out.split() == ["batch", "0", "word", "1.", "'ab'", "2"]
