"""Which raw lines count as one complete JSON object.  The lines are made up for the tests, some of them broken on purpose."""

from __future__ import annotations

import pytest

from playlake.sources.json_files import LOG_JSON_PATHS, parse_json_lines, stage_json_paths
from playlake.sources.text_files import read_catalog_json, read_log_json

LINES = {
    '{"page":"NextSong"}': True,
    '\t{"page":"NextSong"}\r': True,
    '{"page":"NextSong","itemInSession":"x"}': True,
    '{"page":"NextSong"}{"page":"Home"}': False,
    '{"page":"NextSong"},{"page":"Home"}': False,
    '{"page":"NextSong"}}': False,
    "{'page':'NextSong'}": False,
    '{"page":"Next': False,
    '{"page":"NextSong","page":"NextSong"}': True,
    '{"page":"NextSong","page":"Next\tSong"}': False,
    '{"page":"NextSong"}] [{"page":"Home"}': False,
    "[1]": False,
    "": False,
}


def test_only_single_objects_are_valid(spark):
    lines = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "line_no long, value string")
    for parsed in (parse_json_lines(lines), stage_json_paths(lines, LOG_JSON_PATHS)):
        rows = {r.line_no: r for r in parsed.collect()}
        assert [rows[i].is_valid for i in range(len(LINES))] == list(LINES.values())
        assert [rows[i].page for i in range(len(LINES))] == ["NextSong" if valid else None for valid in LINES.values()]


@pytest.mark.parametrize("read", [read_log_json, read_catalog_json])
def test_malformed_lines_fail_the_file_readers(spark, scratch, read):
    with open(f"{scratch}/a.json", "w") as file:
        file.write('{"page":"Home"}\n{"page":\n')
    with pytest.raises(Exception, match="malformed line"):
        read(spark, scratch).collect()
