"""Readers of raw files give the same rows as the line tables they came from."""

import os
import tempfile

from support import assert_same_rows, data_dir, spark_rows

from almanac.sources.labor import read_series_value_csv_files, read_series_value_csv_lines
from almanac.sources.tables import read_table


def _write_files(lines_df, folder):
    by_source = {}
    for r in lines_df.collect():
        by_source.setdefault(r.source, []).append((r.line_no, r.line))
    for source, rows in by_source.items():
        with open(os.path.join(folder, source), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in sorted(rows)) + "\n")


def test_csv_files_read_like_line_tables(spark):
    lines = read_table(spark, data_dir("odd"), "series_value_lines")
    folder = tempfile.mkdtemp(prefix="almanac-values-")
    _write_files(lines, folder)
    from_files = read_series_value_csv_files(spark, folder)
    from_lines = read_series_value_csv_lines(lines).drop("source", "line_no")
    assert_same_rows(spark_rows(from_files), spark_rows(from_lines))
