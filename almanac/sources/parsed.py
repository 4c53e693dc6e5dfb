"""Result type of the line parsers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

#: What is kept of a refused line, beside the reason.
REJECT_COLUMNS = ["source", "line_no", "line"]


@dataclass(frozen=True)
class Parsed:
    """Typed rows of a reader, and the lines it refused.

    ``rejects`` has columns source, line_no, line and reason, so a refused
    line can always be traced back to its file and position.
    """

    rows: DataFrame
    rejects: DataFrame
