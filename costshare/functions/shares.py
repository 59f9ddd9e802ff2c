"""Project lists and percentage shares of allocation rules.

A rule names one project or a ``;``-separated list. Its share is a number on a
0-100 scale that every listed project receives, or exactly ``Equal``, which
divides 100 by the number of list pieces. Empty and repeated pieces count in
that divisor; any other text (``60%``, ``equal``) gives a null share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costshare.schemas import EQUAL_SHARE, PROJECT_SEPARATOR


def project_pieces(projects: Column | str) -> Column:
    """Split a project list on ``;`` keeping empty pieces (trailing ones too)."""
    c = F.col(projects) if isinstance(projects, str) else projects
    return F.split(c, PROJECT_SEPARATOR, -1)


def decimal_number(text: Column) -> Column:
    """The value of a decimal number, or null; ``50d``, ``NaN`` and hexadecimal text are none."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def resolved_share(pct: Column | str, pieces: Column) -> Column:
    """Share as a double: ``100 / size(pieces)`` for ``Equal``, else the number."""
    c = F.col(pct) if isinstance(pct, str) else pct
    return (
        F.when(c == F.lit(EQUAL_SHARE), F.lit(100.0) / F.size(pieces))
        .otherwise(decimal_number(c))
    )
