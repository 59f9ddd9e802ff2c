"""Row versions taken from file names.

Every billing report and rule file carries its version in its name as an
eight-digit ``yyyyMMdd`` date. A name without that date, or with an impossible
one such as ``20250230``, gives a null version rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from costshare.schemas import (
    BILLING_VERSION_PATTERN,
    INGEST_DATE_PATTERN,
    RULE_VERSION_PATTERN,
    SOURCE_FILE,
)

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def version_from_name(name: ColumnOrName, pattern: str) -> Column:
    """The first capture group of ``pattern`` in ``name`` as a date, else null."""
    digits = F.regexp_extract(_col(name), pattern, 1)
    return F.try_to_date(digits, "yyyyMMdd")


def billing_version(name: ColumnOrName = SOURCE_FILE) -> Column:
    """Report date of a billing file: the digits after ``-Billing-Report-``."""
    return version_from_name(name, BILLING_VERSION_PATTERN)


def rule_version(name: ColumnOrName = SOURCE_FILE) -> Column:
    """Date of a rule file: the digits before ``-Project-Allocation.csv``."""
    return version_from_name(name, RULE_VERSION_PATTERN)


def ingest_date(name: ColumnOrName = SOURCE_FILE) -> Column:
    """Ingest date of a billing file: the leading eight digits of its name."""
    return version_from_name(name, INGEST_DATE_PATTERN)


def file_name_column() -> Column:
    """Name of the file a scanned row came from (file sources only)."""
    return F.col("_metadata.file_name")
