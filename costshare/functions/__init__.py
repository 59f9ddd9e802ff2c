"""Column expressions shared by the batch and streaming jobs."""

from costshare.functions.versions import (
    billing_version,
    file_name_column,
    ingest_date,
    rule_version,
    version_from_name,
)
from costshare.functions.shares import project_pieces, resolved_share
from costshare.functions.tags import tag_value

__all__ = [
    "billing_version",
    "file_name_column",
    "ingest_date",
    "rule_version",
    "version_from_name",
    "project_pieces",
    "resolved_share",
    "tag_value",
]
