"""Readers for the raw inputs."""

from popreg.sources.tables import (
    CITIZEN_COLUMNS,
    CITIZEN_TEXT_COLUMNS,
    read_table,
)

__all__ = ["CITIZEN_COLUMNS", "CITIZEN_TEXT_COLUMNS", "read_table"]
