"""Locating the input tables of a warehouse folder."""

from __future__ import annotations


def table_path(base_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder holding the warehouse inputs."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"
