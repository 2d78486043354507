"""Sequentially numbered output folders, committed by a ``_SUCCESS`` marker.

An interrupted write leaves a folder without the marker. Readers ignore it and the next write uses the next
sequence number, so no atomic rename or cleanup is needed. Assumes a single writer at a time.
"""

import re

from pyspark.sql import SparkSession

from tallyhouse.storage import glob_paths

SUCCESS_MARKER = "_SUCCESS"

_NUMBERED_FOLDER_PATTERN = re.compile(r".*/(?P<number>[0-9]+)-(?P<label>[^/]*)")


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the committed folders in ``parent``, oldest first."""
    markers = glob_paths(spark, parent, f"[0-9]*-*/{SUCCESS_MARKER}")
    folders = (marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers)
    return sorted(filter(_NUMBERED_FOLDER_PATTERN.fullmatch, folders), key=number_of)


def next_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Return the path for a new folder in ``parent``, using the next sequence number."""
    return numbered_folder(parent, next_number(spark, parent), label)


def next_number(spark: SparkSession, parent: str) -> int:
    """Return one more than the highest sequence number in ``parent``, including uncommitted folders."""
    existing_folders = filter(
        _NUMBERED_FOLDER_PATTERN.fullmatch, glob_paths(spark, parent, "[0-9]*-*")
    )
    return max(map(number_of, existing_folders), default=0) + 1


def numbered_folder(parent: str, number: int, label: str) -> str:
    """Build a folder path from a sequence number and label."""
    return f"{parent}/{number:06d}-{label}"


def number_of(folder: str) -> int:
    """Extract the sequence number from a folder path."""
    return int(_NUMBERED_FOLDER_PATTERN.fullmatch(folder)["number"])


def get_folder_label(folder: str) -> str:
    """Extract the label from a folder path."""
    return _NUMBERED_FOLDER_PATTERN.fullmatch(folder)["label"]
