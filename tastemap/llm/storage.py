"""Shared storage access from Python tasks, for file formats that Spark has no reader for."""

import os
import re

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and the path within it."""
    if "://" in path and not path.startswith("file:"):
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))
    return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", path))
