"""Storage layout and filesystem resolution for WACZ packages."""

from __future__ import annotations

import re

from pyarrow import fs

# Name of the table within a folder that lists its completed packages.
MANIFEST = "manifest"


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and a path within it."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
