"""Path helpers shared by Spark and Arrow file-system access."""

from __future__ import annotations

from urllib.parse import quote


def as_uri(path: str) -> str:
    """A URI that Spark and Arrow file systems accept; plain paths are local and may hold any character."""
    if "://" in path:
        return path.replace(" ", "%20")
    return "file://" + quote("/" + path.removeprefix("file:").lstrip("/"))
