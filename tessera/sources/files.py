"""Files of any kind on local or shared storage, for code that runs inside tasks."""

from __future__ import annotations

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a file or folder, which may be a URI."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path
