"""Fault injection helpers: table stores that crash around publish, and temporary file corruption to detect reads."""

import os
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlsplit

from tallydeck.storage.store import TableStore


class Stopped(Exception):
    """Raised to simulate the process being killed."""


class CrashBeforePublishStore(TableStore):
    def publish(self, version):
        raise Stopped


class CrashAfterPublishStore(TableStore):
    def publish(self, version):
        super().publish(version)
        raise Stopped


@contextmanager
def unreadable(*frames):
    """Temporarily zero out the DataFrames' input files so that reads fail, preserving file sizes and timestamps."""
    files = [
        Path(unquote(urlsplit(uri).path)) for df in frames for uri in df.inputFiles()
    ]
    assert files
    originals = {file: (file.read_bytes(), file.stat()) for file in files}

    def overwrite_files(corrupt):
        for file, (content, stat) in originals.items():
            file.write_bytes(bytes(len(content)) if corrupt else content)
            os.utime(file, ns=(stat.st_atime_ns, stat.st_mtime_ns))

    overwrite_files(corrupt=True)
    try:
        yield
    finally:
        overwrite_files(corrupt=False)
