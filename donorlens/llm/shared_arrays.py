"""Arrays in the shared folder that worker processes map into memory.

Where the folder is mounted, workers map the stored file itself. From other stores a
worker takes a copy in an unnamed temporary file, which goes when it is closed.
"""

from __future__ import annotations

import shutil
import tempfile

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem


def make_folder(folder: str) -> str:
    """Create a folder given by a path or URI."""
    system, path = FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return folder


def write_array(uri: str, array: np.ndarray) -> None:
    system, path = FileSystem.from_uri(uri)
    with system.open_output_stream(path) as out:
        out.write(np.ascontiguousarray(array))


def map_array(uri: str, kind: np.dtype) -> np.ndarray:
    system, path = FileSystem.from_uri(uri)
    if not system.get_file_info(path).size:
        return np.empty(0, kind)
    if isinstance(system, LocalFileSystem):
        return np.memmap(path, kind, "r")
    with system.open_input_stream(path) as source, tempfile.TemporaryFile() as copy:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy, kind, "r")
