"""Numpy arrays in a shared folder: written by tasks, memory-mapped by workers."""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Store an array under a name; a task that runs again replaces it with the same content."""
    store, path = open_folder(folder)
    store.create_dir(path)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        np.lib.format.write_array(out, np.ascontiguousarray(values), allow_pickle=False)
    store.move(part, f"{path}/{name}")


def map_array(folder: str, name: str) -> np.ndarray:
    """The stored array, mapped from the folder itself if it is mounted, else from a local copy.

    A local copy has no name once it is mapped, so nothing is left behind.
    """
    store, path = open_folder(folder)
    if isinstance(store, fs.LocalFileSystem):
        return map_file(f"{path}/{name}")
    with store.open_input_stream(f"{path}/{name}") as source, tempfile.NamedTemporaryFile() as copy:
        while block := source.read(1 << 24):
            copy.write(block)
        copy.flush()
        return map_file(copy.name)


def map_file(path: str) -> np.ndarray:
    with open(path, "rb") as file:
        np.lib.format.read_magic(file)
        shape, _, _ = np.lib.format.read_array_header_1_0(file)
        empty = 0 in shape or os.fstat(file.fileno()).st_size == file.tell()
    return np.load(path) if empty else np.load(path, mmap_mode="r")
