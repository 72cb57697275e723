"""Flat array files in the shared checkpoint folder, mapped into memory by the workers that read them."""

from __future__ import annotations

import mmap
import pickle
import re
import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    local = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(uri)


def write_arrays(folder: str, arrays: list[np.ndarray]) -> str:
    """Store equally long arrays one after another in a new file and return its name.

    Every attempt of a task writes a name of its own, so a retried task never
    touches a file that others may read.
    """
    system, path = _located(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.bin"
    with system.open_output_stream(f"{path}/{name}") as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).data)
    return name


@lru_cache(maxsize=None)
def mapped_arrays(folder: str, name: str, kinds: tuple[str, ...]) -> list[np.ndarray]:
    """The arrays of a stored file, read on demand through a memory map.

    A file in an object store is copied to a temporary file first, which has no
    name and goes with the worker.
    """
    system, path = _located(f"{folder}/{name}")
    if isinstance(system, fs.LocalFileSystem):
        file = open(path, "rb")
    else:
        file = tempfile.TemporaryFile()
        with system.open_input_stream(path) as source:
            while block := source.read(1 << 24):
                file.write(block)
        file.flush()
    with file:
        file.seek(0, 2)
        size = file.tell()
        data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ) if size else b""
    rows = size // sum(np.dtype(k).itemsize for k in kinds)
    out, at = [], 0
    for kind in kinds:
        out.append(np.frombuffer(data, kind, rows, at))
        at += rows * np.dtype(kind).itemsize
    return out


def write_object(folder: str, value: object) -> str:
    """Store a Python object in a new file and return its name."""
    return write_arrays(folder, [np.frombuffer(pickle.dumps(value), np.uint8)])


def read_object(folder: str, name: str) -> object:
    """The object stored in a file by :func:`write_object`."""
    system, path = _located(f"{folder}/{name}")
    with system.open_input_stream(path) as source:
        return pickle.loads(source.read())
