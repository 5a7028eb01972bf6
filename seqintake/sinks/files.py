"""File-system access from tasks, and streaming digests of stored files.

Paths may be plain local paths, ``file:`` URIs or any URI ``pyarrow.fs``
understands (HDFS, object stores), so the same code runs in local mode and
on a cluster whose shared folder lives in a distributed store.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame

COPY_BLOCK = 1 << 20


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and in-system path of ``uri``."""
    if uri.startswith("file://"):
        return pafs.LocalFileSystem(), uri[len("file://"):]
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri[len("file:"):]
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    scheme, _, rest = uri.partition("://")
    return pafs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")


def join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def exists(uri: str) -> bool:
    fs, path = resolve(uri)
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def digest_stream(uri: str) -> tuple[int, str, str]:
    """Size, MD5 and SHA-256 of a stored file, read in 1 MiB blocks (any size)."""
    fs, path = resolve(uri)
    md5, sha = hashlib.md5(), hashlib.sha256()
    n = 0
    with fs.open_input_stream(path, compression=None) as f:
        while True:
            block = f.read(COPY_BLOCK)
            if not block:
                break
            n += len(block)
            md5.update(block)
            sha.update(block)
    return n, md5.hexdigest(), sha.hexdigest()


def _digest_batches(batches):
    for pdf in batches:
        out = [digest_stream(p) for p in pdf["path"]]
        yield pd.DataFrame({
            "path": pdf["path"],
            "n_bytes": [o[0] for o in out],
            "md5": [o[1] for o in out],
            "sha256": [o[2] for o in out],
        })


def digest_files(files: DataFrame) -> DataFrame:
    """MD5 and SHA-256 of each file's bytes as stored: ``path, n_bytes, md5, sha256``.

    Files are spread over tasks by path and each is streamed, so no file is
    ever held in memory whole and files over 2 GiB are fine.
    """
    paths = files.select("path").distinct()
    n = max(1, paths.sparkSession.sparkContext.defaultParallelism)
    return paths.repartition(n, "path").mapInPandas(
        _digest_batches, "path string, n_bytes long, md5 string, sha256 string")
