"""Driver-side file management through Hadoop's FileSystem API.

Only file *names* pass through here (listing, moving, markers, small JSON
ledgers); rows are always written and read by Spark tasks.  Any Hadoop URI
works: ``file://``, ``hdfs://``, ``s3a://`` and so on, with credentials and
endpoints taken from the session's Hadoop configuration.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark.sql import SparkSession


class UnknownStorageScheme(ValueError):
    """The target URI names a scheme no configured FileSystem serves."""


class Storage:
    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _path(self, uri: str):
        return self._jvm.org.apache.hadoop.fs.Path(uri)

    def _fs(self, uri: str):
        return self._path(uri).getFileSystem(self._conf)

    def check_scheme(self, uri: str) -> None:
        """Fail before any data is read when no FileSystem serves the URI's scheme."""
        scheme = urlparse(uri).scheme or "file"
        try:
            self._jvm.org.apache.hadoop.fs.FileSystem.getFileSystemClass(scheme, self._conf)
        except Exception as err:
            raise UnknownStorageScheme(f"no file system for scheme {scheme!r} in {uri!r}") from err

    def exists(self, uri: str) -> bool:
        return bool(self._fs(uri).exists(self._path(uri)))

    def is_folder(self, uri: str) -> bool:
        """Whether ``uri`` is a folder; fails when it does not exist."""
        return bool(self._fs(uri).getFileStatus(self._path(uri)).isDirectory())

    def mkdirs(self, uri: str) -> None:
        self._fs(uri).mkdirs(self._path(uri))

    def list_files(self, uri: str, recursive: bool = True) -> list[tuple[str, int]]:
        """(path, size) of every file under ``uri``; empty when it does not exist."""
        if not self.exists(uri):
            return []
        it = self._fs(uri).listFiles(self._path(uri), recursive)
        out = []
        while it.hasNext():
            st = it.next()
            out.append((st.getPath().toString(), int(st.getLen())))
        return out

    def list_dir(self, uri: str) -> list[str]:
        if not self.exists(uri):
            return []
        return [st.getPath().getName() for st in self._fs(uri).listStatus(self._path(uri))]

    def rename(self, src: str, dst: str) -> None:
        fs = self._fs(dst)
        parent = self._path(dst).getParent()
        if parent is not None:
            fs.mkdirs(parent)
        if not fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def move_many(self, moves: list[tuple[str, str]]) -> None:
        """Move files; target folders are created once each.  All paths share one file system."""
        if not moves:
            return
        fs = self._fs(moves[0][1])
        made = set()
        for src, dst in moves:
            parent = dst.rsplit("/", 1)[0]
            if parent not in made:
                fs.mkdirs(self._path(parent))
                made.add(parent)
            if not fs.rename(self._path(src), self._path(dst)):
                raise OSError(f"could not move {src} to {dst}")

    def delete(self, uri: str, recursive: bool = False) -> None:
        self._fs(uri).delete(self._path(uri), recursive)

    def touch(self, uri: str) -> None:
        """Create an empty file (overwriting one that exists)."""
        self._fs(uri).create(self._path(uri), True).close()

    def write_json(self, uri: str, value) -> bool:
        """Write a JSON record once: to a hidden sibling first, then renamed into place.

        Records are write-once; if ``uri`` already exists it is kept and False
        is returned (a replay finds the record of the earlier attempt).
        """
        if self.exists(uri):
            return False
        data = json.dumps(value, sort_keys=True).encode("utf-8")
        head, name = uri.rsplit("/", 1)
        tmp_uri = f"{head}/.{name}.{uuid.uuid4().hex}.tmp"
        fs = self._fs(uri)
        out = fs.create(self._path(tmp_uri), False)
        out.write(bytearray(data))
        out.close()
        return bool(fs.rename(self._path(tmp_uri), self._path(uri)))

    def hide(self, uris: list[str]) -> None:
        """Make superseded data files of one file system invisible to readers without deleting them.

        They are renamed to ``.<name>.superseded`` in the same folder: readers skip
        names starting with '.', and the storage reports list them for clean-up.
        """
        if not uris:
            return
        fs = self._fs(uris[0])

        def rename(uri: str) -> None:
            head, name = uri.rsplit("/", 1)
            fs.rename(self._path(uri), self._path(f"{head}/.{name}.superseded"))

        with ThreadPoolExecutor(16) as pool:
            for _ in pool.map(rename, uris):
                pass

    def read_json(self, uri: str):
        if not self.exists(uri):
            return None
        stream = self._fs(uri).open(self._path(uri))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)
