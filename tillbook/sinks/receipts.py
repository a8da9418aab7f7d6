"""Receipts and backoff markers on shared storage, used by retried and concurrent sender tasks.

Spark commits a task's output only if the task succeeds, but a request cannot be rolled back. Each
response is therefore also persisted immediately to its own atomically written file. This costs one
small write per request and does not require storage that supports appends.
"""

from __future__ import annotations

import hashlib
import math
import sys
import time
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

from tillbook.sources.access import open_root

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ReceiptStore:
    """Receipts for one connection in a wave directory, including those from failed tasks."""

    def __init__(self, wave_dir: str, connection_id: int):
        self._files, self._folder = open_root(f"{wave_dir}/{connection_id}")
        self._files.create_dir(self._folder)
        self._inherited = set(_list_file_names(self._files, self._folder))

    def answer_to(self, key: str) -> tuple[int | None, str] | None:
        """Return the status and response body an earlier task stored for a request, if any."""
        if (file_name := _receipt_file_name(key)) not in self._inherited:
            return None
        with self._files.open_input_file(f"{self._folder}/{file_name}") as file:
            (entry,) = (
                pq.ParquetFile(file).read(["http_status", "response_body"]).to_pylist()
            )
        return entry["http_status"], entry["response_body"]

    def keep(self, key: str, entry: pa.RecordBatch) -> None:
        """Persist a request's journal entry. Spark ignores the file until it is fully written."""
        temp_path = f"{self._folder}/_{uuid.uuid4().hex}"
        pq.write_table(
            pa.table(entry), temp_path, filesystem=self._files, write_statistics=False
        )
        self._files.move(temp_path, f"{self._folder}/{_receipt_file_name(key)}")


class SharedBackoff:
    """Pauses all connections when one is throttled, using empty marker files named by end time."""

    def __init__(self, directory: str):
        self._files, self._folder = open_root(directory)

    def pull(self, seconds: float) -> None:
        end_ms = math.ceil((time.time() + seconds) * 1000)
        self._files.open_output_stream(
            f"{self._folder}/{end_ms}-{uuid.uuid4().hex}"
        ).close()

    def wait(self) -> None:
        """Block until all backoffs have expired, including any that start while waiting."""
        while (seconds := self._last_end() - time.time()) > 0:
            time.sleep(seconds)

    def _last_end(self) -> float:
        end_times_ms = (
            int(name.partition("-")[0])
            for name in _list_file_names(self._files, self._folder)
        )
        return max(end_times_ms, default=0) / 1000


def _list_file_names(filesystem: fs.FileSystem, directory: str) -> list[str]:
    return [
        info.base_name for info in filesystem.get_file_info(fs.FileSelector(directory))
    ]


def _receipt_file_name(key: str) -> str:
    return f"{hashlib.sha256(key.encode()).hexdigest()}.parquet"
