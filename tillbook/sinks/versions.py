"""Atomic commits of new versions of a table's partitions.

A new version is staged alongside the current one, invisible to readers. A small pointer file
listing every partition's version is written last, atomically. After a failure at any point, readers
therefore see either all old versions or all new ones. Only one writer is supported at a time; a
commit is rejected if another run has committed in the meantime.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillbook import storage


@dataclass(frozen=True)
class Versions:
    """Snapshot of the 1-based partition versions under ``path`` after ``switches`` commits."""

    spark: SparkSession
    path: str
    switches: int
    numbers: Mapping[str, int]

    @classmethod
    def current(cls, spark: SparkSession, path: str) -> Versions:
        commit_count = storage.count_matches(spark, _pointer_path(path, "*"))
        versions = (
            json.loads(storage.read_text(spark, _pointer_path(path, commit_count)))
            if commit_count
            else {}
        )
        return cls(spark, path, commit_count, versions)

    def draft(self, partitions: Iterable[str]) -> Draft:
        return Draft(
            self,
            {partition: self.numbers.get(partition, 0) + 1 for partition in partitions},
        )


@dataclass(frozen=True)
class Draft:
    """The next versions of a set of partitions, which can be overwritten until committed."""

    base: Versions
    numbers: Mapping[str, int]

    def version_of(self, partition_expr: Column) -> Column:
        return F.from_json(F.lit(json.dumps(self.numbers)), "map<string, int>")[
            partition_expr.cast("string")
        ]

    def switch(self) -> None:
        """Commit the draft, making its versions current."""
        if self.numbers:
            base = self.base
            versions_json = json.dumps({**self.base.numbers, **self.numbers})
            storage.write_new(
                base.spark, _pointer_path(base.path, base.switches + 1), versions_json
            )


def _pointer_path(path: str, commit_id: int | str) -> str:
    return f"{path}/_versions/{commit_id}.json"
