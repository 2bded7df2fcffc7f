"""A journal of completed tasks that lets an interrupted job resume."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from contextlib import suppress
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from scorewright.sources import folders
from scorewright.sources.outputs import Output


class JournalEntry(NamedTuple):
    """A completed task, its result and the number of the run that executed it."""

    task: dict[str, Any]
    result: Any
    run: int


def fingerprint(df: DataFrame) -> str:
    """Compute a checksum of ``df`` that is independent of row order and partitioning. Requires one full scan."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = (
        expr for column in df.columns for expr in (df[column], df[column].isNull())
    )
    row_count, hash_sum = df.agg(
        count("*"), F.sum(xxhash64(*hash_inputs).cast("decimal(20)"))
    ).first()
    return f"{row_count}:{int(hash_sum or 0) % 2**64:016x}"


class Journal:
    """Append-only log of completed tasks, stored as one JSON file per entry under ``journal/`` in the output directory.

    A task is keyed by all inputs that its result depends on, so a result is never reused for a different task.
    Corrupt or partially written entries are treated as missing. ``run`` is one more than the last run that wrote an
    entry. Threads may share a journal. Runs that share a directory see the entries that existed when they started, and
    only one of them at a time may call :meth:`refresh`.
    """

    def __init__(self, output: Output) -> None:
        self._spark = output.spark
        self._folder = output.path("journal")
        self._receipts = {
            _task_key(entry.task): entry
            for entry in sorted(self._read(), key=lambda entry: -entry.run)
        }
        self.run = 1 + max((entry.run for entry in self._receipts.values()), default=0)

    def find(self, task: Mapping[str, Any]) -> JournalEntry | None:
        """Return the entry for ``task``, or ``None`` if it has not completed."""
        return self._receipts.get(_task_key(task))

    def having(self, field: str) -> list[JournalEntry]:
        """Return all entries whose task contains ``field``."""
        return [entry for entry in list(self._receipts.values()) if field in entry.task]

    def once(
        self, task: Mapping[str, Any], compute_fn: Callable[[], Any]
    ) -> JournalEntry:
        """Return the entry for ``task``. If there is none, call ``compute_fn`` and persist its result immediately."""
        if self.find(task) is None:
            entry_json = json.dumps(
                JournalEntry(dict(task), compute_fn(), self.run)._asdict()
            )
            folders.publish_text(
                self._spark,
                f"{self._folder}/run-{self.run}-{uuid.uuid4().hex}.json",
                entry_json,
            )
            self._receipts[_task_key(task)] = JournalEntry(**json.loads(entry_json))
        return self._receipts[_task_key(task)]

    def refresh(self, target: str, source: Any, write_fn: Callable[[], object]) -> int:
        """Call ``write_fn`` unless the last write to ``target`` used the same ``source`` and completed.

        Intended for outputs that are overwritten in place. Returns the version number of the current write.
        """
        last_version = self._last_write(target)
        if self.holds(target, source):
            return last_version
        self.once({"place": target, "write": last_version + 1}, lambda: "begun")
        write_fn()
        self.once(
            {"place": target, "write": last_version + 1, "source": source},
            lambda: "finished",
        )
        return last_version + 1

    def holds(self, target: str, source: Any) -> bool:
        """Return whether the last write to ``target`` used ``source`` and completed."""
        return (
            self.find(
                {"place": target, "write": self._last_write(target), "source": source}
            )
            is not None
        )

    def _last_write(self, target: str) -> int:
        return max(
            (
                entry.task["write"]
                for entry in self.having("place")
                if entry.task["place"] == target
            ),
            default=0,
        )

    def _read(self) -> list[JournalEntry]:
        entries = []
        if folders.exists(self._spark, self._folder):
            for (entry_json,) in (
                self._spark.read.option("ignoreCorruptFiles", True)
                .text(self._folder)
                .collect()
            ):
                with suppress(ValueError, TypeError):
                    entries.append(JournalEntry(**json.loads(entry_json)))
        return entries


def _task_key(task: Mapping[str, Any]) -> str:
    return json.dumps(task, sort_keys=True)
