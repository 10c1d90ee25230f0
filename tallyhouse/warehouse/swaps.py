"""Swap written partitions into a table so that a crash at any point loses no data.

A journal in the temp table's folder lists the partitions before any is moved. An existing partition is moved
to ``_retired``, never deleted, and a marker file then records that anything at its old path is new data. No step
relies on an atomic folder rename, because object stores rename file by file.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from tallyhouse.files import Location
from tallyhouse.operators.scratch import TempParquet, new_scratch_path

_JOURNAL = "_swap.json"
_CLOSED_JOURNAL = "_swapped.json"
_RETIRED = "_retired"


class PartitionSwap:
    """A journaled swap from one temp table: ``replaced`` partitions overwrite existing ones, ``added`` ones are new."""

    DRAFTS = "_incoming"

    def __init__(
        self,
        table: Location,
        incoming: Location,
        replaced: Sequence[str],
        added: Sequence[str],
    ):
        self._table, self._incoming = table, incoming
        self.replaced, self.added = replaced, added

    @classmethod
    def run(
        cls, table: Location, temp_table: TempParquet, partitions: Sequence[str]
    ) -> None:
        """Swap in partitions from a temp table inside the table's folder, adding new ones in order, and discard the rest."""
        existing_partitions = {entry.name for entry in table.children()}
        journal = {
            "replaced": [name for name in partitions if name in existing_partitions],
            "added": [name for name in partitions if name not in existing_partitions],
        }
        temp_table.folder.create_file(_JOURNAL, json.dumps(journal))
        swap = cls(table, temp_table.folder, **journal)
        swap._replace()
        for name in swap.added:
            (temp_table.folder / name).move_to(table / name)
        swap._close()
        temp_table.discard()

    @classmethod
    def unfinished(cls, table: Location) -> list[PartitionSwap]:
        temp_folders = (
            folder
            for folder in table.matching(f"{cls.DRAFTS}-*")
            if (folder / _JOURNAL).exists()
        )
        return [
            cls(table, folder, **json.loads((folder / _JOURNAL).read_bytes()))
            for folder in temp_folders
        ]

    def half_added(self) -> list[str]:
        return [
            name
            for name in self.added
            if (self._table / name).exists() and (self._incoming / name).exists()
        ]

    def recover(self) -> None:
        """Complete the replacements and roll back any partially added partition, which a rerun will reload."""
        self._replace()
        for name in self.half_added():
            self._retire(name)
        self._close()

    def _replace(self) -> None:
        for name in self.replaced:
            source = self._incoming / name
            target = self._table / name
            marker = f"_cleared-{name}"
            if not (self._incoming / marker).exists():
                self._retire(name)
                self._incoming.create_file(marker, "")
            if not target.exists():
                source.move_to(target)
            for file in source.children():
                if not (target / file.name).exists():
                    file.move_to(target / file.name)

    def _retire(self, name: str) -> None:
        if (self._table / name).exists():
            (self._table / _RETIRED).create_folder()
            (self._table / name).move_to(
                new_scratch_path(self._table.spark, name, self._table / _RETIRED)
            )

    def _close(self) -> None:
        (self._incoming / _JOURNAL).move_to(self._incoming / _CLOSED_JOURNAL)


def list_obsolete_folders(table: Location) -> list[Location]:
    """List the retired partitions and the temp folders of swaps that a later run recovered."""
    temp_folders = table.matching(f"{PartitionSwap.DRAFTS}-*")
    return (table / _RETIRED).children() + [
        folder for folder in temp_folders if (folder / _CLOSED_JOURNAL).exists()
    ]
