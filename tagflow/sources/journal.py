"""An append-only journal of small records shared by jobs and administrators."""

import json

from tagflow.sources.folders import Folder, ManagedFolder


class Journal:
    """Sequentially numbered JSON Lines files. Each change adds a file, preserving history."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def append(self, *records: dict) -> None:
        """Atomically append records, tagging each with the next `change_no` sequence number."""
        change_nos = (int(name.removesuffix(".json")) for name in self.folder.names())
        change_no = max(change_nos, default=0) + 1
        pending = ManagedFolder(self.folder, "_pending")
        lines = (
            json.dumps({**record, "change_no": change_no}) + "\n" for record in records
        )
        pending.write_text("".join(lines))
        pending.publish(self.folder / f"{change_no:010d}.json")

    def last(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        for name in reversed(self.folder.names()):
            for line in reversed((self.folder / name).read_text().splitlines()):
                return json.loads(line)
        return None
