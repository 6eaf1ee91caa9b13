"""State store lookups for the hashes of stored vectors, which avoid scanning the vector table.

Merges, retractions and migrations also write the vector table. The state therefore tracks the
table's own change sets from all writers, rather than what a single stream has embedded.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tagflow.schemas import BOOLEAN, INT, STRING, columns
from tagflow.sources.scratch import ScratchTable, read_scratch_tables, write_scratch
from tagflow.sources.stored import DELETED, AppendLog, KeyedTable
from tagflow.streaming.sinks import SecondaryStream

# A feed row is either a lookup request or a write for an artist. The max write struct is the latest.
_WRITE_SCHEMA = columns(serial=INT, step=INT, deleted=BOOLEAN, bio_hash=STRING)
_FEED_SCHEMA = columns(artist_name=STRING, asked=INT, written=_WRITE_SCHEMA)


class _Lookup(NamedTuple):
    """One batch of the feed. Writes with a serial below `floor` predate a table overwrite."""

    serial: int = 0
    floor: int = 0
    version: str = ""

    @classmethod
    def parse(cls, batch_name: str) -> "_Lookup":
        serial, min_serial, version = batch_name.split("-")
        return cls(int(serial), int(min_serial), version)

    @property
    def name(self) -> str:
        return f"{self.serial:010d}-{self.floor}-{self.version}"


class BioHashLookup:
    """Looks up a vector table's `bio_hash` by artist name.

    The table is fully scanned on the first lookup and after an overwrite. Other lookups read only
    the changes merged since the previous one, and access only the changed and requested names.
    """

    def __init__(self, table: KeyedTable, home: str):
        self._table = table
        self._feed = AppendLog(table.spark, f"{home}/feed", _FEED_SCHEMA)
        self._current = _Lookup()
        self._answers: list[ScratchTable] = []
        self.stream = SecondaryStream(
            self._feed, _get_latest_per_artist, self._keep_answers, f"{home}/state"
        )

    def look_up(self, names_df: DataFrame) -> DataFrame:
        """Return the requested names that exist in the table, with their hashes.

        `names_df` must not be empty. The result is valid only until the next lookup.
        """
        while self._answers:
            self._answers.pop().discard()
        last_lookup = max(map(_Lookup.parse, self._feed.batches()), default=_Lookup())
        serial = last_lookup.serial + 1
        version = self._table.version()
        if (merges := self._table.merges_after(last_lookup.version)) is None:
            min_serial = serial
            change_sets = [self._table.read().withColumn(DELETED, lit(False))]
        else:
            min_serial = last_lookup.floor
            change_sets = map(self._table.changes, merges)

        feed_df = names_df.select(
            "artist_name", lit(serial), lit(None).cast(_WRITE_SCHEMA)
        )
        for step, changes_df in enumerate(change_sets):
            write_struct = struct(lit(serial), lit(step), DELETED, "bio_hash").cast(
                _WRITE_SCHEMA
            )
            feed_df = feed_df.union(
                changes_df.select("artist_name", lit(None), write_struct)
            )
        self._current = _Lookup(serial, min_serial, version)
        self._feed.append(feed_df.toDF(*_FEED_SCHEMA.names), self._current.name)
        self.stream.drain()
        self._feed.discard_before(self._current.name)
        return read_scratch_tables(self._answers)

    def _keep_answers(self, updated_df: DataFrame, batch_name: str) -> None:
        is_stored = (col("written.serial") >= self._current.floor) & ~col(
            "written.deleted"
        )
        matched_df = updated_df.filter(
            (col("asked") == self._current.serial) & is_stored
        )
        self._answers.append(
            write_scratch(matched_df.select("artist_name", "written.bio_hash"))
        )


def _get_latest_per_artist(feed: DataFrame) -> DataFrame:
    return feed.groupBy("artist_name").agg(
        *(F.max(c).alias(c) for c in ("asked", "written"))
    )
