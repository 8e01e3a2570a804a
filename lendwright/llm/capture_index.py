"""A two-level index for looking up captures by URL or domain without a full scan of the archives or the index.

Each capture is a line that begins with its reversed-host URL key. Spark sorts the lines into
shards. A shard consists of a file of separately compressed blocks and a sparse index of each block's
first line. A lookup binary-searches the shards' first lines, then the sparse index, and reads only candidate blocks.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.llm.batches import (
    create_file,
    map_rows,
    map_texts,
    open_file,
    qualify_path,
)
from lendwright.llm.warc_records import compress, decompress, url_key

# The space-separated fields of an index line. All are printable ASCII, and only the last may contain spaces.
CAPTURE_SCHEMA = "url_key string, payload_digest string, record_type string, offset long, length long, file string"
CAPTURE_COLUMNS = [field.split()[0] for field in CAPTURE_SCHEMA.split(", ")]
LINES_PER_BLOCK = 3000

_SHARD_SCHEMA = "name string, first_line string"
_PREFIX_END_SENTINEL = "\x7f"


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in ``folder``, which must be accessible from every executor."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, captures: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
    ) -> "CaptureIndex":
        """Build the index in a new folder. Sorting by the full line avoids skew, as one URL's captures can span shards.

        Each task attempt writes uniquely named files, and only those listed in the committed shards table are read.
        """
        folder = qualify_path(captures.sparkSession, folder)

        def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
            blocks = batched((line for (line,) in rows), lines_per_block)
            if first_block := next(blocks, None):
                name, entries = uuid.uuid4().hex, []
                with create_file(f"{folder}/{name}.cdx.gz") as file:
                    for block in chain([first_block], blocks):
                        offset, length = file.tell(), file.write(
                            compress("\n".join([*block, ""]).encode())
                        )
                        entries.append(f"{offset} {length} {block[0]}")
                with create_file(f"{folder}/{name}.idx") as file:
                    file.write("\n".join(entries).encode())
                yield name, first_block[0]

        lines = captures.select(
            F.concat_ws(" ", *CAPTURE_COLUMNS).alias("line")
        ).orderBy("line")
        map_rows(lines, write_shard, _SHARD_SCHEMA).write.parquet(f"{folder}/shards")
        return cls(captures.sparkSession, folder)

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Return the captures whose URL key matches that of any input ``url``, once per capture."""
        return self.search(
            self._keys(urls, "url").selectExpr("url_key || ' ' as prefix")
        ).drop("prefix")

    def captures_under(self, domains: DataFrame) -> DataFrame:
        """Return the distinct captures of any input ``domain`` and its subdomains."""
        prefixes = "explode(transform(array(')', ',', ':'), next -> substring_index(url_key, ')', 1) || next))"
        return (
            self.search(
                self._keys(domains, "domain").selectExpr(f"{prefixes} as prefix")
            )
            .drop("prefix")
            .distinct()
        )

    def search(self, prefixes: DataFrame) -> DataFrame:
        """For each distinct ``prefix``, return the captures whose index lines start with it."""
        folder = qualify_path(self.spark, self.folder)
        # Safe to collect: one small row per task that wrote the index.
        shards = sorted(
            self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards").collect(),
            key=itemgetter(1),
        )
        shard_names = [name for name, _ in shards]
        first_lines = [line for _, line in shards]

        def route_to_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (shard_names[shard], prefix)
                for (prefix,) in rows
                for shard in _find_parts_for_prefix(prefix, first_lines)
            )

        def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            for name, shard_rows in groupby(rows, itemgetter(0)):
                yield from _search_shard(
                    f"{folder}/{name}", (prefix for _, prefix in shard_rows)
                )

        routes = map_rows(
            prefixes.select("prefix").dropna().distinct(),
            route_to_shards,
            "name string, prefix string",
        )
        return map_rows(
            routes.orderBy("name", "prefix"),
            search_partition,
            f"prefix string, {CAPTURE_SCHEMA}",
        )

    def _keys(self, df: DataFrame, column: str) -> DataFrame:
        return df.select(
            map_texts(self.spark, F.make_valid_utf8(column), url_key, "string").alias(
                "url_key"
            )
        )


def _search_shard(base_path: str, prefixes: Iterator[str]) -> Iterator[tuple]:
    """Yield a shard's matches for each prefix, reading only candidate blocks. Pass sorted prefixes to avoid rereading blocks."""
    with open_file(f"{base_path}.idx") as file:
        offsets, lengths, first_lines = zip(
            *(entry.split(" ", 2) for entry in file.read().decode().split("\n"))
        )
    with open_file(f"{base_path}.cdx.gz") as file:

        @lru_cache(maxsize=2)
        def read_block(index: int) -> list[str]:
            return (
                decompress(file.read_at(int(lengths[index]), int(offsets[index])))
                .decode()
                .split("\n")[:-1]
            )

        for prefix in prefixes:
            for lines in map(read_block, _find_parts_for_prefix(prefix, first_lines)):
                for line in lines[
                    bisect_left(lines, prefix) : bisect_left(
                        lines, prefix + _PREFIX_END_SENTINEL
                    )
                ]:
                    key, digest, record_type, offset, length, archive = line.split(
                        " ", 5
                    )
                    yield prefix, key, digest, record_type, int(offset), int(
                        length
                    ), archive


def _find_parts_for_prefix(prefix: str, first_lines: Sequence[str]) -> range:
    """Return the candidate shard or block indices: those whose first line has the prefix, plus the preceding one."""
    return range(
        max(bisect_left(first_lines, prefix) - 1, 0),
        bisect_left(first_lines, prefix + _PREFIX_END_SENTINEL),
    )
