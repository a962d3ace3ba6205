"""Group CSV text lines into records without shuffling them, regardless of how Spark splits the files.

A quote opens a quoted field only at the start of the field, and a line that ends inside one continues on the next
line. A quote that is never closed, or not closed within `MAX_RECORD_CHARS`, is treated as malformed: each line it
would have joined becomes its own record, so one bad character cannot corrupt the rest of a file.

Only the initial parser state of a split (`piece`) depends on the rest of its file. A lightweight first pass
summarises each split from both possible states, and a sequential scan of those summaries resolves the actual one.
"""

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import astuple, dataclass, field
from itertools import batched, chain, groupby

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from pannier.functions.rows import map_rows
from pannier.operators.joins import total_bytes, union_all
from pannier.session import checkpoint
from pannier.settings import BROADCAST_BYTES

MAX_RECORD_CHARS = 2**20

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack on long fields.
REST_OF_QUOTED = r'(?:[^"]++|"")*+"'
_FIELD = rf'(?:"{REST_OF_QUOTED}|(?!"))[^,]*+'
_ENDS_RECORD = {
    False: re.compile(rf"{_FIELD}(?:,{_FIELD})*+"),
    True: re.compile(rf"{REST_OF_QUOTED}[^,]*+(?:,{_FIELD})*+"),
}

_RECORDS_PER_ROW = 1000
_RUN_TYPE = "struct<lines:array<string>, n_chars:bigint>"
SUMMARY_SCHEMA = (
    "file string, piece bigint, "
    f"outcomes array<struct<head:{_RUN_TYPE}, closes:boolean, first:string, tail:{_RUN_TYPE}>>"
)
_CUT_SCHEMA = "file string, stamp bigint, header string, records array<string>"
_START_SCHEMA = "file string, piece bigint, lines array<string>, n_chars bigint, header string, is_last boolean"


def parse_whole_files(lines: DataFrame) -> DataFrame:
    """Parse consecutive lines `(file, stamp, piece, text)` of unsplit files into `(file, stamp, header, records)`."""
    return _parse_records(lines, None)


def parse_split_files(lines: DataFrame) -> DataFrame:
    """Parse lines like `parse_whole_files`, with an `is_split` column marking files that span several splits."""
    spark = lines.sparkSession
    summaries = map_rows(
        lines.filter("is_split").select("file", "piece", "text"),
        summarise_pieces,
        SUMMARY_SCHEMA,
        16,
    )
    sorted_summaries = summaries.repartition("file").sortWithinPartitions(
        "file", "piece"
    )
    start_states = checkpoint(
        map_rows(sorted_summaries, find_starts, _START_SCHEMA, 16)
    )

    # There is one start state per scan task. If they exceed the broadcast limit, process the files in groups.
    n_groups = math.ceil(
        start_states.agg(total_bytes(start_states.schema)).first()[0]
        / BROADCAST_BYTES.of(spark)
    )
    parsed_groups = []
    for group_id in range(n_groups):
        in_group = pmod(xxhash64("file"), lit(n_groups)) == group_id
        states_bc = spark.sparkContext.broadcast(
            {row[:2]: row[2:] for row in start_states.filter(in_group).collect()}
        )
        parsed_groups.append(_parse_records(lines.filter(in_group), states_bc))
    return union_all(parsed_groups) if parsed_groups else parse_whole_files(lines)


@dataclass
class _MultilineBuffer:
    """Buffered lines of a record with an open quote. `n_chars` also counts lines that were already flushed."""

    lines: list[str] = field(default_factory=list)
    n_chars: int = 0

    def extend(self, lines: list[str], n_chars: int) -> list[str]:
        """Append lines. If `MAX_RECORD_CHARS` is exceeded, flush and return the buffered lines as separate records."""
        self.lines += lines
        self.n_chars += n_chars
        if self.n_chars <= MAX_RECORD_CHARS:
            return []
        flushed, self.lines = self.lines, []
        return flushed


class _RecordSplitter:
    """Group consecutive lines into records by tracking quote state.

    `run` buffers the open multiline record. `head` buffers one that began in an earlier split and is not emitted.
    """

    def __init__(
        self,
        buffer: _MultilineBuffer | None = None,
        head: _MultilineBuffer | None = None,
    ):
        self.run, self.head = buffer or head, head

    def feed(self, line: str) -> list[str]:
        """Consume a line and return the records it completes."""
        was_open = self.run is not None
        is_open = (
            not _ENDS_RECORD[was_open].fullmatch(line) if '"' in line else was_open
        )
        if not (was_open or is_open):
            return _clean_records([line])
        buffer = self.run or _MultilineBuffer()
        flushed = buffer.extend([line], len(line) + 1)
        self.run = buffer if is_open else None
        return _clean_records(
            flushed
            if is_open or buffer is self.head
            else [*flushed, "\n".join(buffer.lines)]
        )

    def outcome(self, first: str | None) -> tuple:
        """Return the head buffer, whether it was closed, the `first` record after it, and any buffer still open."""
        return (
            self.head and astuple(self.head),
            self.run is not self.head,
            first,
            self.run and astuple(self.run),
        )

    def finish(self) -> Iterator[str]:
        """At end of file, yield each line of an unterminated record as a separate record."""
        yield from _clean_records(self.run.lines if self.run else [])


def _clean_records(texts: Iterable[str]) -> list[str]:
    return [record for text in texts if (record := text.removesuffix("\r"))]


def _parse_records(lines: DataFrame, states_bc: Broadcast | None) -> DataFrame:
    df = lines.select("file", "stamp", "piece", "text")
    return map_rows(
        df,
        lambda rows: parse_file_splits(rows, states_bc.value if states_bc else {}),
        _CUT_SCHEMA,
        32,
    )


def parse_file_splits(
    rows: Iterable[tuple], start_states: Mapping[tuple, tuple]
) -> Iterator[tuple]:
    """Yield batches of the records that end in each split. A split missing from `start_states` is a whole file."""
    for (file, timestamp, split), group in groupby(rows, key=lambda row: row[:3]):
        open_lines, n_chars, header, is_last = start_states.get(
            (file, split), ([], 0, None, True)
        )
        parser = _RecordSplitter(
            _MultilineBuffer(list(open_lines), n_chars) if n_chars else None
        )
        records = chain(
            (record for row in group for record in parser.feed(row[3])),
            parser.finish() if is_last else [],
        )
        header = header or next(records, None)
        yield from (
            (file, timestamp, header, batch)
            for batch in batched(records, _RECORDS_PER_ROW)
        )


def summarise_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the boundary state of each split for both cases: starting outside and inside a quoted field."""
    for (file, split), group in groupby(rows, key=lambda row: row[:2]):
        parsers, first_records = (
            _RecordSplitter(),
            _RecordSplitter(head=_MultilineBuffer()),
        ), [None, None]
        for *_, line in group:
            for i, parser in enumerate(parsers):
                records = parser.feed(line)
                first_records[i] = first_records[i] or next(iter(records), None)
        yield file, split, [
            parser.outcome(first) for parser, first in zip(parsers, first_records)
        ]


def find_starts(summaries: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each split's start state: the open buffer, the header if already seen, and whether it is the last split."""
    for file, file_summaries in groupby(summaries, key=lambda row: row[0]):
        buffer, header, state = None, None, None
        for _, split, outcomes in file_summaries:
            if state:
                yield *state, False
            state = (file, split, *astuple(buffer or _MultilineBuffer()), header)
            outcome = outcomes[buffer is not None]
            completed = []
            if buffer:
                completed = buffer.extend(**outcome["head"]) + (
                    ["\n".join(buffer.lines)] if outcome["closes"] else []
                )
            header = header or next(iter(_clean_records(completed)), outcome["first"])
            if not buffer or outcome["closes"]:
                buffer = outcome["tail"] and _MultilineBuffer(**outcome["tail"])
        yield *state, True
