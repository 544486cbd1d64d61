"""Exact duplicates by Grace hashing: complete texts compared, memory bounded.

Texts are compared twice: first among the rows of one scan task, then, one row for each
different text of a task, among all tasks.  A text that a third of all rows share thus
reaches the second step once per task.  Both steps fill an open-addressing table up to a
memory limit; texts that find no room go to spill files by further bits of their hash,
and each file is treated the same way until everything fits.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from hashlib import sha256
from struct import Struct
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.llm.staging import staged

#: Bytes of texts in a task's hash table before further texts are spilled.
TABLE_BYTES = 64 << 20
FAN_OUT_BITS = 4

#: A record: its text, the text's SHA-256, and numbers that travel with it.
Record = tuple[bytes, bytes, tuple[int, ...]]


class OpenAddressingTable:
    """Texts by hash with linear probing; a hit requires equal content."""

    def __init__(self) -> None:
        self.slots = array("q", [-1]) * 1024
        self.entries: list[tuple[bytes, bytes, array]] = []
        self.bytes = 0

    def find(self, content: bytes, digest: bytes) -> array | None:
        """The numbers gathered for this text, or None."""
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[:8]) & mask
        while (entry := self.slots[at]) >= 0:
            known, known_digest, numbers = self.entries[entry]
            if known_digest == digest and known == content:
                return numbers
            at = (at + 1) & mask
        return None

    def _place(self, digest: bytes, entry: int) -> None:
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[:8]) & mask
        while self.slots[at] >= 0:
            at = (at + 1) & mask
        self.slots[at] = entry

    def add(self, content: bytes, digest: bytes, numbers: tuple[int, ...]) -> None:
        self.entries.append((content, digest, array("q", numbers)))
        self.bytes += len(content) + 200
        if 2 * len(self.entries) > len(self.slots):
            self.slots = array("q", [-1]) * (2 * len(self.slots))
            for entry, (_, known, _) in enumerate(self.entries):
                self._place(known, entry)
        else:
            self._place(digest, len(self.entries) - 1)


def equal_groups(records: Iterable[Record], limit: int = TABLE_BYTES, level: int = 0) -> Iterator[tuple[bytes, bytes, array]]:
    """Each different text once, with its digest and the numbers of all its records.

    Once a text had to be spilled the table takes no new ones, so equal texts are never
    apart.  Spill files belong to the running task: they have no name and vanish with it."""
    table = OpenAddressingTable()
    with ExitStack() as open_files:
        spills = []
        for content, digest, numbers in records:
            gathered = table.find(content, digest)
            if gathered is not None:
                gathered.extend(numbers)
            elif not spills and (not table.entries or table.bytes + len(content) <= limit):
                table.add(content, digest, numbers)
            else:
                if not spills:
                    spills = [open_files.enter_context(TemporaryFile()) for _ in range(1 << FAN_OUT_BITS)]
                bits = int.from_bytes(digest[8:]) >> (FAN_OUT_BITS * level)
                head = Struct(f"<qq32s{len(numbers)}q")
                file = spills[bits & ((1 << FAN_OUT_BITS) - 1)]
                file.write(head.pack(len(content), len(numbers), digest, *numbers))
                file.write(content)
        yield from ((content, digest, numbers) for content, digest, numbers in table.entries)
        del table
        for file in spills:
            file.seek(0)
            yield from equal_groups(_spilled(file), limit, level + 1)


def _spilled(file) -> Iterator[Record]:
    while sizes := file.read(16):
        length, count = Struct("<qq").unpack(sizes)
        rest = Struct(f"<32s{count}q")
        digest, *numbers = rest.unpack(file.read(rest.size))
        yield file.read(length), digest, tuple(numbers)


def _in_batches(rows: Iterable[tuple], types: list[pa.DataType], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of some thousand rows or a few megabytes."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += 100 + len(row[-1] or b"") if types[-1] == pa.binary() else 100
        if size > 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*waiting), types, strict=True)], names)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*waiting), types, strict=True)], names)


def _within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one that has the content for each different text."""
    def records() -> Iterator[Record]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["content"], strict=True):
                content = text.as_py().lower()  # bytes: only A-Z change
                yield content, sha256(content).digest(), (doc_id,)

    def rows() -> Iterator[tuple]:
        first = TaskContext.get().partitionId() << 40
        for part, (content, digest, ids) in enumerate(equal_groups(records()), first):
            yield from ((doc_id, part, digest, None, None, None) for doc_id in ids)
            yield None, part, digest, len(ids), max(ids), content

    numbers = [pa.int64()] * 2
    yield from _in_batches(rows(), [*numbers, pa.binary(), *numbers, pa.binary()], ["doc_id", "part", "digest", "rows", "largest", "content"])


def _among_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text of each task, the group that it belongs to."""
    def records() -> Iterator[Record]:
        for batch in batches:
            numbers = zip(*[batch[c].to_pylist() for c in ("part", "rows", "largest")], strict=True)
            for content, digest, values in zip(batch["content"], batch["digest"].to_pylist(), numbers, strict=True):
                yield content.as_py(), digest, values

    def rows() -> Iterator[tuple]:
        for _, _, numbers in equal_groups(records()):
            keep, size = max(numbers[2::3]), sum(numbers[1::3])
            yield from ((part, keep, size) for part in numbers[::3])

    yield from _in_batches(rows(), [pa.int64()] * 3, ["part", "keep_id", "group_size"])


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Groups of ``documents`` (doc_id, text) with the same text but for the case of A-Z.

    Returns for every row doc_id, keep_id (the largest doc_id of its group), group_size,
    kept (whether the row is the one that stays) and text_sha256 (of the lower-cased
    text).  NULL counts as the empty text.  A repeated row is one more row of its group."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("content"))
    local = staged(texts.mapInArrow(_within_task, "doc_id long, part long, digest binary, rows long, largest long, content binary"), "texts-of-tasks")
    groups = (local.where("rows IS NOT NULL").select("part", "rows", "largest", "digest", "content").repartition("digest")
              .mapInArrow(_among_tasks, "part long, keep_id long, group_size long"))
    return (local.where("rows IS NULL").select("doc_id", "part", "digest").join(groups, "part")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
