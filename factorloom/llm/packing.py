"""Harmonic bin packing of tokenized documents into training sequences.

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` belongs to size class ``k``,
and a sequence of that class holds exactly ``k`` pieces. This needs only one open sequence per class
and no search, so each task packs its partition in a streaming pass with no shuffle.

Packing whole documents would waste about a fifth of the capacity. A document that underfills its
slot is therefore split: the head exactly fills a slot of the next size class, and the remainder is
packed the same way.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm.columns import select_id_and_text
from factorloom.llm.tokens import TOKEN_ID_DTYPE, Encoder
from factorloom.llm.words import slice_batches

_INTEGER_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_ID_DTYPE.itemsize

    def part(self, start: int, stop: int) -> "Piece":
        ids = self.ids[start * TOKEN_ID_DTYPE.itemsize : stop * TOKEN_ID_DTYPE.itemsize]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Each sequence holds up to ``capacity`` tokens, and ``end_id`` is appended to every document. A
    piece is split if it would leave more than a ``max_waste`` fraction of its slot empty. With
    ``max_waste=1``, only documents longer than a sequence are split.
    """

    capacity: int = 2048
    end_id: int = 1
    max_waste: float = 0.05

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 0 <= self.max_waste <= 1:
            raise ValueError("capacity must be positive and max_waste between 0 and 1")

    def cut(self, document: Piece) -> Iterator[Piece]:
        """Split a document into pieces that each waste at most ``max_waste`` of their slot."""
        start = 0
        while length := min(document.length - start, self.capacity):
            size_class = self.capacity // length
            if length < (1 - self.max_waste) * (self.capacity // size_class):
                length = self.capacity // (size_class + 1)
            yield document.part(start, start + length)
            start += length

    def fill(
        self, documents: Iterable[Piece]
    ) -> Iterator[tuple[int | None, list[Piece]]]:
        """Pack documents and yield ``(size_class, pieces)`` for each sequence.

        Sequences still open at the end of the input are repacked together with size class ``None``.
        """
        open_sequences: dict[int, list[Piece]] = {}
        for document in documents:
            for piece in self.cut(document):
                size_class = self.capacity // piece.length
                open_sequences.setdefault(size_class, []).append(piece)
                if len(open_sequences[size_class]) == size_class:
                    yield size_class, open_sequences.pop(size_class)

        sequence, remaining = [], self.capacity
        for size_class in sorted(open_sequences):
            for piece in open_sequences[size_class]:
                if piece.length >= remaining:
                    yield None, [*sequence, piece.part(0, remaining)]
                    piece = piece.part(remaining, piece.length)
                    sequence = []
                    remaining = self.capacity
                if piece.length:
                    sequence.append(piece)
                    remaining -= piece.length
        if sequence:
            yield None, sequence


def pack_documents(
    docs: DataFrame, tokenizer: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack all documents, returning one row per piece.

    ``tokenizer`` is a definition from ``read_tokenizer``. Each piece holds ``length`` of its
    document's ``doc_tokens`` tokens, beginning at ``start`` and stored as little-endian 32-bit
    ``ids``. It is placed at ``offset`` within ``sequence_id``. Sequence ids are unique but not
    consecutive. ``size_class`` is null for the few sequences that hold a task's leftover pieces.

    A null or empty text produces only the end token, and a long text spans as many sequences as
    needed. Duplicate rows and rows with duplicate or null ids are each packed in full. Pieces of
    equal length are placed in arrival order. Empty input returns no rows. Other columns are ignored.
    """
    end_token = config.end_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
    # Workers reuse broadcast values across tasks, which preserves the encoder and its word cache.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer}
    )

    def tokenize_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in slice_batches(batches):
            cache = tokenizer_broadcast.value
            encoder = cache["encoder"] = cache.get("encoder") or Encoder(
                cache["definition"]
            )
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                yield Piece(
                    doc_id, 0, len(ids) // TOKEN_ID_DTYPE.itemsize + 1, ids + end_token
                )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        rows = []
        for sequence_id, (size_class, pieces) in enumerate(
            config.fill(tokenize_documents(batches)), first_id
        ):
            offset = 0
            for piece in pieces:
                placement = sequence_id, offset, size_class
                rows.append(
                    (*piece[:2], piece.length, piece.doc_tokens, *placement, piece.ids)
                )
                offset += piece.length
            if (sequence_id + 1) % _SEQUENCES_PER_BATCH == 0:
                yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
                rows = []
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

    # Sort within partitions so that a retried task produces the same sequences.
    sorted_docs = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids`` and its pieces' start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    offsets = col("pieces.offset")
    return sequences.select("sequence_id", ids.alias("ids"), offsets.alias("offsets"))
