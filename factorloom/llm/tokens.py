"""Token ids for batches of texts."""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

from factorloom.llm import ragged

TOKEN_ID_DTYPE = np.dtype("<u4")

_SPAN_DTYPE = np.dtype([("start", "<i4"), ("count", "<i4")])
# Chunks are remembered in 2**bits slots by their most bytes: many short ones, and fewer long ones.
_SLOT_BITS = {16: 21, 64: 17}
_REMEMBERED_IDS = 2**24
_CHUNKS_AT_ONCE = 2**14
_WORDS_PER_ROW = 32
_BYTES_PER_CALL = 2**14
# First bytes of the characters that Unicode counts as white space, and of ASCII controls.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# A byte-level model reads visible Latin-1 bytes as themselves, and the others as U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The definition in a ``tokenizers`` file. The folder defaults to ``$TOKENIZER_DIR``.

    It travels with the job, so executors do not need the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated.

    A plain byte-level tokenizer always starts a new token at a single space between two visible
    characters, at punctuation after a letter, and on both sides of a line break before a letter.
    Texts are then cut there and the ids of recent chunks are remembered, which is much faster.
    """

    def __init__(self, definition: str):
        # A task has one core, and the tokenizer would otherwise start a thread for each.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_chunk = _is_plain_byte_level(json.loads(definition))
        self._short, self._long = (_ChunkCache(*size) for size in _SLOT_BITS.items())
        self._ids = np.empty(_REMEMBERED_IDS, TOKEN_ID_DTYPE)
        self._n_ids = 0
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if not self._by_chunk:
            return _to_binary_array(*_ids(self._tokenizer, texts)).to_pylist()
        chunks, bounds = _split_into_chunks(texts.cast(pa.string()))
        spans = self._spans(chunks)
        counts = spans["count"]
        cuts = ragged.lengths_to_bounds(counts)
        ids = np.empty(cuts[-1], TOKEN_ID_DTYPE)
        for some in _iter_chunk_batches(len(spans)):
            places = ragged.concat_ranges(spans["start"][some], counts[some])
            ids[cuts[some.start] : cuts[some.stop]] = self._ids.take(places)
        return [
            ids[start:end].tobytes() for start, end in pairwise(cuts[bounds].tolist())
        ]

    def _spans(self, chunks: pa.StringArray) -> np.ndarray:
        """Where each chunk's ids lie among the remembered ones, after encoding what is missing."""
        # A chunk has at most as many ids as bytes.
        n_bytes = int(np.ptp(_get_offsets(chunks)[[0, -1]]))
        if self._n_ids + n_bytes > len(self._ids):
            self._short, self._long = (
                _ChunkCache(*size) for size in _SLOT_BITS.items()
            )
            self._ids, self._n_ids = (
                np.empty(max(_REMEMBERED_IDS, n_bytes), TOKEN_ID_DTYPE),
                0,
            )
        spans, missing = self._short.find(chunks)
        spans[missing], still_missing = self._long.find(chunks.take(missing))
        missing = missing[still_missing]
        new = chunks.take(missing).dictionary_encode()
        spans[missing] = self._remember(new.dictionary).take(new.indices.to_numpy())
        return spans

    def _remember(self, chunks: pa.StringArray) -> np.ndarray:
        """Encode distinct chunks, and return their spans."""
        is_word = np.asarray(pc.match_substring_regex(chunks, r"^ ?\pL+$"), bool)
        is_spaced = np.asarray(pc.starts_with(chunks, " "), bool)
        spans = np.empty(len(chunks), _SPAN_DTYPE)
        for which, encode in (
            (is_word & is_spaced, self._encode_words),
            (
                is_word & ~is_spaced,
                partial(_encode_without_splitting, self._tokenizer.model),
            ),
            (~is_word, partial(_ids, self._tokenizer)),
        ):
            ids, bounds = encode(chunks.filter(which))
            spans["start"][which] = self._n_ids + bounds[:-1]
            spans["count"][which] = np.diff(bounds)
            self._ids[self._n_ids : self._n_ids + len(ids)] = ids
            self._n_ids += len(ids)
        n_bytes = np.diff(_get_offsets(chunks))
        is_short = n_bytes <= self._short.width
        is_long = ~is_short & (n_bytes <= self._long.width)
        for recent, which in ((self._short, is_short), (self._long, is_long)):
            recent.put(chunks.filter(which), spans[which])
        return spans

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words that begin with a space can be encoded in a row, and told apart by their bytes.

        The row need not be split either: unless a token spans two words, no merge joined them.
        """
        row_bounds = np.append(np.arange(0, len(words), _WORDS_PER_ROW), len(words))
        rows = pc.binary_join(pa.ListArray.from_arrays(row_bounds, words), "")
        ids, _ = _encode_without_splitting(self._tokenizer.model, rows)
        token_ends = ragged.lengths_to_bounds(self._token_bytes[ids])
        word_ends = ragged.lengths_to_bounds(pc.binary_length(words).to_numpy())
        bounds = np.searchsorted(token_ends[:-1], word_ends)
        if not np.array_equal(token_ends[bounds], word_ends):
            ids, bounds = _encode_without_splitting(self._tokenizer.model, words)
        return ids, bounds


class _ChunkCache:
    """The spans of chunks of up to ``width`` bytes. A new chunk displaces the one in its slot.

    So memory is fixed, a look-up costs the same however much is known, and what is known follows
    the texts when their language or subject changes.
    """

    def __init__(self, width: int, bits: int):
        self.width, self._bits = width, bits
        # Neither 0xFE nor 0xFF occurs in UTF-8. The one marks a free slot, the other pads a key.
        self._keys = np.full((2**bits, width), 0xFE, np.uint8).view(np.uint64)
        self._padding = np.triu(np.full((width + 1, width), 0xFF, np.uint8)).view(
            np.uint64
        )
        self._spans = np.zeros(2**bits, _SPAN_DTYPE)

    def find(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The chunks' spans, and the positions of the unknown chunks, whose spans mean nothing."""
        spans = np.empty(len(chunks), _SPAN_DTYPE)
        is_missing = np.diff(_get_offsets(chunks)) > self.width
        for some, keys, slots in self._keys_and_slots(chunks):
            spans[some] = self._spans.take(slots)
            for difference in (self._keys.take(slots, axis=0) ^ keys).T:
                is_missing[some] |= difference != 0
        return spans, np.flatnonzero(is_missing)

    def put(self, chunks: pa.StringArray, spans: np.ndarray) -> None:
        for some, keys, slots in self._keys_and_slots(chunks):
            slots, winners = np.unique(slots, return_index=True)
            self._keys[slots], self._spans[slots] = keys[winners], spans[some][winners]

    def _keys_and_slots(self, chunks: pa.StringArray) -> Iterator[tuple]:
        offsets = _get_offsets(chunks)
        data = np.frombuffer(chunks.buffers()[2] or b"", np.uint8)
        for some in _iter_chunk_batches(len(chunks)):
            ends = offsets[some.start : some.stop + 1]
            raw = np.concatenate(
                [data[ends[0] : ends[-1]], np.zeros(self.width, np.uint8)]
            )
            windows = np.ndarray(
                len(raw) - self.width + 1, f"V{self.width}", raw, strides=(1,)
            )
            keys = (
                windows[ends[:-1] - ends[0]]
                .view(np.uint64)
                .reshape(-1, self.width // 8)
            )
            keys |= self._padding.take(np.diff(ends), axis=0, mode="clip")
            mixed = np.zeros(len(keys), np.uint64)
            for word in keys.T:
                mixed = (mixed ^ (mixed >> 29) ^ word) * np.uint64(0x9E3779B97F4A7C15)
            yield some, keys, (mixed >> (64 - self._bits)).view(np.int64)


def _iter_chunk_batches(n_chunks: int) -> Iterator[slice]:
    """Runs of chunks that are short enough for their arrays to stay in the processor's cache."""
    for first in range(0, n_chunks, _CHUNKS_AT_ONCE):
        yield slice(first, min(first + _CHUNKS_AT_ONCE, n_chunks))


def _get_offsets(texts: pa.StringArray) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)


def _ids(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, and each text's bounds among them."""
    lists = []
    for some in ragged.slice_by_size(
        pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
    ):
        spelled = texts[some].to_numpy(zero_copy_only=False).tolist()
        encoded = tokenizer.encode_batch_fast(spelled, add_special_tokens=False)
        lists += [encoding.ids for encoding in encoded]
    return np.fromiter(
        chain.from_iterable(lists), TOKEN_ID_DTYPE
    ), ragged.lengths_to_bounds(list(map(len, lists)))


def _encode_without_splitting(
    model: Model, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_ids``, for texts that need no splitting and can go straight to the model."""
    ids, bounds = [], [0]
    for raw in texts.cast(pa.binary()).to_numpy(zero_copy_only=False):
        spelled, _ = codecs.charmap_decode(raw, "strict", _BYTE_LEVEL_ALPHABET)
        ids += [token.id for token in model.tokenize(spelled)]
        bounds.append(len(ids))
    return np.fromiter(ids, TOKEN_ID_DTYPE, len(ids)), np.array(bounds)


def _split_into_chunks(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The chunks of all texts, and each text's bounds among them."""
    offsets = _get_offsets(texts)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    at = np.flatnonzero(raw[1:-1] <= ord(".")) + 1
    before = raw[at - 1]
    here = raw[at]
    after = raw[at + 1]
    is_space = (here == ord(" ")) & (before > ord(" ")) & ~_MAYBE_SPACE[after]
    # A letter that opens the next text does not count as following a line break.
    breaks = at[(here == ord("\n")) & _IS_LETTER[after]]
    line_starts = np.setdiff1d(breaks + 1, offsets - offsets[0])
    is_cut = np.zeros(len(raw), bool)
    is_cut[at] = is_space | _IS_LETTER[before]
    is_cut[line_starts - 1] = is_cut[line_starts] = True
    cuts = np.flatnonzero(is_cut) + offsets[0]
    places = np.searchsorted(cuts, offsets)
    cuts = np.insert(cuts, places, offsets).astype(np.int32)
    chunks = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data)
    return chunks, places + np.arange(len(offsets))


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((bounds * TOKEN_ID_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _is_plain_byte_level(settings: dict) -> bool:
    splitter = settings["pre_tokenizer"] or {}
    variants = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        settings["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and not any(map(settings["model"].get, variants))
        and not any(map(_is_split_sensitive, settings["added_tokens"]))
    )


def _is_split_sensitive(added_token: dict) -> bool:
    """Whether a cut could fall inside an added token, or part it from a neighbor that matters."""
    heeds_neighbors = any(
        added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
    )
    return heeds_neighbors or bool(
        re.search("^[A-Za-z]|[^/-~]", added_token["content"])
    )
