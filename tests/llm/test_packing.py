import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE

from factorloom.llm import jobs, packing
from factorloom.llm import tokens as tokenizing
from factorloom.llm.packing import PackingConfig, Piece
from factorloom.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    read_sample_rows,
)


def encode_reference_ids(texts, name="byte_bpe_50k.json", end=(1,)) -> list[bytes]:
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, *end], "<u4").tobytes() for encoding in encodings]


def sequences_of(pieces, capacity=2048) -> dict:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= capacity
        if sequence[0].size_class:
            assert (
                {capacity // piece.length for piece in sequence}
                == {sequence[0].size_class}
                == {len(sequence)}
            )
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    fragments = [*"   ..,,'\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000é語\U0001f600\u0301"]
    fragments += [
        "a",
        "the",
        "Z",
        "42",
        "'s",
        "'ll",
        "<|endoftext|>",
        "\x00",
        *"\n!$&(-?",
    ]
    rng = random.Random(0)
    encoder = Encoder(read_tokenizer(name))
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
        ]
        assert encoder.encode(
            pa.array(["skipped", *texts])[1:]
        ) == encode_reference_ids(texts, name, end=())
    assert encoder.encode(pa.array([""])) == [b""]


@pytest.mark.parametrize(
    "token", ["<end-of-turn>", "user", AddedToken("<s>", lstrip=True)]
)
def test_added_tokens_are_not_split(token):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.add_tokens([token])
    text = f"one\n\n{token} two  {token}."
    expected = np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
    ).tobytes()
    assert Encoder(tokenizer.to_str()).encode(pa.array([text])) == [expected]


def test_bpe_merges_do_not_cross_word_or_text_boundaries():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.model = BPE({"Ġ": 0, "a": 1, "aĠ": 2, "Ġa": 3}, [("a", "Ġ"), ("Ġ", "a")])
    (ids,) = Encoder(tokenizer.to_str()).encode(pa.array([" a aa"]))
    assert np.frombuffer(ids, "<u4").tolist() == [3, 3, 1]
    texts = ["one\n\n", "two\n\nthree"]
    assert Encoder(read_tokenizer()).encode(pa.array(texts)) == encode_reference_ids(
        texts, end=()
    )


def generate_random_words(seed: int, n_words: int, length: int = 12) -> str:
    letters = np.random.default_rng(seed).integers(97, 123, (n_words, length), np.uint8)
    letters[:, 0] = ord(" ")
    return letters.tobytes().decode()


def test_caches_new_words_after_many_distinct_words(monkeypatch):
    encoder = Encoder(read_tokenizer())
    new_text = generate_random_words(1, 1000)
    cache_miss_bytes = []
    encoder.encode(pa.array([generate_random_words(0, 540_000)]))
    encoder.encode(pa.array([new_text]))

    def spy_encode_words(words, encode=encoder._encode_words):
        cache_miss_bytes.extend(map(len, words.to_pylist()))
        return encode(words)

    monkeypatch.setattr(encoder, "_encode_words", spy_encode_words)
    assert encoder.encode(pa.array([new_text])) == encode_reference_ids(
        [new_text], end=()
    )
    assert sum(cache_miss_bytes) < 0.02 * len(new_text)


def test_reencodes_words_evicted_from_cache(monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", {16: 4, 64: 2})
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 6000)
    monkeypatch.setattr(tokenizing, "_CHUNKS_AT_ONCE", 7)
    encoder = Encoder(read_tokenizer())
    for n_words in (3, 3, 10, 10, 10, 10, 60, 3):
        texts = [
            generate_random_words(0, n_words, length)
            for length in (2, 15, 16, 17, 63, 64, 65)
        ]
        assert encoder.encode(pa.array(texts)) == encode_reference_ids(texts, end=())


def test_job_packs_every_token_once_with_low_padding(spark, sample_dir):
    pieces_df = jobs.packed_pieces(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(pieces_df)
    pieces = sorted(pieces_df.collect())
    doc_ids, texts = zip(*read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    ids_by_doc = dict(zip(doc_ids, encode_reference_ids(texts)))
    packed_counts = Counter()
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids_by_doc[piece.doc_id]) // 4,
        )
        piece_ids = ids_by_doc[piece.doc_id][
            4 * piece.start : 4 * (piece.start + piece.length)
        ]
        assert piece.ids_crc32 == zlib.crc32(piece_ids)
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(ids) // 4 for doc_id, ids in ids_by_doc.items()
    }
    assert packed_counts.total() > 0.99 * 2048 * len(sequences_of(pieces))


def test_edge_cases_are_fully_packed_and_assembled(spark):
    rows = make_edge_case_rows()
    pieces_df = packing.pack_documents(make_documents_df(spark, rows), read_tokenizer())
    pieces = pieces_df.collect()

    def count_tokens(segments):
        return Counter(
            (doc_id, position, token)
            for doc_id, start, ids in segments
            for position, token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        )

    encoded_docs = [
        (row[0], 0, ids)
        for row, ids in zip(rows, encode_reference_ids(text for _, text in rows))
    ]
    assert count_tokens(
        (piece.doc_id, piece.start, piece.ids) for piece in pieces
    ) == count_tokens(encoded_docs)
    expected = {
        sequence_id: b"".join(piece.ids for piece in sequence)
        for sequence_id, sequence in sequences_of(pieces).items()
    }
    assert {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(pieces_df).collect()
    } == expected
    assert (
        packing.pack_documents(make_documents_df(spark, []), read_tokenizer()).count()
        == 0
    )


def test_packs_pieces_by_size_class():
    def pack_lengths(lengths, max_waste):
        docs = (
            Piece(n, 0, length, bytes(4 * length)) for n, length in enumerate(lengths)
        )
        sequences = PackingConfig(capacity=12, max_waste=max_waste).fill(docs)
        return [
            (size_class, [piece.length for piece in pieces])
            for size_class, pieces in sequences
        ]

    assert pack_lengths([5, 4, 7, 6, 4, 4, 3], 1) == [
        (1, [7]),
        (2, [5, 6]),
        (3, [4, 4, 4]),
        (None, [3]),
    ]
    assert pack_lengths([7, 21, 6, 4], 0) == [
        (1, [12]),
        (2, [6, 6]),
        (None, [6, 4, 2]),
        (None, [1, 1]),
    ]
