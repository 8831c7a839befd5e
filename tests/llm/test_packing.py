"""Tests for tokenization and harmonic bin packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from spanloom.llm import packing, queries
from spanloom.llm.tokenizing import token_ids
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    create_documents_df,
    generate_text,
)
from tests.support.comparison import assert_same_rows


def encode_all(texts, file=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{file}")
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def group_by_sequence(pieces, capacity):
    """Group pieces by sequence, asserting contiguous sequence IDs and offsets within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        *offsets, total_length = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [piece.offset for piece in sequence] == offsets
        assert total_length <= capacity
    return sequences


@pytest.mark.parametrize("file", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, file):
    rng = random.Random(12)
    fragments = [
        *"aZ.,'s1 \n\t$Σİ\u0301\xa0\x1c\x00😀",
        "word",
        "<|endoftext|>",
        "'ll",
        ". ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(2_000)
    ]
    docs = create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    rows = docs.select("text", token_ids(spark, col("text"), file)).collect()
    assert [unpack_token_ids(ids) for _, ids in rows] == encode_all(
        (text for text, _ in rows), file
    )


def test_packs_each_token_once_regardless_of_partitioning(spark, large_spark):
    rng = random.Random(13)
    rows = [
        (n, generate_text(rng, rng.choice([4, rng.randint(1, 60)]))) for n in range(500)
    ]
    rows += [(500, generate_text(rng, 20_000)), *EDGE_CASE_ROWS]
    layouts = []
    for session in (large_spark, spark):
        docs = create_documents_df(session, rows)
        pieces_df = packing.tokenize_and_split(
            docs, queries.PACKING_TOKENIZER, end_id=2, capacity=128
        )
        placed_df = packing.place_pieces(pieces_df, capacity=128)
        layouts.append(placed_df.collect())
        rng.shuffle(rows)
    assert_same_rows(*layouts)
    pieces = layouts[0]
    assert_passed_through(pieces)

    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(unpack_token_ids(piece.token_ids), piece.start)
    )
    encoded = zip(rows, encode_all(text for _, text in rows), strict=True)
    assert packed_tokens == Counter(
        (row[0], len(ids) + 1, *token)
        for row, ids in encoded
        for token in enumerate([*ids, 2])
    )

    sequences = group_by_sequence(pieces, 128)
    full_sequences = [
        seq
        for seq in sequences.values()
        if {128 // p.length for p in seq} == {len(seq)}
    ]
    assert len(full_sequences) >= len(sequences) - len(
        {128 // piece.length for piece in pieces}
    )
    for row in packing.assemble_sequences(placed_df, pad_id=0, capacity=128).collect():
        ids = [
            token
            for piece in sequences[row.sequence_id]
            for token in unpack_token_ids(piece.token_ids)
        ]
        padding = 0 if len(ids).bit_count() == 1 else 128 - len(ids)
        assert unpack_token_ids(row.token_ids) == ids + [0] * padding
        assert sum(row.piece_lengths) == len(ids)


def test_empty_input(spark):
    assert queries.sequence_layout(create_documents_df(spark, [])).collect() == []


def test_query_covers_all_documents_with_low_padding(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    tokens_by_doc = {
        n: [*tokens, 2]
        for n, tokens in zip(docs["doc_id"], encode_all(docs["text"]), strict=True)
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces):
        piece_tokens = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            packed_counts[piece.doc_id],
            zlib.crc32(piece_tokens),
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert packed_counts.total() >= 0.95 * 4_096 * len(group_by_sequence(pieces, 4_096))
