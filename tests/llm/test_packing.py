import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer

from govlake.llm import queries
from govlake.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    solve_subset_sum,
    pack_pieces,
    plan_bins,
)
from govlake.llm.tokens import Encoder
from tests.comparing import row_multiset, data_folder
from tests.llm.building import make_documents, prose, tokenizer_file

TOKENIZER = Tokenizer.from_file(tokenizer_file())
ENCODER = Encoder(TOKENIZER.to_str())
FRAGMENTS = [
    *" \n\t.,'!1aZé中😀\xa0\u2003\x00\x1c",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def expected_pieces(rows, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        token_ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]
        stops = sorted(range(len(token_ids), 0, -capacity))
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    np.array(token_ids[start:stop], "<u4").tobytes(),
                )
            )
    return pieces


def count_gapless_sequences(packed_rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(max_examples=500, deadline=None, database=None)
@given(
    some.lists(
        some.lists(some.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    actual = [
        np.frombuffer(token_ids, "<u4").tolist()
        for token_ids in ENCODER.encode([text.encode() for text in texts])
    ]
    assert actual == [
        TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_large_batch_of_uncached_words_matches_reference_tokenizer():
    texts = (
        pq.read_table(f"{data_folder('sf0.01')}/documents.parquet")["text"]
        .fill_null("")
        .to_pylist()
    )
    encoded = Encoder(TOKENIZER.to_str()).encode([text.encode() for text in texts])
    for text, token_ids in zip(texts, encoded, strict=True):
        assert (
            np.frombuffer(token_ids, "<u4").tolist()
            == TOKENIZER.encode(text, add_special_tokens=False).ids
        )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    text = "Hello,  World.\nIt's 12.5"
    [token_ids] = Encoder(tokenizer.to_str()).encode([text.encode()])
    assert (
        np.frombuffer(token_ids, "<u4").tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, database=None)
@given(some.lists(some.integers(1, 30), max_size=9), some.integers(0, 60))
def test_subset_sum_maximizes_total_within_capacity(lengths, capacity):
    subset_sums = {0}
    for length in lengths:
        subset_sums |= {total + length for total in subset_sums}
    selected = solve_subset_sum(Counter(lengths), capacity)
    assert sum(selected) == max(total for total in subset_sums if total <= capacity)
    assert Counter(selected) <= Counter(lengths)


def test_bin_plan_beats_greedy_packing_and_stays_compact_for_large_counts():
    assert plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10) == [([5, 3, 2], 1), ([4, 3, 3], 1)]
    large_count = 10**12
    plan = plan_bins(
        {5: large_count, 4: large_count, 3: 3 * large_count, 2: large_count}, 10
    )
    assert len(plan) <= 3 and sum(repeats for _, repeats in plan) == 2 * large_count
    with pytest.raises(ValueError):
        plan_bins({11: 1}, 10)


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, prose(0, 20_000)),
        (4, " a" * 31),
        (5, " a" * 32),
    ]
    rows += [(6, "repeated row")] * 200 + [
        (doc_id, prose(doc_id, doc_id % 17)) for doc_id in range(10, 200)
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(make_documents(spark, rows), tokenizer_file(), 32, 2), 32
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    unpacked = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in pieces
    ]
    assert row_multiset(unpacked) == row_multiset(expected_pieces(rows, 32))
    assert (
        count_gapless_sequences(pieces, 32)
        <= sum(row.length for row in pieces) // 32 + 2
    )


def test_query_packs_all_documents_with_minimal_padding(spark):
    data_dir = data_folder("sf0.01")
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = queries.packed_pieces(spark, data_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 1024)
    ]
    assert row_multiset([row[:5] for row in packed_rows]) == row_multiset(expected)
    assert (
        count_gapless_sequences(packed_rows, 1024)
        <= 1.01 * sum(row.length for row in packed_rows) / 1024
    )


def test_handles_empty_input(spark):
    assert queries.build_packing_manifest(make_documents(spark, [])).collect() == []
