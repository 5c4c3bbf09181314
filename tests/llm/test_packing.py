from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from footfall.llm import tokens
from footfall.llm.packing import assemble_sequences, pack_pieces
from footfall.llm.packing_plan import (
    iter_size_combinations,
    plan_layouts,
    solve_repeats,
)
from footfall.llm.queries import packed_pieces
from footfall.llm.tables import resolve_tokenizer_path
from footfall.llm.tokens import tokenize_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def sequence_sizes(packed_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, *piece in collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append(piece)
    assert list(sequences) == list(range(len(sequences)))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert offsets == (0, *accumulate(lengths[:-1]))
    return [sum(pieces[-1]) for pieces in sequences.values()]


def test_size_combinations_are_exhaustive_and_unique():
    descending_combinations = combinations_with_replacement(range(12, -1, -1), 4)
    assert list(iter_size_combinations(12, 4, 12)) == [
        sizes for sizes in descending_combinations if sum(sizes) == 12
    ]


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_satisfy_nnls_optimality_conditions(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 1000, 24))
    combinations = np.array(list(iter_size_combinations(24, 3, 24)))
    size_counts = np.array(
        [np.bincount(sizes, minlength=25)[1:] for sizes in combinations]
    )
    repeats = solve_repeats(combinations, histogram)
    negative_gradient = size_counts @ (histogram[1:] - repeats @ size_counts)
    assert (
        repeats.min() >= 0
        and negative_gradient.max() < 1e-3
        and abs(negative_gradient[repeats > 0]).max() < 1e-3
    )


@pytest.mark.parametrize(
    "pieces, typical", [(1, 5), (40, 100), (10**5, 8), (10**5, 150)]
)
def test_plan_includes_each_piece_exactly_once(pieces, typical):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(typical), 0.7, pieces).clip(1, 500)
    )
    histogram = np.bincount(lengths.astype(int), minlength=501)
    solved, residual = plan_layouts(histogram, depth=4, sizes=100)
    planned_counts = Counter()
    for layout in solved + residual:
        assert sum(layout.pieces.elements()) <= 500
        planned_counts.update(
            {length: count * layout.repeats for length, count in layout.pieces.items()}
        )
    assert planned_counts == Counter(lengths.astype(int).tolist())
    num_sequences = sum(layout.repeats for layout in solved + residual)
    assert num_sequences <= 1.02 * lengths.sum() / 500 + 2
    assert (
        typical < 150 or sum(layout.repeats for layout in solved) > 0.95 * num_sequences
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_round_trip_through_packed_sequences(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_MAX_WORDS", 50)
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 1000)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "It's  DONE, isn't it?",
        *(make_prose(n, 3**n) for n in range(12)),
        "end",
    ]
    tokenizer_path = resolve_tokenizer_path(name=name)
    pieces_df = tokenize_documents(
        with_conflicting_columns(make_documents(spark, texts).coalesce(1), "ids"),
        tokenizer_path,
        64,
        1,
    )
    packed_df = pack_pieces(pieces_df, window=64).cache()
    assembled = assemble_sequences(packed_df, window=64, pad_id=7).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    for size, (_, ids) in zip(
        sequence_sizes(packed_df), sorted(sequences.items()), strict=True
    ):
        assert ids[size:] == [7] * (64 - size)

    reconstructed_ids = [[] for _ in texts]
    for piece in sorted(packed_df.unpersist().collect()):
        assert piece.start == len(reconstructed_ids[piece.doc_id])
        reconstructed_ids[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    encode = Tokenizer.from_file(tokenizer_path).encode
    assert reconstructed_ids == [
        encode(text or "", add_special_tokens=False).ids + [1] for text in texts
    ]


def test_packing_is_deterministic_with_skewed_lengths_and_duplicate_rows(spark):
    data = [(n, 10) for n in range(3000)] + [(None, 6)] * 3000
    pieces_df = with_conflicting_columns(
        make_df(spark, data, "doc_id bigint, length int"), "rank", "offset", "lot"
    )
    packed_df = pack_pieces(pieces_df, window=16)
    assert sequence_sizes(packed_df) == [16] * 3000
    assert collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), window=16)
    ) == collect_sorted_rows(packed_df)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    empty_df = tokenize_documents(
        make_documents(spark, []), resolve_tokenizer_path(), 8, 1
    )
    assert pack_pieces(empty_df, window=8).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_df(spark, [(0,), (None,), (9,), (8,)], "length int"), window=8)


def test_padding_is_under_two_percent_on_sample_documents(spark, small_dir):
    sizes = sequence_sizes(packed_pieces(spark, small_dir))
    assert max(sizes) <= 2048 and sum(sizes) > 0.98 * 2048 * len(sizes)
