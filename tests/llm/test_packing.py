"""Tests that sequence packing is lossless and that the packing plan satisfies the optimality conditions."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.packing import assemble_sequences, pack_documents
from starloom.llm.packing_plan import enumerate_patterns, plan_slots, solve_repeats
from starloom.llm.queries import default_tokenizer
from starloom.llm.tokens import Encoder
from tests.llm.texts import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(default_tokenizer().removeprefix("file://")).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def encoder(definition) -> Encoder:
    return Encoder(definition)


@settings(max_examples=300, deadline=None)
@given(text=st.one_of(st.text(), st.text(" \n\t'sdl1é.\x85\xa0")))
@example(text="a <|endoftext|> b")
@example(text=" " * 1_100_000 + "end")
@example(text="ab" * 100_000)
def test_token_ids_match_tokenizers_library(encoder, tokenizer, text):
    assert (
        encoder.ids(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_packing_round_trips_documents_and_fills_sequences(
    spark, tokenizer, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("starloom.llm.frames.BROADCAST_ROWS", broadcast_rows)
    random = Random(14)
    duplicate_text = generate_text(random, 27)
    rows = [
        *edge_case_rows(),
        *(
            (
                n,
                (
                    generate_text(random, random.randint(1, 90))
                    if n % 3
                    else duplicate_text
                ),
            )
            for n in range(10, 400)
        ),
    ]
    packed = pack_documents(
        with_clashing_columns(create_documents_df(spark, rows)),
        default_tokenizer(),
        128,
    )

    actual_tokens = Counter()
    sequences = defaultdict(bytes)
    for doc_id, start, length, ids, doc_tokens, sequence_id, offset in sorted(
        collect_tuples(packed), key=lambda row: row[5:]
    ):
        assert (len(ids), len(sequences[sequence_id])) == (
            4 * length,
            4 * offset,
        ) and length
        sequences[sequence_id] += ids
        actual_tokens.update(
            (doc_id, doc_tokens, *token)
            for token in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert actual_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert (
        list(sequences) == list(range(-(-actual_tokens.total() // 128)))
        and max(map(len, sequences.values())) == 4 * 128
    )

    assembled = dict(
        collect_tuples(assemble_sequences(packed, 128).select("sequence_id", "ids"))
    )
    assert {
        key: ids[: len(sequences[key])] for key, ids in assembled.items()
    } == sequences


@pytest.mark.parametrize(("documents_given", "padded_to"), [(0, None), (2, 2), (3, 16)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, documents_given, padded_to
):
    packed = pack_documents(
        create_documents_df(spark, [(1, None)] * documents_given),
        default_tokenizer(),
        16,
    )
    sequences = [
        np.frombuffer(row[1], "<u4").tolist()
        for row in collect_tuples(assemble_sequences(packed, 16, 9))
    ]
    assert sequences == (
        [[0] * documents_given + [9] * (padded_to - documents_given)]
        if padded_to
        else []
    )


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 40]), max_size=31), st.integers(1, 4))
def test_plan_assigns_every_chunk_once_without_gaps(counts, depth):
    slots = plan_slots(np.array([0, *counts]), depth)
    assignments = sorted(
        (s.position + n * s.stride, s.length, s.first + n)
        for s in slots
        for n in range(s.pieces)
    )
    assert [position for position, _, _ in assignments] == np.cumsum(
        [0, *(size for _, size, _ in assignments)]
    )[:-1].tolist()
    expected_chunks = [
        (size, n) for size, count in enumerate(counts, 1) for n in range(count)
    ]
    assert sorted(assignment[1:] for assignment in assignments) == expected_chunks


@pytest.mark.parametrize("typical_length", [20, 45, 90])
def test_repeat_counts_solve_nonnegative_least_squares(typical_length):
    lengths = (
        np.random.default_rng(4).gamma(3, typical_length / 3, 50_000).astype(int) % 127
        + 1
    )
    histogram = np.bincount(lengths, minlength=128)
    patterns = enumerate_patterns(histogram, 3)
    assert (patterns.sum(axis=1) == 128).all() and len(
        np.unique(patterns, axis=0)
    ) == len(patterns)
    packing_matrix = np.array(
        [np.bincount(pattern, minlength=128)[1:] for pattern in patterns]
    )
    repeats = solve_repeats(patterns, histogram)
    neg_gradient = packing_matrix @ (histogram[1:] - repeats @ packing_matrix)
    assert (
        (repeats >= 0).all()
        and neg_gradient.max() < 0.02
        and np.abs(neg_gradient[repeats > 0]).max() < 0.02
    )


def test_perfectly_packable_histogram_needs_few_splits():
    split_points = np.sort(
        np.random.default_rng(5).integers(1, 128, (20_000, 2)), axis=1
    )
    histogram = np.bincount(
        np.diff(split_points, prepend=0, append=128).ravel(), minlength=128
    ) * (np.arange(128) > 0)
    assert (
        sum(slots.pieces for slots in plan_slots(histogram, 3) if slots.stride != 128)
        < 0.002 * histogram.sum()
    )
