"""Compare SimHash near-duplicate groups with a brute-force reference implementation."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
import regex
from xxhash import xxh64_intdigest

from starloom.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    hamming_components,
    near_duplicate_groups,
)
from tests.llm.texts import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_multiset, create_df, collect_tuples


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = regex.findall(
        r"[^\x20\x09-\x0D]+",
        regex.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def reference_components(fingerprints: list[int]) -> dict[int, int]:
    components = {value: {value} for value in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) % (1 << 64)).bit_count() <= 4 and components[
            left
        ] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {value: min(members) for value, members in components.items()}


def flip_random_bits(rng: Random, value: int, num_bits: int, among: int = 64) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(among), num_bits))


def test_groups_match_brute_force_on_duplicates_and_edge_cases(spark):
    rng = Random(4)
    original = generate_text(rng, 1500)
    rows = [
        *edge_case_rows(),
        *enumerate(
            ["One TWO É", "one\ttwo É", "one two é", "one\xa0two É", "a b c d e"], 30
        ),
    ]
    rows += [(50 - n, f"{original} {generate_text(rng, n)}") for n in range(8)] + [
        (None, original)
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_components(fingerprints)
    min_doc_ids = {}
    for (doc_id, _), value in sorted(
        zip(rows, fingerprints, strict=True), key=lambda row: row[0][0] or 99
    ):
        min_doc_ids.setdefault(components[value], doc_id)
    assert len(min_doc_ids) < len(rows) - 10

    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    expected = Counter(
        (row[0], value, min_doc_ids[components[value]])
        for row, value in zip(rows, fingerprints, strict=True)
    )
    assert collect_multiset(near_duplicate_groups(docs_df)) == expected
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df.select("doc_id", "key")) == Counter(
        (doc_id, "own key") for doc_id in min_doc_ids.values()
    )


@pytest.mark.parametrize("bucket_rows", [1024, 4])
def test_components_match_brute_force_on_dense_clusters_and_chains(spark, bucket_rows):
    rng = Random(5)
    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(12):
        chain.append(flip_random_bits(rng, chain[-1], 4))
    cluster = [
        flip_random_bits(rng, center, rng.randint(2, 9), among=22) for _ in range(300)
    ]
    fingerprints = [
        to_signed_int64(value)
        for value in (*cluster, *chain, flip_random_bits(rng, chain[0], 5))
    ]
    components_df = hamming_components(
        create_df(spark, [(value,) for value in fingerprints], "fingerprint long"),
        4,
        bucket_rows,
    )
    assert dict(collect_tuples(components_df)) == {
        value: root
        for value, root in reference_components(fingerprints).items()
        if value != root
    }


@pytest.mark.parametrize("fingerprints", [0, 10**5, 10**8, 10**11])
def test_block_masks_cover_near_duplicates_and_scale_with_corpus_size(fingerprints):
    rng = Random(6)
    masks = [mask % (1 << 64) for mask in block_masks(fingerprints, 4)]
    differences = [flip_random_bits(rng, 0, 4) for _ in range(500)]
    assert all(
        any(not mask & difference for mask in masks) for difference in differences
    )
    assert min(2 ** mask.bit_count() for mask in masks) >= fingerprints / 4


def test_empty_input_returns_no_groups(spark):
    assert collect_tuples(near_duplicate_groups(create_documents_df(spark, []))) == []
