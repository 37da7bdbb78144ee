"""Test record linkage against ground truth. All customer data is synthetic."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, count
from random import Random

import pytest

from starloom.matching import golden
from starloom.matching.golden import link_records, merge_persons, person_records
from starloom.matching.weights import MatchWeights
from starloom.plans.layers import Layers
from starloom.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from tests.support import create_df, collect_tuples, write_inputs

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "ber", "dan", "fel", "gor"]


def generate_population(
    num_people: int,
) -> tuple[dict[str, list[tuple]], dict[int, int]]:
    """Return source tables with duplicate customers and a ground-truth map of customer ID to person.

    A duplicate has a differently formatted customer number, a new number and a misspelt name,
    no number, or a mistyped one. Some distinct people share a name, birth date or number, and the
    unrelated record may have the lower ID. Some people have no birth date, and many share a placeholder number.
    """
    rng, ids = Random(8), count(1)
    tables, ground_truth = defaultdict(list), {}

    def generate_name(num_syllables: int) -> str:
        return "".join(rng.choices(SYLLABLES, k=num_syllables)).title()

    def add_customer(
        person: int, number: str, first: str, last: str, gender: str
    ) -> None:
        ground_truth[customer_id := next(ids)] = person
        tables[CUSTOMERS].append(
            (
                customer_id,
                number,
                first,
                last,
                "S",
                rng.choice([gender, gender, None]),
                None,
            )
        )

    def add_erp_records(
        number: str, birthdate: date, gender: str, country: str
    ) -> None:
        tables[DEMOGRAPHICS].append(
            (rng.choice(["", "NAS", "nasNAS"]) + number, birthdate, gender)
        )
        tables[LOCATIONS].append((f"{number[:2]}-{number[2:]} ", country))

    for person in range(num_people):
        first, last, gender = generate_name(2), generate_name(3), rng.choice("FM")
        birthdate = rng.choice(
            [
                date(1900, 1, 1),
                *[date(1950, 1, 1) + timedelta(rng.randrange(18_000))] * 30,
            ]
        )
        details = (birthdate, gender, rng.choice(["DE", "US", "Norway", "Japan"]))
        if person % 30 == 1:
            add_customer(
                -person,
                f"KN{person}",
                generate_name(2),
                generate_name(3),
                rng.choice("FM"),
            )
        add_customer(
            person, f"KN{person}" if person % 10 < 8 else "UNKNOWN", first, last, gender
        )
        if person % 70 not in (1, 5, 6):
            add_erp_records(f"KN{person}", *details)
        if person % 10 == 1:
            add_customer(person, f" kn{person}", f"{first.upper()}\t", last, gender)
        elif person % 10 in (5, 6):
            add_customer(
                person, None if person % 10 == 5 else f"NK{person}", first, last, gender
            )
        elif person % 10 == 2:
            add_customer(person, f"KN{person}B", first, last[:2] + last[3:], gender)
            add_erp_records(f"KN{person}B", *details)
        elif person % 50 == 3:
            add_customer(
                -person,
                f"KN{person}",
                generate_name(2),
                generate_name(3),
                rng.choice("FM"),
            )
        elif person % 50 == 4:
            add_customer(-person, f"KN{person}B", first, last, gender)
            add_erp_records(
                f"KN{person}B", birthdate + timedelta(4000), gender, "Chile"
            )
    return tables, ground_truth


def pairs_within_groups(group_by_id: dict[int, int]) -> set[tuple[int, int]]:
    members = defaultdict(list)
    for customer_id, group in sorted(group_by_id.items()):
        members[group].append(customer_id)
    return {pair for group in members.values() for pair in combinations(group, 2)}


def test_linkage_meets_precision_and_recall_thresholds(spark, tmp_path):
    tables, ground_truth = generate_population(1500)
    linkage = link_records(Layers.from_folder(spark, write_inputs(tmp_path, tables)))
    person_ids = dict(
        collect_tuples(linkage.records.select("customer_id", "person_id").dropna())
    )
    predicted_pairs = pairs_within_groups(person_ids)
    true_pairs = pairs_within_groups(ground_truth)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(predicted_pairs)
    assert (
        linkage.weights.fields["name"]["same"]
        > 0
        > linkage.weights.fields["name"]["different"]
    )


def resolve_person_ids(spark, data_dir: str) -> dict[int, int]:
    linked_df = link_records(Layers.from_folder(spark, data_dir)).records
    return dict(collect_tuples(linked_df.select("customer_id", "person_id").dropna()))


def test_links_duplicates_regardless_of_name_or_number_block_size(spark, tmp_path):
    tables, _ = generate_population(1500)
    names = {12: ("Quilla", "Wexby"), 13: ("Joss", "Pyzhe"), 20: ("Uzzo", "Chiqua")}
    for size, name in names.items():
        tables[CUSTOMERS] += [
            (10_000 + size, f"X{size}Y{n}", *name, "S", "F", None)
            for n in range(size - 1)
        ]
        tables[CUSTOMERS].append((20_000 + size, None, *name, "S", "F", None))
    # Add customers who changed surname but kept their number, so the learned weights allow for name changes.
    for n in range(200):
        tables[CUSTOMERS] += [
            (n + offset, f"W{n}W", f"Wed{n}", f"{offset}{n}", "M", "F", None)
            for offset in (41_111, 52_222)
        ]
    surnames = ["Ashby", "Birchall", "Cowper", "Dunmow", "Eyre"]
    tables[CUSTOMERS] += [
        (30_000, "Z1", "Yva", last, "S", gender, None)
        for last in surnames
        for gender in "FM "
    ]
    tables[CUSTOMERS] += [
        (30_001, "Z1", "Yva", "Fitzhugh", "M", "F", None),
        (30_002, "Z1", None, None, "M", "F", None),
    ]
    tables[CUSTOMERS] += [
        (30_003, "Z2", "Oda", "Gwynne", "M", "F", None),
        (30_004, "Z2", None, None, "M", "F", None),
    ]

    person_ids = resolve_person_ids(spark, write_inputs(tmp_path, tables))
    original_ids = {20_000 + size: 10_000 + size for size in names} | {30_001: 30_000}
    assert [
        duplicate
        for duplicate, original in original_ids.items()
        if person_ids[duplicate] != person_ids[original]
    ] == []
    assert len({person_ids[original] for original in original_ids.values()}) == 4
    # A record with no name gets the same match decision whether it has many candidates or just one.
    assert (person_ids[30_002] == person_ids[30_000]) == (
        person_ids[30_004] == person_ids[30_003]
    )


@pytest.mark.parametrize(
    ("number", "name", "gender"),
    [
        ((9, 4.5, 2, -1), (5, 4, 0.2, -5), (0.4, -9)),
        # Non-monotonic weights: closer agreement can lower a pair's score.
        ((9, -4, -9, 0), (5, -9, -9, 8), (2, -9)),
    ],
)
def test_large_block_clusters_match_exhaustive_pair_scoring(
    spark, tmp_path, monkeypatch, number, name, gender
):
    rng, tables = Random(3), defaultdict(list)
    for n in range(60):
        first, last = (rng.choice(["", *SYLLABLES]) * repeats for repeats in (3, 4))
        tables[CUSTOMERS].append(
            (n, "UNKNOWN", first, last, "S", rng.choice("FM "), None)
        )
    for n in range(100, 120):
        key = rng.choice([None, "UNKNOWN", *[f"KN{n}"] * 4])
        tables[CUSTOMERS].append(
            (n, key, "Joss", "Pyzhe", "S", rng.choice("FM "), None)
        )
        tables[DEMOGRAPHICS].append(
            (f"KN{n}", rng.choice([None, date(1980, 1, 1 + n % 9)]), None)
        )
        tables[LOCATIONS].append((f"KN{n}", rng.choice([None, "Norway", "Japan"])))
    tables[CUSTOMERS] += [
        (n, f"OWN{n}", f"A{n}", f"B{n}", "S", "F", None) for n in range(1000, 1500)
    ]
    tables[CUSTOMERS] += [
        (200, "Z1", "Yva", last * 5, "S", gender_code, None)
        for last in SYLLABLES[:5]
        for gender_code in "FM "
    ]
    tables[CUSTOMERS].append((201, "Z1", None, None, "S", "F", None))
    data_dir = write_inputs(tmp_path, tables)

    field_specs = zip(
        golden.AGREEMENT_LEVELS.items(),
        (number, name, (3, -2), gender, (1, -2)),
        strict=True,
    )
    field_weights = {
        field: dict(zip(levels, map(float, weights), strict=True))
        for (field, levels), weights in field_specs
    }
    monkeypatch.setattr(
        golden,
        "learn_weights",
        lambda *_: MatchWeights(-5.0, field_weights, {"name": {"same": 0.001}}),
    )
    person_ids = resolve_person_ids(spark, data_dir)
    assert person_ids[201] == person_ids[200]

    def generate_all_candidate_pairs(records_df):
        left_df, right_df = (
            records_df.select("id", "customer_number", "name").toDF(
                side, f"k{side}", f"n{side}"
            )
            for side in "ab"
        )
        return (
            left_df.crossJoin(right_df)
            .filter("a < b AND (ka = kb OR na = nb)")
            .select("a", "b")
        )

    monkeypatch.setattr(golden, "candidate_pairs", generate_all_candidate_pairs)
    assert (
        person_ids == resolve_person_ids(spark, data_dir)
        and len(person_ids) - len(set(person_ids.values())) > 20
    )


def test_links_mistyped_erp_keys_and_resolves_conflicts_by_majority_vote(
    spark, tmp_path
):
    rng = Random(9)
    numbers = [f"KN{rng.getrandbits(40)}" for _ in range(200)]
    mistyped = [
        number[:5] + number[6:] if i % 2 else number for i, number in enumerate(numbers)
    ]
    conflicting_rows = [
        (numbers[0], None, "F"),
        (numbers[0], None, "M"),
        (numbers[2], None, "F"),
    ]
    tables = {
        CUSTOMERS: [
            (i, number, "Ana", number, "S", None, None)
            for i, number in enumerate(numbers)
        ],
        DEMOGRAPHICS: [
            (cid, date(1980, 1, 1) + timedelta(n), "M")
            for n, cid in enumerate(mistyped)
        ]
        + conflicting_rows,
    }
    records_df = person_records(
        Layers.from_folder(spark, write_inputs(tmp_path, tables))
    )
    actual = collect_tuples(
        records_df.selectExpr(
            "customer_id", "datediff(birthdate, '1980-01-01')", "gender"
        )
    )
    assert set(actual) == {(i, i, None if i == 2 else "Male") for i in range(200)}


def test_merge_keeps_latest_non_null_value(spark):
    schema = """person_id long, id long, customer_id long, customer_number string, first_name string, last_name string,
        marital_status string, crm_gender string, erp_gender string, birthdate date, country string, create_date date"""
    old_date = date(2020, 1, 1)
    new_date = date(2024, 1, 1)
    birthdate = date(1980, 1, 1)
    records = [
        (
            1,
            1,
            7,
            "K1",
            "Ana",
            "Berg",
            "Single",
            "Female",
            None,
            birthdate,
            "Norway",
            old_date,
        ),
        (1, 2, 9, "K2", None, "Lund", "Married", None, "Male", None, None, new_date),
        (3, 3, None, "K3", None, None, None, None, "Male", None, "Japan", None),
    ]
    assert sorted(collect_tuples(merge_persons(create_df(spark, records, schema)))) == [
        (
            1,
            7,
            "K2",
            "Ana",
            "Lund",
            "Married",
            "Female",
            birthdate,
            "Norway",
            old_date,
            2,
            2,
        ),
        (3, None, "K3", None, None, None, "Male", None, "Japan", None, 0, 1),
    ]
