"""Test record linkage on a synthetic population with known ground truth."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from rollbook.plans import matching
from rollbook.plans.matching import linkage, match_model
from rollbook.schemas import ROSTER, ROSTER_UPDATES
from rollbook.sources.tables import read_tables
from tests.builders import fid, write_tables
from tests.compare import assert_rows, collect_rows

HELP_DESK_PHONE = "08000000000"


def population() -> list[dict]:
    """Generate one record per fellow ID, with ``person`` as the ground-truth label."""
    rng = Random(5)

    def generate_name() -> str:
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(3)
        )

    def generate_person(person_id: int) -> dict:
        centre = rng.randrange(40)
        return {
            "person": person_id,
            "first_name": generate_name(),
            "last_name": generate_name(),
            "state": f"State {centre % 8}",
            "alc_code": f"C{centre}",
            "phone_number": (
                HELP_DESK_PHONE if person_id % 20 == 19 else f"081{person_id:08d}"
            ),
            "email": f"p{person_id}@example.test",
        }

    records = [generate_person(person_id) for person_id in range(900)]
    for base in records[:240]:
        other = generate_person(base["person"] + 1000)
        records.append(
            [
                {
                    **base,
                    "email": other["email"],
                    "first_name": base["first_name"].upper(),
                },
                {**base, "phone_number": None, "last_name": base["last_name"][1:]},
                {**base, "phone_number": other["phone_number"], "alc_code": None},
                {
                    **base,
                    "phone_number": other["phone_number"],
                    "email": other["email"],
                },
                # Non-matches: a relative, a shared email, and the same first name in another state.
                {
                    **base,
                    "person": other["person"],
                    "first_name": generate_name(),
                    "email": None,
                },
                {**other, "email": base["email"]},
                {**other, "first_name": base["first_name"], "state": "Elsewhere"},
            ][base["person"] % 7]
        )
    # One person with repeated enrollments, each using a different phone number.
    records += [
        {**records[500], "phone_number": f"070{n:08d}", "email": None}
        for n in range(14)
    ]
    return [
        {**record, "fellow_id": fid(number)} for number, record in enumerate(records, 1)
    ]


def get_intra_cluster_pairs(labels: dict[str, object]) -> set[tuple[str, str]]:
    return {
        (a, b) for a, b in combinations(sorted(labels), 2) if labels[a] == labels[b]
    }


@pytest.fixture(scope="module")
def population_dir(tmp_path_factory) -> str:
    records = population()
    return write_tables(
        tmp_path_factory.mktemp("population"),
        fellows_cohort=records[:1000],
        roster_updates=records[1000:],
        reflection_survey=records,
    )


def test_linkage_merges_duplicates_but_not_relatives(spark, population_dir):
    linked_rows = (
        matching.fellow_record_linkage(spark, population_dir).toArrow().to_pylist()
    )
    persons = {row.pop("fellow_id"): row for row in linked_rows}
    ground_truth = {record["fellow_id"]: record["person"] for record in population()}
    assert (
        len(linked_rows) == len(ground_truth) and persons.keys() == ground_truth.keys()
    )

    predicted_pairs = get_intra_cluster_pairs(
        {fellow_id: person["person_id"] for fellow_id, person in persons.items()}
    )
    true_positives = predicted_pairs & get_intra_cluster_pairs(ground_truth)
    assert len(true_positives) >= 0.98 * len(predicted_pairs) and len(
        true_positives
    ) >= 0.98 * len(get_intra_cluster_pairs(ground_truth))
    assert all(
        persons[a] == persons[b] and persons[a]["person_id"] <= a
        for a, b in predicted_pairs
    )
    assert persons[fid(501)]["person_ids"] == 15
    assert all(person["alc_code"] for person in linked_rows if person["person_ids"] > 1)


def test_golden_record_uses_latest_contacts_regardless_of_contact_count(
    spark, tmp_path
):
    roster = [{"fellow_id": fid(n), "phone_number": f"0803000000{n}"} for n in (1, 2)]
    survey = [
        {"fellow_id": fid(1), "email": f"a{n}@example.test"} for n in range(30, 0, -1)
    ]
    survey += [
        {"fellow_id": fid(n), "phone_number": HELP_DESK_PHONE} for n in range(1, 20)
    ]
    updates = [
        {"fellow_id": fid(2), "phone_number": phone}
        for phone in ("09030000002", "junk")
    ]
    data_dir = write_tables(
        tmp_path,
        fellows_cohort=roster,
        roster_updates=updates,
        reflection_survey=survey,
    )
    assert_rows(
        matching.fellow_record_linkage(spark, data_dir).select(
            "person_id", "phone_number", "email"
        ),
        [(fid(1), "2348030000001", "a1@example.test"), (fid(2), "2349030000002", None)],
    )


def test_match_probability_decreases_for_widely_shared_contacts():
    def build_agreement_counts(non_matches: float, matches: float) -> np.ndarray:
        u_probs = np.array([1, 0.02, 0.01])
        m_probs = np.array([1, 0.95, 0.9])
        return sum(
            n * np.einsum("i,j,k", p, p, p)
            for n, p in ((non_matches, u_probs), (matches, m_probs))
        )

    tier_counts = [
        build_agreement_counts(500, 500),
        build_agreement_counts(5000, 100),
        build_agreement_counts(10**7, 10),
    ]
    private, office, help_desk, _ = match_model.match_probabilities(
        build_agreement_counts(10**9, 700), tier_counts
    )
    assert (
        private[2, 2, 0] > 0.9
        and private[2, 2, 0] > office[2, 2, 0] > 0.1 > help_desk[2, 2, 0]
    )


def test_grouped_pair_counts_match_brute_force(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, ROSTER, ROSTER_UPDATES)
    profiles_df = linkage.build_profiles(*tables).selectExpr(
        "node", "first", "last", "place"
    )
    expected = np.zeros(match_model.AGREEMENT_SHAPE)
    for (_, *left), (_, *right) in combinations(profiles_df.collect(), 2):
        for pattern in match_model.ALL_PATTERNS:
            values = [(a[level], b[level]) for a, b, level in zip(left, right, pattern)]
            expected[pattern] += all(a is not None and a == b for a, b in values)
    single_block_df = profiles_df.selectExpr("*", "'' AS contact")
    assert (
        linkage.count_pairs(single_block_df, match_model.ALL_PATTERNS) == expected
    ).all()
    assert (linkage.count_compared(single_block_df) == expected).all()


def test_pattern_is_accepted_only_if_all_stronger_patterns_are_accepted():
    probabilities = np.zeros(match_model.AGREEMENT_SHAPE)
    probabilities[2, 1:, :] = probabilities[1:, 2, 2] = probabilities[0, 0, 1] = 1
    assert match_model.minimal_accepted_patterns(probabilities, 0.9) == [
        (1, 2, 2),
        (2, 1, 0),
    ]


def test_rare_contacts_yield_same_links_without_exploding_by_pattern(
    spark, population_dir, scratch, monkeypatch
):
    def collect_links() -> set[tuple]:
        return set(
            collect_rows(
                linkage.find_links(profiles_df, contacts_df, 0.9).filter(
                    "node_a != node_b"
                )
            )
        )

    def spy_keyed(ids, patterns):
        contact_row_counts.append(ids.filter("contact != ''").count())
        return original_keyed(ids, patterns)

    tables = read_tables(spark, population_dir, ROSTER, ROSTER_UPDATES)
    profiles_df = scratch.stage(linkage.build_profiles(*tables), "profiles")
    homes_df = profiles_df.selectExpr(
        "*", "concat('home ', node % 900) AS contact", "0 AS tier"
    )
    offices_df = profiles_df.selectExpr(
        "*", "concat('office ', node % 60) AS contact", "1 AS tier"
    )
    contacts_df = homes_df.union(offices_df)
    contact_row_counts = []
    original_keyed = linkage._keyed
    monkeypatch.setattr(linkage, "_keyed", spy_keyed)
    direct_links = collect_links()
    assert direct_links and not any(contact_row_counts)
    monkeypatch.setattr(linkage, "_PAIRED_TIERS", 0)
    assert collect_links() == direct_links and any(contact_row_counts)
