"""Test the DataFrame operators against naive reference implementations on skewed data."""

from itertools import accumulate, combinations, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators import edit_distance
from rollbook.operators.components import connected_components
from rollbook.operators.dedup import drop_exact_duplicates, first_per_key, last_per_key
from rollbook.operators.fingerprints import fingerprint, row_hash
from rollbook.operators.joins import salted_join, anti_join_activity
from rollbook.operators.ranking import with_row_number, rank_by_percentage
from rollbook.operators.sequences import with_preceding_max
from rollbook.session import fallback_settings
from tests.compare import assert_rows, collect_rows


def table(spark, columns: str, rows) -> DataFrame:
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns.split()))


@pytest.fixture
def facts(spark) -> DataFrame:
    """Return a skewed fact table: a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 50 END AS key"
    return spark.range(1200, numPartitions=4).selectExpr(
        "id", key_expr, "(id * id % 23) / 4 AS rate"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    lookup_rows = [(0, "a"), (0, "b"), (None, "c"), (2, "d"), (999, "e")]
    expected = []
    for row_id, key in collect_rows(facts.select("id", "key")):
        matches = [
            (row_id, key, label)
            for lookup_key, label in lookup_rows
            if lookup_key == key
        ]
        expected += {
            "inner": matches,
            "left": matches or [(row_id, key, None)],
            "left_semi": [(row_id, key)] if matches else [],
            "left_anti": [] if matches else [(row_id, key)],
        }[how]
    lookup_df = table(spark, "key label", lookup_rows)
    joined_df = salted_join(
        facts, lookup_df, ["key"], how, spread_by=["id"], rows_per_slice=20
    )
    assert_rows(joined_df.drop("rate"), expected)


def test_salted_join_distributes_hot_key_across_partitions(spark, facts):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with fallback_settings(spark, shuffle_join_conf):
        key_counts_df = facts.groupBy("key").count()
        joined_df = salted_join(
            facts, key_counts_df, ["key"], spread_by=["id"], rows_per_slice=10
        )
        key_partitions = collect_rows(joined_df.select("key", F.spark_partition_id()))
    partition_ids = [partition_id for key, partition_id in key_partitions if key == 0]
    assert len(partition_ids) == facts.filter("key = 0").count()
    assert max(map(partition_ids.count, partition_ids)) < len(partition_ids) / 3


def test_anti_join_ignores_null_activity_keys(spark):
    people_df = table(spark, "key", [(1,), (2,)])
    activity_df = table(spark, "key", [(1,), (None,)])
    assert_rows(anti_join_activity(people_df, activity_df, "key"), [(2,)])


def test_deduplication_keeps_one_whole_row_per_key(spark):
    rows = [(1, "a", 5, "x"), (2, "a", None, None), (3, "a", 5, "x"), (4, None, 1, "y")]
    df = table(spark, "ingest_seq key day odd.name", rows)
    order_by = ["day", "ingest_seq"]
    assert_rows(first_per_key(df, ["key"]), [rows[0], rows[3]])
    assert_rows(
        first_per_key(df, ["key"], order_by, "rows"), [(*rows[1], 3), (*rows[3], 1)]
    )
    assert_rows(last_per_key(df, ["key"], order_by), [rows[2], rows[3]])
    assert_rows(drop_exact_duplicates(df), [rows[0], rows[1], rows[3]])


def test_histogram_ranks_match_window_ranks(facts):
    rate_window = Window.orderBy(F.desc("rate"))
    ranks = (
        F.rank().over(window)
        for window in (rate_window.partitionBy("key"), rate_window)
    )
    ranked_df = rank_by_percentage(facts, "rate", {"within": ["key"], "overall": []})
    assert_rows(ranked_df, facts.select("*", *ranks))


def test_bucketed_row_number_matches_window_row_number(facts):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("rate", "id"))
    assert_rows(
        with_row_number(facts, ["key"], [F.col("rate")], "id", "n"),
        facts.select("*", row_number),
    )


def test_preceding_max_handles_sparse_positions(spark):
    rng = Random(1)
    magnitudes = (rng.getrandbits(rng.randint(1, 63)) for _ in range(400))
    positions = sorted({magnitude * rng.choice([1, -1]) for magnitude in magnitudes})
    values = [i + rng.randint(-40, 40) for i in range(len(positions))]
    df = table(spark, "position value", zip(positions, values))
    expected = list(zip(positions, values, [None, *accumulate(values, max)]))
    assert_rows(with_preceding_max(df, "position", "value", "before"), expected)


@pytest.mark.parametrize("max_edges_in_memory", [10_000, 40])
def test_connected_components_of_chain_star_and_pairs(spark, max_edges_in_memory):
    nodes = Random(2).sample(range(-5000, 5000), 560)
    chain = nodes[:300]
    star = nodes[300:500]
    paired_nodes = nodes[500:]
    pairs = list(zip(paired_nodes[::2], paired_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    edges.append((9999, 9999))
    members = {}
    labels_df = connected_components(
        table(spark, "node_a node_b", edges), max_edges_in_memory
    )
    for node, component in collect_rows(labels_df):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(component in group for component, group in members.items())


def edits(a: str, b: str, limit: int) -> int:
    """Return the Levenshtein distance, or some value above ``limit`` if it exceeds the limit."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not a or not b or limit == 0:
        return max(len(a), len(b))
    return 1 + min(
        edits(*suffixes, limit - 1)
        for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def generate_misspellings(lengths: list[int]) -> list[str]:
    """Generate a random string per length, plus variants within one edit of an earlier string."""
    rng, texts = Random(3), set()
    for length in lengths:
        variants = ["".join(rng.choices("abé𝔸", k=length))]
        for _ in range(25):
            base = rng.choice(variants)
            pos = rng.choice([0, len(base), rng.randint(0, len(base))])
            pos = rng.choice(
                [pos, pos, edit_distance.SEGMENT_LENGTH - rng.randint(0, 1)]
            )
            inserted, num_deleted = rng.choice([("a", 0), ("𝔸", 0), ("b", 1), ("", 1)])
            variants.append(base[:pos] + inserted + base[pos + num_deleted :])
        texts.update(variants)
    return sorted(texts)


def test_finds_all_pairs_one_edit_apart(spark):
    texts = generate_misspellings(
        [1, 5, edit_distance.SEGMENT_LENGTH, 2 * edit_distance.SEGMENT_LENGTH, 700]
    )
    rows = [
        (node, *fields) for node, fields in enumerate(product(["here", "there"], texts))
    ]
    expected = [
        (a[1], a[0], b[0], a[2], b[2])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and edits(a[2], b[2], 1) == 1
    ]
    pairs_df = edit_distance.find_one_edit_pairs(
        table(spark, "node place text", rows), ["place"]
    )
    assert_rows(pairs_df, expected)


def test_finds_all_pairs_within_two_edits(spark):
    texts = generate_misspellings(
        [
            2,
            7,
            edit_distance.SHORT_TEXT_LENGTH,
            edit_distance.SHORT_TEXT_LENGTH + 2,
            300,
        ]
    )
    expected = [
        (a, b, n) for a, b in product(texts, texts) if (n := edits(a, b, 2)) <= 2
    ]
    probes_df = table(spark, "probe", zip(texts))
    pairs_df = edit_distance.join_within_two_edits(
        probes_df, "probe", probes_df.toDF("target"), "target"
    )
    assert_rows(pairs_df.distinct(), expected)


def test_fingerprint_detects_changes_and_ignores_row_order(spark):
    versions = {
        "original": [("a", None), ("b", "c")],
        "reordered": [("b", "c"), ("a", None)],
        "changed": [("a", None), ("b", "d")],
        "moved": [(None, "a"), ("b", "c")],
        "blank": [("a", ""), ("b", "c")],
        "recut": [("a", None), ("bc", "")],
        "swapped": [("a", "c"), ("b", None)],
        "repeated": [("a", None), *[("b", "c")] * 3],
    }
    rows = [(name, *row) for name, version in versions.items() for row in version]
    by_version = table(spark, "version x y", rows).groupBy("version")
    digests = dict(collect_rows(by_version.agg(fingerprint(row_hash(["x", "y"])))))
    assert digests.pop("reordered") == digests["original"]
    assert len(set(digests.values())) == len(digests)
