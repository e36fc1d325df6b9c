"""Tests that pruning does not change the results of fuzzy joins and clustering."""

import random
import string
from decimal import Decimal
from itertools import combinations, pairwise, product

import pandas as pd
import pytest
from pyspark.sql.functions import lit, pandas_udf

from forecourt.operators import nearest as nearest_module
from forecourt.operators import similarity_join
from forecourt.operators.components import connected_components
from forecourt.operators.linkage import LinkRule, link_listings, match_brands
from forecourt.operators.nearest import nearest
from forecourt.operators.repair import repair_brands
from forecourt.operators.similarity_join import find_similar_pairs
from forecourt.schemas import KNOWN_UP_TO
from tests.brute_force import clusters, group_by, values
from tests.support import make_df, override_conf, collect_tuples

VEHICLES = [
    (1, "RENAULT", "CLIO", "ESSENCE"),
    (2, "RENAULT", "CLIO", "GAZOLE"),
    (3, "RENAULT", "ZOE", "ELECTRIC"),
    (4, "PEUGEOT", "308", "ESS+ELEC HR"),
    (5, "MERCEDES-BENZ", "CLASSE A", "ESSENCE"),
]
VEHICLE_SCHEMA = "id BIGINT, marque STRING, modele STRING, carburant STRING"
MATCH_CASES = [
    ("Renault", "Clio IV 1.5 dCi", "Diesel", 2, "1"),
    ("Renaut", "Clio", "Essence", 1, "0.9692"),
    ("Renault", "Clio", None, 1, "1"),
    ("Renault", "Clio", "GPL", None, "0"),
    ("Renault", "Twingo", "Essence", None, "0.64"),
    ("Renault", "", "Diesel", 2, "0.5"),
    ("Peugeot", "208", "Hybride", 4, "0.8"),
    ("Mercedes", "Classe A", "Essence", None, "0"),
    (None, None, None, None, "0"),
]


def random_names(seed, count):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("aab1", k=rng.randrange(1, 12))) for _ in range(count)}
    )


@pytest.fixture
def listings(spark):
    return make_df(
        spark,
        [(index, *case[:3]) for index, case in enumerate(MATCH_CASES)],
        VEHICLE_SCHEMA,
    )


def test_link_listings_with_default_rule(spark, any_size, listings):
    linked_df = link_listings(listings, make_df(spark, VEHICLES, VEHICLE_SCHEMA))
    assert collect_tuples(linked_df) == [
        (index, *case[:4], Decimal(case[4])) for index, case in enumerate(MATCH_CASES)
    ]


def test_stricter_rule_preserves_match_scores(spark, listings):
    rule = LinkRule(threshold=0.9, link_on_brand_only=False)
    linked_df = link_listings(
        listings.where("id IN (1, 5, 6)"),
        make_df(spark, VEHICLES, VEHICLE_SCHEMA),
        rule,
    )
    assert collect_tuples(linked_df, "catalog_id", "match_score") == [
        (None, 0.5),
        (None, Decimal("0.8")),
        (1, Decimal("0.9692")),
    ]


@pytest.fixture
def sent(spark, monkeypatch):
    """Count the rows sent to the scoring UDFs. Each row is a name pair or a probe with a pack of candidates."""
    row_count = spark.sparkContext.accumulator(0)

    def count_rows(probes: pd.Series) -> pd.Series:
        row_count.add(len(probes))
        return probes

    def with_row_counter(score_fn):
        return lambda probe, other: score_fn(
            pandas_udf(count_rows, "string")(probe), other
        )

    monkeypatch.setattr(
        nearest_module,
        "closest_in_pack",
        with_row_counter(nearest_module.closest_in_pack),
    )
    monkeypatch.setattr(
        similarity_join, "similarity", with_row_counter(similarity_join.similarity)
    )
    return row_count


def test_udfs_receive_only_distinct_keys_without_exact_match(spark, sent):
    models = ["Clio", "CLIO IV", "clio 1.5 dCi", "Cliio", "CLIIO sport", " cliio"]
    rows = [
        (0, brand, model, "Essence")
        for brand in ("Renault", "RENAULT ", "Unknown")
        for model in models
    ] * 20
    linked_df = link_listings(
        make_df(spark, rows, VEHICLE_SCHEMA), make_df(spark, VEHICLES, VEHICLE_SCHEMA)
    )
    assert collect_tuples(linked_df.groupBy("catalog_id").count()) == [
        (None, 120),
        (1, 240),
    ]
    # Only one brand pair and one model need fuzzy scoring.
    assert sent.value == 2


def test_udf_row_count_grows_sublinearly_with_candidates(spark, sent):
    rng, row_counts = random.Random(1), []
    names = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 12)))
        for _ in range(20_000)
    ]
    probes_df = make_df(
        spark,
        [("kia", name[:2] + "1" + name[3:]) for name in names[:200]],
        "brand STRING, text STRING",
    )
    for n_names in (2_000, 20_000):
        candidates_df = make_df(
            spark, enumerate(names[:n_names]), "label INT, name STRING"
        ).withColumn("brand", lit("kia"))
        assert collect_tuples(
            nearest(probes_df, "text", candidates_df, ["brand"]), "nearest"
        ) == list(zip(range(200)))
        row_counts.append(sent.value - sum(row_counts))
    assert 200 <= row_counts[0] <= row_counts[1] < 1.5 * row_counts[0]


def test_prunes_packs_that_cannot_reach_initial_score(spark, sent):
    # The key scores 0.5 against the same-length pack. Only one other pack could tie, given its length and characters.
    brands = ["abxy", "abcxyz", "a" * 13, *("z" * length for length in range(1, 30))]
    result_df = match_brands(
        make_df(spark, [("abcd",)], "brand_key STRING"),
        make_df(spark, zip(brands), "marque STRING"),
    )
    assert collect_tuples(result_df, "brand_score") == [(0.6,)] and sent.value == 2


@pytest.mark.parametrize("pack_size", [5, 1_000])
def test_nearest_respects_blocking_key_condition_and_horizon(spark, pack_size):
    rng = random.Random(4)
    names = [*random_names(5, 120), *random_names(5, 30), "", "b" * 70]
    candidates = [
        (rng.choice("xxxy"), rng.randrange(3), name, label)
        for label, name in enumerate(names)
    ]
    texts = ["", "zzz", "ab" * 60, *random_names(6, 200)]
    probes = sorted(
        {
            (rng.choice("xxyz"), rng.randrange(3), rng.randrange(-5, 200), t)
            for t in texts * 2
        }
    )
    expected = []
    for block, fuel, horizon, text in probes:
        eligible = (
            c for c in candidates if c[0] == block and c[1] != fuel and c[3] <= horizon
        )
        neg_score, label = min(
            ((-values.similarity(text, c[2]), c[3]) for c in eligible),
            default=(None, None),
        )
        expected.append((block, fuel, horizon, text, label, neg_score and -neg_score))
    probes_df = make_df(
        spark, probes * 2, "block STRING, fuel INT, horizon INT, text STRING"
    )
    candidates_df = make_df(
        spark, candidates, "block STRING, kind INT, name STRING, label INT"
    )
    assert (
        collect_tuples(
            nearest(
                probes_df,
                "text",
                candidates_df,
                ["block"],
                "kind != fuel",
                "horizon",
                pack_size,
            )
        )
        == expected
    )


def test_linking_and_repair_ignore_catalog_ids_above_horizon(spark, any_size):
    vehicles = [
        (1, "Renaut", "Clo", ""),
        (2, "Renault", "Cleo", ""),
        (3, "Renault", "Clios", ""),
        (4, "Renault", "Clio", ""),
    ]
    catalog_df = make_df(spark, vehicles, VEHICLE_SCHEMA)
    listings_df = spark.range(5).selectExpr(
        f"id AS {KNOWN_UP_TO}",
        "'Renault' AS marque",
        "'Clio' AS modele",
        "'' AS carburant",
        "'renaultclio' AS nom_complet",
    )
    assert collect_tuples(
        link_listings(listings_df, catalog_df), KNOWN_UP_TO, "catalog_id"
    ) == [(n, n or None) for n in range(5)]
    repaired_df = repair_brands(listings_df.withColumn("marque", lit("")), catalog_df)
    assert [
        brand for _, brand in collect_tuples(repaired_df, KNOWN_UP_TO, "marque")
    ] == ["renaultclio"] * 2 + ["renault"] * 3


def test_empty_catalog_produces_no_matches(spark, listings):
    linked_df = link_listings(listings, make_df(spark, [], VEHICLE_SCHEMA))
    assert collect_tuples(linked_df, "catalog_id", "match_score") == [(None, 0)] * len(
        MATCH_CASES
    )


def test_brand_repair_uses_longest_prefix_match(spark, any_size):
    catalog_df = make_df(spark, [("Mini",), ("MINI-MOKE",), ("★",)], "marque STRING")
    titles = ["Mini Moke GT", "minimal car", "Foo Bar", "mini", None]
    rows = [(index, " ", "old", title) for index, title in enumerate(titles)] + [
        (9, "Kept", "old", "Mini")
    ]
    repaired_df = repair_brands(
        make_df(
            spark, rows, "id INT, marque STRING, modele STRING, nom_complet STRING"
        ),
        catalog_df,
    )
    assert [
        row[1:] for row in collect_tuples(repaired_df, "id", "marque", "modele")
    ] == [
        ("mini moke", "gt"),
        ("mini", "mal"),
        ("foo", "bar"),
        ("mini", ""),
        ("", ""),
        ("Kept", "old"),
    ]


def test_nearest_across_many_packs_and_shards(spark, any_size, monkeypatch):
    monkeypatch.setattr(nearest_module, "SHARD_BYTES", 300)
    probes = ["", "zzz", *random_names(1, 150)]
    names = random_names(2, 80)
    labels = random.Random(3).sample(range(1_000), len(names))
    expected = []
    for probe in sorted(probes):
        neg_score, label = min(
            (-values.similarity(probe, name), label)
            for name, label in zip(names, labels)
        )
        expected.append((probe, label, -neg_score))
    candidates_df = make_df(spark, zip(names, labels), "name STRING, label INT")
    # A small batch size also splits a single probe's packs across Arrow batches.
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        result_df = nearest(
            make_df(spark, zip(probes), "text STRING"),
            "text",
            candidates_df,
            pack_size=7,
        )
        assert collect_tuples(result_df) == expected


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_similar_pairs_across_two_tables(spark, threshold):
    left = [*random_names(4, 200), "aab1x"]
    right = random_names(5, 200)
    expected = [
        (a, b, score)
        for a, b in product(left, right)
        if (score := values.similarity(a, b)) >= threshold
    ]
    result_df = find_similar_pairs(
        make_df(spark, zip(left), "name STRING"),
        make_df(spark, zip(right), "name STRING"),
        threshold,
    )
    assert collect_tuples(result_df) == sorted(expected)


def test_similar_pairs_within_blocks(spark, any_size):
    rows = [(block, name) for block in (6, 7) for name in random_names(block, 150)]
    expected = [
        (x, a, b)
        for (x, a), (y, b) in combinations(rows, 2)
        if x == y and values.similarity(a, b) >= 0.85
    ]
    result_df = find_similar_pairs(
        make_df(spark, rows, "block INT, name STRING"), None, 0.85, ["block"]
    )
    assert collect_tuples(result_df, "block", "a", "b") == expected


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(8)
    edges = [
        *pairwise(range(500)),
        *((1_000, leaf) for leaf in range(1_001, 1_300)),
        (5, 4),
        (9_999, 9_999),
    ]
    edges += [tuple(rng.sample(range(2_000, 2_400), 2)) for _ in range(150)]
    expected = {
        frozenset(group)
        for group in clusters({n for edge in edges for n in edge}, edges).values()
        if len(group) > 1
    }
    labels = connected_components(
        make_df(spark, edges, "a BIGINT, b BIGINT"), edges_per_task
    ).collect()
    components = group_by(labels, lambda row: row.component).values()
    assert {frozenset(row.node for row in rows) for rows in components} == expected
