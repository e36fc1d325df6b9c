"""Test the clustering queries against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

from forecourt.queries import links
from tests.brute_force import clusters, values
from tests.brute_force.warehouse import Warehouse
from tests.support import assert_same_rows


def test_orphan_spelling_clusters(spark, data_dir, tables):
    warehouse = Warehouse(tables)
    orphans = [
        row
        for row in warehouse.link(warehouse.clean(tables["raw_listings"]))
        if row["catalog_id"] is None
    ]
    counts = Counter(
        filter(
            all,
            (
                (values.brand_key(r["marque"]), values.model_key(r["modele"]))
                for r in orphans
            ),
        )
    )
    edges = [
        (a, b)
        for a, b in combinations(sorted(counts), 2)
        if a[0] == b[0] and values.similarity(a[1], b[1]) >= 0.85
    ]
    expected = [
        {
            "brand_key": spelling[0],
            "model_key": spelling[1],
            "n_listings": counts[spelling],
            "proposed_model": max(sorted(cluster), key=counts.get)[1],
            "n_spellings": len(cluster),
            "cluster_listings": sum(map(counts.get, cluster)),
        }
        for spelling, cluster in clusters(counts, edges).items()
    ]
    assert_same_rows(links.orphan_spelling_clusters(spark, data_dir), expected)
