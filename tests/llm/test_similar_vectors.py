"""Similar vectors against a comparison of all pairs."""

import numpy as np

from shoplake.llm.similar_vectors import VectorHasher, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def all_pairs(rows, least=0.93):
    """n_links and component of each vec_id, by comparing each two rows."""
    usable = [(i, np.pad(np.array(v, float), (0, 24 - len(v))), l) for i, v, l, _ in rows
              if i is not None and l is not None and v is not None and None not in v
              and np.isfinite(np.array(v, float)).all() and np.any(v)]
    links = {r[0]: set() for r in rows}
    for i, v, l in usable:
        for j, w, m in usable:
            if i != j and l == m and v @ w / (np.linalg.norm(v) * np.linalg.norm(w)) >= least:
                links[i].add(j)
    found = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        found[i] = (len(links[i]), None if i is None else min(seen))
    return found


def result(df):
    return {r.vec_id: (r.n_links, r.component_id) for r in df.collect()}


def rows_with_groups(seed):
    rng = np.random.default_rng(seed)
    rows = []
    for label in (0, 1, None):
        for centre in rng.standard_normal((12, 24)):
            # Groups from tight to loose, so that pairs lie on both sides of the threshold.
            spread = rng.choice([0.01, 0.2, 0.3])
            rows += [((centre + spread * rng.standard_normal(24)).astype(np.float32).tolist(), label) for _ in range(9)]
    rows += [rows[3]] * 5 + [([x * 2 for x in rows[3][0]], 0), ([0.0] * 24, 0), ([0.0] * 24, 0), (None, 1), (None, 1),
                             ([float("nan")] * 24, 1), ([1.0, None], 1), ([], 1), ([3.0], 1), ([5.0, 0.0], 1),
                             ([1e30] * 24, 0), ([2e30] * 24, 0)]
    order = rng.permutation(len(rows))
    return [(int(i), *rows[k], "x") for i, k in enumerate(order)] + [(None, rows[0][0], 0, None)]


def test_links_and_components_equal_a_comparison_of_all_pairs(spark):
    rows = rows_with_groups(1)
    df = spark.createDataFrame(rows, SCHEMA)
    expected = all_pairs(rows)
    assert sum(n for n, _ in expected.values()) > 500
    assert result(similar_vectors(df, VectorHasher(tables=60))) == expected
    # Buckets cut into many cells give the same links.
    assert result(similar_vectors(df, VectorHasher(tables=60), per_part=3)) == expected


def test_most_pairs_at_the_threshold_are_found_with_the_usual_tables(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(1_000):
        a, b = np.linalg.qr(rng.standard_normal((64, 2)))[0].T
        rows += [(2 * i, a.tolist(), i % 2, ""), (2 * i + 1, (0.9301 * a + np.sqrt(1 - 0.9301**2) * b).tolist(), i % 2, "")]
    found = result(similar_vectors(spark.createDataFrame(rows, SCHEMA)))
    assert sum(n for n, _ in found.values()) >= 2 * 980


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
