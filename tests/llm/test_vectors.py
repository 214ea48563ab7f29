import numpy as np

from somnolake.llm.vectors import near_duplicate_vectors

ROWS = "vec_id long, embedding array<float>, label int, n_links int, uid int"


def plain_links(rows, cosine=0.93):
    usable = {i: np.array(v, "f8") for i, v, label in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    label = {i: l for i, _, l in rows}
    links = {i: {j for j in usable if i in usable and j != i and label[i] == label[j] and usable[i] @ usable[j] >= cosine * np.linalg.norm(usable[i]) * np.linalg.norm(usable[j])} for i, _, _ in rows}
    component = {i: i for i in links}
    for _ in links:
        for i in links:
            component[i] = min([component[i], *(component[j] for j in links[i])])
    return links, component


def test_recall_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    rows = []
    for g in range(420):
        base = rng.normal(size=16)
        for _ in range(60 if g == 0 else int(rng.integers(1, 5))):
            rows.append((len(rows), (base + rng.normal(size=16) * 0.12).astype("f4").tolist(), int(g % 3)))
    rows += [(len(rows) + i, rows[5][1], 0) for i in range(20)]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf")] * 16]
    rows += [(len(rows) + i, v, 0) for i, v in enumerate(odd)]
    rows += [(len(rows), rows[5][1], None), (len(rows) + 1, rows[5][1], 2)]
    df = spark.createDataFrame([(*r, 1, 1) for r in rows], ROWS)
    got = {r.vec_id: r for r in near_duplicate_vectors(df).collect()}
    links, component = plain_links(rows)
    assert len(got) == len(rows)
    assert all(got[i].n_links <= len(links[i]) for i in links)
    assert sum(r.n_links for r in got.values()) >= 0.98 * sum(map(len, links.values()))
    assert sum(got[i].component_id == component[i] for i in links) >= 0.98 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_few_probes_count_each_link_on_both_sides(spark):
    rng = np.random.default_rng(2)
    bases = rng.normal(size=(900, 12))
    rows = [(i, (bases[i % 900] + rng.normal(size=12) * 0.13).astype("f4").tolist(), 0) for i in range(4500)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame([(*r, 1, 1) for r in rows], ROWS), probes=3).collect()}
    unit = np.array([r[1] for r in rows], "f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    # Every pair counts twice.
    assert found.sum() % 2 == 0


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], ROWS)).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([(1, None, 1, 1, 1)], ROWS)).first().component_id == 1
