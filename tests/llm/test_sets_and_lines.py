"""Near duplicates, lines and components against brute force on small made-up rows."""

import random
import time

import numpy as np
import pyarrow as pa

from strata.llm import near_duplicates, similar_lines, similar_sets
from strata.llm.components import connected_components
from strata.llm.tables import stored

random.seed(4)
WORDS = [f"w{i}" for i in range(400)]


def _roots(n, linked):
    root = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b):
                x, y = root[a], root[b]
                root = [min(x, y) if r in (x, y) else r for r in root]
    return root


def _texts():
    """Made-up texts: a base with many edited copies, unrelated ones, short, empty and null ones."""
    base = random.choices(WORDS, k=120)
    texts = [" ".join(base), None, "", " \t\n", "one", "One", "one two", "漢 字 かな"]
    for _ in range(40):
        copy = list(base)
        for _ in range(random.randint(0, 5)):
            copy[random.randrange(120)] = random.choice(WORDS)
        texts.append(" ".join(copy))
    return texts + [" ".join(random.choices(WORDS, k=60)) for _ in range(20)]


def _check_documents(spark, part_items):
    texts = _texts()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    old = similar_sets.link_clusters.__defaults__
    similar_sets.link_clusters.__defaults__ = (part_items,)
    try:
        found = {r.doc_id: r for r in near_duplicates.find_near_duplicates(rows, words=4).collect()}
    finally:
        similar_sets.link_clusters.__defaults__ = old
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    roots = _roots(len(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * max(1, len(sets[a] | sets[b])))
    assert [found[i].component_id for i in range(len(texts))] == roots
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_documents_match_brute_force(spark):
    _check_documents(spark, 4_000_000)


def test_clusters_cut_into_parts_lose_no_link(spark):
    _check_documents(spark, 700)


def test_crowded_branches_keep_all_partners():
    """One near copy comes first and one last among very many sets that share their prefix."""
    n, width = 3000, near_duplicates.TREES * near_duplicates.DEPTH
    sketches = np.random.default_rng(3).integers(0, 256, (n, width), np.uint8)
    sketches[-1] = sketches[0]
    columns = [pa.array([5] * n), pa.array(range(n)), pa.array([x.tobytes() for x in sketches], pa.binary())]
    batch = pa.RecordBatch.from_arrays(columns, ["branch", "node", "sketch"])
    found = pa.Table.from_batches(near_duplicates._neighbours(iter([batch.slice(0, 1000), batch.slice(1000)])))
    assert found.to_pylist() == [{"a": 0, "b": n - 1}]


def test_half_alike_lines_do_not_chain_over_keys():
    keys = np.array([1, 1, 2, 2, 3, 3, 4], np.uint32)
    nodes = np.array([10, 20, 20, 30, 10, 20, 40])
    names, members = similar_lines.alike_groups(keys, nodes, np.zeros(7, np.uint64))
    groups = {}
    for name, node in zip(names.tolist(), members.tolist()):
        groups.setdefault(name, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [[10, 20], [20, 30]]


def test_stored_tables_leave_no_shuffled_files(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, env = spark.conf.get(setting), spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    shuffled = lambda: env.blockManager().diskBlockManager().getAllFiles().mkString(" ").count("/shuffle_")
    held = shuffled()
    stored(spark.range(1000).repartition(7, "id"), "numbers")
    for _ in range(50):  # files are removed in the background
        if shuffled() <= held:
            break
        time.sleep(0.1)
    assert shuffled() <= held and spark.conf.get(setting) == before


def test_lines(spark):
    line = "this is a long enough line that occurs again and again in the corpus"
    texts = [f"{line}\nfirst", None, "", f"other\n\n{line}!\nfirst", line, line]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    found = {r.doc_id: (r.text, r.n_dropped, r.row) for r in similar_lines.drop_similar_lines(rows).collect()}
    assert found == {
        0: (texts[0], 0, "x"), 1: (None, 0, "x"), 2: ("", 0, "x"), 3: ("other\n", 2, "x"), 4: ("", 1, "x"), 5: ("", 1, "x"),
    }
    assert similar_lines.drop_similar_lines(rows.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(None, 3), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}
