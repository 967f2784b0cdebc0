"""The filter audit against applying every order of the filters to each document; all texts are made up."""

import re
from collections import Counter
from itertools import permutations

from strata.llm.filter_audit import FILTERS, audit_filters

_LONG = " ".join(f"word{i}" for i in range(120))
# (doc_id, text, lang); smaller ids of a text arrive in later files than larger ones
FILES = [
    [(9, _LONG, "en"), (8, "short", "de"), (7, None, None), (12, "a b\ta\x0bb b", "en")],
    [(5, _LONG, "de"), (6, _LONG, "en"), (20, "SHOUT & more", "en"), (21, "", "en"), (5, _LONG, "de")],
    [(2, _LONG, "en"), (8, "short", "de"), (1, "short", None), (22, "x " * 5000, "en"), (23, _LONG.upper(), "en")],
    [(3, "", "de"), (4, _LONG + " 5%", ""), (24, "ÉCOLE d'été", "en"), (None, "short", "en")],
]
LABELS = [(5, 1, 0), (9, 1, 1), (2, None, 1), (8, 0, None), (99, 1, 1)]


def _failures(doc_id, text, smallest):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id > smallest[text],
    }
    return {f for f in FILTERS if tests[f]}


def _expected():
    docs = [(1 << 63 if i is None else i, t or "", lang or "") for rows in FILES for i, t, lang in rows]
    smallest = {}
    for i, text, _ in docs:
        smallest[text] = min(smallest.get(text, i), i)
    good, toxic = {i for i, q, _ in LABELS if q}, {i for i, _, t in LABELS if t}
    out, removals = {}, Counter()
    for order in permutations(FILTERS):
        left = docs
        for step, name in enumerate(order, 1):
            for part in {d[2] for d in docs}:
                fail = [d for d in docs if d[2] == part and name in _failures(d[0], d[1], smallest)]
                removed = [d for d in left if d in fail]
                out[part, "".join(order), step] = [
                    sum(d[2] == part for d in left) - len(removed), len(removed), len(fail) - len(removed),
                    sum(_failures(d[0], d[1], smallest) == {name} for d in fail),
                    sum(d[0] in good for d in removed), sum(d[0] in toxic for d in removed),
                ]
                removals[part, name] += len(removed)
            left = [d for d in left if name not in _failures(d[0], d[1], smallest)]
    return {(p, o, s): (*v, removals[p, o[s - 1]]) for (p, o, s), v in out.items()}


def _audit(spark, folder, files):
    for rows in files:
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        docs.coalesce(1).write.mode("append").parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    rows = audit_filters(spark, str(folder), files_per_batch=1).collect()
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}


def test_every_order_of_the_filters(spark, tmp_path):
    assert _audit(spark, tmp_path, FILES) == _expected()


def test_no_documents(spark, tmp_path):
    assert _audit(spark, tmp_path, [[]]) == {}
