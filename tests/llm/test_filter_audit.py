"""The filter report against running every order of the filters one after the other."""

import itertools
import re

from pyspark.sql import functions as F

from buyerlens.llm import jobs
from buyerlens.llm.filter_audit import audit_filters, failed_filters, path_counts


def failures(texts):
    """The filters that each (id, text) fails, in plain Python."""
    out = []
    for own, text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 2 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        fails += "E" * any(own is not None and i is not None and i < own and (t or "") == text for i, t in texts)
        out.append(fails)
    return out


def expected(rows, marks):
    """The whole report by applying all 120 orders to the documents."""
    fails = failures([(r[0], r[1]) for r in rows])
    out = set()
    for part in {r[2] or "" for r in rows}:
        docs = [(f, *marks.get(r[0], (0, 0))) for r, f in zip(rows, fails) if (r[2] or "") == part]
        steps, share = [], dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = docs
            for n, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                share[f] += len(gone)
                steps.append((part, "".join(order), n, len(left), len(gone), sum(f in d[0] for d in docs) - len(gone), sum(d[0] == f for d in docs),
                              sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)))
        out |= {(*s, share[s[1][s[2] - 1]]) for s in steps}
    return out


def test_report_equals_running_every_order(spark):
    long = " ".join(f"word{i}" for i in range(230))
    texts = [long, long, long, long + " A & B", None, "", "Few WORDS", " ".join(["same"] * 300), long.upper(), " ".join(["one"] * 250),
             "\x85 \x1c odd\x0bblanks", long + " \U0001d400" * 9, long]
    rows = [(i, t, ("x", "y", None)[i % 3], 1) for i, t in enumerate(texts)] + [(None, long, "x", 1), (3, texts[3], "y", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, failed int")
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, None), (2, 0, 1), (4, None, 1), (8, 1, 1), (12, 1, 0), (99, 1, 1)], "doc_id long, quality int, toxic int")
    report = audit_filters(failed_filters(docs), labels)
    assert {tuple(r) for r in report.collect()} == expected(rows, {r[0]: r[1:] for r in labels.collect()})
    assert report.count() == 3 * 120 * 5
    assert audit_filters(failed_filters(docs.where("false")), labels).count() == 0


def test_paths_through_an_edge_add_up_to_all_orders():
    reaching, leaving = path_counts(5)
    assert reaching[-1] == leaving[0] == 120
    assert all(sum(reaching[s] * leaving[s | 1 << f] for s in range(32) if not s >> f & 1) == 120 for f in range(5))


def test_whole_tables_equal_plain_python(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = [tuple(r) for r in jobs.table(spark, folder, "documents").select("doc_id", "text", "source").collect()]
    seen = {}
    for own, text, _ in rows:
        seen[text or ""] = min(own, seen.get(text or "", own))
    got = {r.id: r.failed for r in failed_filters(jobs.table(spark, folder, "documents")).collect()}
    for own, text, _ in rows:
        fails = failures([(own, text)])[0] + "E" * (own > seen[text or ""])
        assert got[own] == sum(1 << "ABCDE".index(f) for f in fails)
    totals = jobs.filter_interactions(spark, folder).where("filter_order = 'EDCBA' and step = 5").agg(F.sum("kept")).first()[0]
    assert totals == sum(f == 0 for f in got.values())
