"""Every stage of the corpus pipeline on documents of which the outcome is known. All personal data is made up."""

import corpus_pipeline as pipeline
from buyerlens.llm import jobs

STAGES = dict(pipeline.STAGES)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")


def test_rejects_of_the_classifier_go(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = jobs.table(spark, folder, "documents")
    kept = STAGES["quality"](spark, docs, folder)
    assert kept.schema == docs.schema
    known = {r.doc_id: r.quality for r in jobs.table(spark, folder, "labels").where("quality is not null").collect()}
    left = {r.doc_id for r in kept.select("doc_id").collect()}
    of = lambda label: [i in left for i, quality in known.items() if quality == label]
    assert sum(of(1)) >= 0.97 * len(of(1)) and sum(of(0)) <= 0.1 * len(of(0))


def test_one_document_of_each_group_stays(spark, data_dir):
    words = [f"w{i}" for i in range(100)]
    docs = documents(spark, [" ".join(words), " ".join(words[:95]), "another text", None, "", " ".join(words), "another text", " ".join(words[::-1])])
    kept = STAGES["near duplicates"](spark, docs, data_dir)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {0, 2, 3, 4, 7}


def test_documents_with_benchmark_passages_go(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    item = max((r.text for r in jobs.table(spark, folder, "benchmark").collect() if r.text), key=len)
    docs = documents(spark, [f"before {item} after", "a text of its own that no benchmark holds, long enough to be compared with all of them", None, ""])
    kept = STAGES["decontamination"](spark, docs, folder)
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {1, 2, 3}


def test_personal_data_is_hidden(spark, data_dir):
    docs = documents(spark, ["write to a.b@example.org now", "nothing here", None])
    kept = STAGES["personal data"](spark, docs, data_dir)
    assert kept.schema == docs.schema
    assert {r.doc_id: (r.text, r.n_chars) for r in kept.collect()} == {0: ("write to <email> now", 20), 1: ("nothing here", 12), 2: (None, None)}


def test_what_is_left_is_packed(spark, data_dir):
    packed = STAGES["packing"](spark, documents(spark, ["one text", None, "word " * 5000]), data_dir)
    assert {r.doc_id for r in packed.collect()} == {0, 1, 2}


def test_all_stages_in_a_row(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    packed = pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < jobs.table(spark, folder, "documents").count()


def test_empty_tables_pass_through_every_stage(spark, data_dir):
    docs = documents(spark, ["x"]).where("false")
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir}/sf0.001").count() == 0, name
