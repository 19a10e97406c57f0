"""The corpus pipeline stage by stage, over a folder of odd rows."""

import os

import corpus_pipeline
from ledgerlens.llm import simhash
from ledgerlens.sources.paths import read_table


def test_stages(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = read_table(spark, folder, "documents")
    columns, stages = docs.columns, dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, folder).checkpoint()
    assert clean.columns == columns and 0.8 * docs.count() < clean.count() < docs.count()
    single = stages["simhash_near_dedup"](spark, clean, folder).checkpoint()
    groups = simhash.simhash_groups(clean)
    assert single.columns == columns and single.count() == groups.select("component_id").distinct().count()
    hidden = stages["pseudonyms"](spark, single, folder).checkpoint()
    assert hidden.columns == columns and hidden.count() == single.count()
    mixed = stages["source_mix"](spark, hidden, folder).checkpoint()
    copies = {r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert mixed.columns == columns and copies == {1, 2}
    packed = stages["packing"](spark, mixed, folder)
    assert packed.filter("piece = 0").count() == mixed.count()


def test_empty_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0


def test_rows_with_null_and_repeated_ids(spark, data_root):
    folder, stages = os.path.join(data_root, "odd"), dict(corpus_pipeline.STAGES)
    toxic = "SELECT d.text FROM {docs} d JOIN {labels} l USING (doc_id) WHERE toxic = 1 AND length(text) > 100 LIMIT 40"
    tables = {t: read_table(spark, folder, t) for t in ("documents", "labels")}
    bad = [r.text for r in spark.sql(toxic, docs=tables["documents"], labels=tables["labels"]).collect()]
    good = [" ".join(f"{a}{k}" for a in "lamp stone river cloud garden window".split()) for k in range(30)]
    rows = [(None if k % 2 else 7, t, "en", "s", len(t)) for k, t in enumerate(good + bad)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    clean = stages["toxicity"](spark, docs, folder)
    kept = [r.text for r in clean.collect()]
    assert set(good) <= set(kept) and len(kept) < len(good) + len(bad) / 2
    once = docs.filter("length(text) < 100 and text like 'lamp%'")
    single = stages["simhash_near_dedup"](spark, once.union(once), folder).checkpoint()
    groups = simhash.simhash_groups(once.selectExpr("monotonically_increasing_id() AS doc_id", "text"))
    assert single.count() == single.select("text").distinct().count() == groups.select("component_id").distinct().count()
    mixed = stages["source_mix"](spark, once, folder)
    assert mixed.count() == 45 and {r["count"] for r in mixed.groupBy("text").count().collect()} == {1, 2}
