"""The document pipeline on a small corpus with planted cases.

All texts and labels here are made up for the test.
"""

import os
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from auditflow.llm import bpe


def test_each_stage_drops_its_own_cases_and_nothing_else(spark, scratch):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=6)) for _ in range(400)]

    def text(count=60):
        return " ".join(rng.choices(words, k=count))

    docs = {i: text() for i in range(300)}
    for i in range(0, 300, 5):
        docs[i] += " vexil vexil"  # marked as toxic
    docs[301], docs[302] = docs[1], docs[2]  # the copy with the larger id stays
    docs[303] = docs[3] + " end"  # a near copy; the smaller id stays
    passages = [text(12) for _ in range(3)]
    docs[304] = f"{text(20)} {passages[2]} {text(5)} {passages[0]} {passages[1]} {text(20)}"
    docs[305], docs[306] = "", None  # equal as texts
    labels = [(i, int(i % 5 == 0)) for i in range(200)]
    tables = {
        "documents": spark.createDataFrame(
            [(i, own, "en", "made-up", len(own or "")) for i, own in docs.items()],
            "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame([(1, " ".join(passages))], "item_id bigint, text string")}
    for name, table in tables.items():
        table.write.parquet(os.path.join(scratch, f"{name}.parquet"))

    dropped, left = {}, tables["documents"]
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in left.select("doc_id").collect()}
        columns, left = left.columns, stage(spark, left, scratch)
        if name != "encoding":
            assert left.columns == columns
        dropped[name] = before - {r.doc_id for r in left.select("doc_id").collect()}
    assert dropped == {"toxicity": set(range(0, 300, 5)), "exact dedup": {1, 2, 305},
                       "near dedup": {303}, "decontamination": {304}, "encoding": set()}

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == set(docs) - set().union(*dropped.values())
    words_of = bpe.load_word_bpe(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_BPE))
    row = got[4]
    assert row.n_tokens == len(np.frombuffer(row.ids, "<u4"))
    assert "".join(words_of.decode(row.ids).decode().replace("</w>", " ").split()) == docs[4].replace(" ", "")


def test_empty_tables_pass_through(spark, scratch):
    for name, columns in (("documents", "doc_id bigint, text string"), ("labels", "doc_id bigint, toxic int"),
                          ("benchmark", "item_id bigint, text string")):
        spark.createDataFrame([], columns).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, scratch).where(F.lit(True)).collect() == []
