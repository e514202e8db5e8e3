"""The corpus pipeline from documents to packed sequences. All texts are made up."""

from collections import defaultdict

import corpus_pipeline
import numpy as np

MENU = "home | about | contact"


def corpus(spark, folder):
    rng = np.random.default_rng(8)
    prose = lambda n: " ".join(f"w{i}" for i in rng.integers(0, 10**6, n))
    rows = [(i, f"{MENU}\n{prose(60)}", "en") for i in range(12)]
    copied = rows[3][1]
    rows += [(20, copied, "en"), (21, "too short", "en"), (22, None, None), (23, "", "de"), (None, prose(50), "de"), (24, " ".join(["again and"] * 40), "en")]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t) if t else None) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    folder = str(tmp_path)
    docs = corpus(spark, folder)
    good = corpus_pipeline.drop_low_quality(spark, docs, folder)
    assert good.columns == docs.columns
    assert {r["doc_id"] for r in good.collect()} == {*range(12), 20, None}

    lines = corpus_pipeline.drop_repeated_lines(spark, good, folder)
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in lines.collect()}
    assert lines.columns == docs.columns and len(texts) == 14
    assert [i for i, (text, _) in texts.items() if MENU in text] == [0]
    assert all(n == len(text) for text, n in texts.values())

    single = corpus_pipeline.drop_near_duplicates(spark, lines, folder)
    assert {r["doc_id"] for r in single.collect()} == {*range(12), None}


def test_the_whole_pipeline_packs_what_is_kept(spark, tmp_path):
    corpus(spark, str(tmp_path))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in rows} == {*range(12), None}
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for pieces in places.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 1024
