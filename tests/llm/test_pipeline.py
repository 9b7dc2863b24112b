"""The corpus pipeline on a small corpus with null, empty and emptied documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import prose


def test_stages(spark, tmp_path):
    notice = "this line stands on all of these pages and says who may copy them and who may not"
    texts = [prose(i, 90) for i in range(40)]
    texts += [texts[3], texts[4] + " end", None, "", " \n ", "###", "\n".join([notice] * 12), f"{notice}\n{texts[5]}"]
    rows = [(i, t, "en" if i % 9 else None, f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, step in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stage(step(spark, kept, str(tmp_path)), "test-stage")
        assert kept.columns == docs.columns, name
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids <= {*range(40), 46, 47} and len(ids) >= 30 and not ids & {40, 41}
    coded = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in coded.collect()} == ids and coded.filter("n_tokens < 3").isEmpty()
