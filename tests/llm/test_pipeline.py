import os
import random
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_take_effect(spark, as_folder):
    # Made-up corpus: every tenth text has an insult, every seventh is too short, the last hundred are copies.
    rng = random.Random(13)
    word = lambda: "".join(rng.choice("abcdefghijklm") for _ in range(6))
    text = lambda i: " ".join([word() for _ in range(4 if i % 7 == 0 else 60)] + ["grobnik"] * (i % 10 == 0))
    rows = [(i, text(i), "en", f"s{i % 3}") for i in range(300)]
    rows += [(1000 + i, rows[11][1], "en", "s0") for i in range(100)] + [(2000, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    as_folder(spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(200)], "doc_id long, toxic int"), "labels")
    folder = as_folder(docs)
    got = docs
    for (name, stage), kept in zip(corpus_pipeline.STAGES[:3], (371, 332, 232)):
        got = stage(spark, got, folder)
        assert got.columns == docs.columns and got.count() == kept, name
    result = corpus_pipeline.run(spark, folder).collect()
    texts = {r[0]: r[1] for r in rows}
    assert {r.doc_id for r in result} <= {i for i in range(300) if i % 10 and i % 7}
    assert all(r.decoded == texts[r.doc_id] and len(r.ids) > 0 for r in result)
