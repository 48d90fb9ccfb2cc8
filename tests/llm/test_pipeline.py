"""The stages run one after the other, on ordinary and on odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from marquee.session import fresh_dir
from tests.llm.conftest import sentence, table


def test_stages(spark, odd, empty):
    rng = random.Random(1)
    texts = [sentence(rng, 80, "ka lo mi tu re") for _ in range(60)]
    for docs in (table(spark, texts + texts[:10], 100).union(odd), empty):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES, start=1):
            out = fresh_dir(spark, "test-stage")
            stage(spark, docs, "").write.parquet(out)
            columns, docs = docs.columns, spark.read.parquet(out)
            assert number == len(corpus_pipeline.STAGES) or docs.columns == columns
            if number == 2:
                assert docs.where("doc_id BETWEEN 160 AND 169").isEmpty()
