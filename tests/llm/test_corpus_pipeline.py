"""The corpus pipeline on the small tables, stage by stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from gridcast.llm.storage import stored, table


@pytest.mark.parametrize("folder", ["odd"])
def test_stages(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    docs = table(spark, root, "documents")
    columns, counts = docs.columns, [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stored(stage(spark, docs, root), f"stage-{i}")
        counts.append(docs.count())
        if name == "source mix":
            assert docs.columns == [*columns, "shard", "rank"]
            mixed = [r.doc_id for r in docs.orderBy("shard", "rank").collect()]
        else:
            assert name == "token file" or docs.columns == columns
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.8 * counts[0] and counts[4] == counts[5]
    assert [r.doc_id for r in docs.orderBy("start").collect()] == mixed != sorted(mixed, key=lambda i: (i is not None, i))
    assert docs.agg({"start": "min"}).first()[0] == 0
