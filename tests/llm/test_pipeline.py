"""The stages in turn over made-up documents."""

from __future__ import annotations

from corpus_pipeline import STAGES
from minery.llm.tables import materialize


def test_stages_hand_on_documents(spark, docs, no_docs):
    columns, ids = docs.columns, {r.doc_id for r in docs.collect()}
    for start in (docs, no_docs):
        now = start
        for name, stage in STAGES:
            now = materialize(stage(spark, now, ""), "stage")
            if name != STAGES[-1][0]:
                assert now.columns == columns
        rows = now.collect()
        assert all(r.intact and r.n_tokens == len(r.ids) for r in rows) and {r.doc_id for r in rows} <= ids
        assert bool(rows) == (start is docs)
