"""The corpus pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline
from burstwatch.sources.tables import read_table
from burstwatch.workspace import save_table


def test_every_stage_keeps_the_columns_and_takes_odd_rows(spark, odd):
    docs = read_table(spark, odd, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = save_table(stage(spark, docs, odd), "test-stage")
        counts.append(docs.count())
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert counts[0] > counts[1] > counts[2] > counts[3] > counts[4] == counts[5] > 0
