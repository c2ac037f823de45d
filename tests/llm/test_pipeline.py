"""The whole corpus pipeline on a table with nulls and repeated rows."""

from collections import defaultdict

import corpus_pipeline


def test_stages_end_in_gapless_sequences(spark, odd):
    rows = corpus_pipeline.run(spark, odd).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048
    assert len({r.doc_id for r in rows}) > 500
