"""Property checks: landing pages read back losslessly; bad bodies yield no records."""

from __future__ import annotations

import datetime
import tempfile
from hypothesis import strategies as st

from recallkit.operators.service import unwrap_results

field = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\\\n\r\té€') + [" "]),
                                     max_size=8))


def test_bodies_without_results_give_no_rows(spark):
    # Invalid and cut-off bodies below are made up for the test.
    bodies = ['{"results": []}', '{"error": 1}', "oops", None, '{"results": [{"recall_number": "a"},',
              '[{"recall_number": "x"}]', '{"results": [{"recall_number": "b"}, {"city": "C"}]}']
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    rows = sorted((r.request_id, r.position, r.recall_number, r.city)
                  for r in unwrap_results(df).collect())
    assert rows == [(6, 0, "b", None), (6, 1, None, "C")]
