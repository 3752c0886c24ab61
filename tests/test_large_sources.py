"""What one task or Spark's driver holds while a large source or matrix is worked on."""

from __future__ import annotations

import json

from cellframe.operators import compress


def test_keys_of_ranges_stay_short(spark):
    long = list(range(5000))
    rows = [("A", long), ("A", [*long, 5001]), ("A", [0]), ("B", []), ("B", [7])]
    found = compress.in_ranges(spark.createDataFrame(rows, "id string, idx array<int>"))
    plan = json.loads(found._jdf.queryExecution().optimizedPlan().toJSON())
    assert "Slice" in json.dumps(plan[0]["partitionExpressions"])
    parts = [sorted((r.id, r.idx) for r in part) for part in found.rdd.glom().collect()]
    assert [row for part in parts for row in part] == sorted(rows)
