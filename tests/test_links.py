"""Links between tables, against a count over all pairs of columns, and between the sheets of a workbook."""

from __future__ import annotations

import random
from collections import Counter

from sondeo.operators.links import column_links


def test_links_equal_a_count_over_all_pairs_of_columns(spark):
    draw = random.Random(3)
    rows = [(draw.randint(1, 2), draw.choice("xyz"), draw.randint(0, 2), draw.choice(["a", "b", "c", "d", "e", "f", "", None])) for _ in range(60)]
    rows += [(1, "x", 9, "a")] * 500 + [(1, "y", 8, "only here")]
    kind = lambda column: "date" if column == 2 else "text"
    columns: dict[tuple, Counter] = {}
    for group, table, column, value in rows:
        if value:
            columns.setdefault((group, table, column), Counter())[value] += 1
    expected = {}
    for (g, ta, ca), a in columns.items():
        for (h, tb, cb), b in columns.items():
            both = len(a.keys() & b.keys())
            if g == h and ta < tb and kind(ca) == kind(cb) and both:
                expected[g, ta, ca, tb, cb] = both, both / len(a), both / len(b), max(a.values()) == 1, max(b.values()) == 1
    values = spark.createDataFrame([(g, t, c, kind(c), v) for g, t, c, v in rows], "group long, table string, column int, kind string, value string")
    found = {(r.group, r.table_a, r.column_a, r.table_b, r.column_b): (r.shared, r.share_a, r.share_b, r.unique_a, r.unique_b)
             for r in column_links(values).collect()}
    assert found == expected and len(found) > 5
    assert column_links(values.limit(0)).count() == 0
