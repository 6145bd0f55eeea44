"""Removal of repeated lines, against plain Python. The texts are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagelens.llm import lines

MENU, NOTICE = "Home | About | Contact | Imprint", "\t ÄÖ all rights reserved, as always \r"
TEXTS = [
    f"{MENU}\nfirst\n{NOTICE}\n\n{MENU}",
    f"second\n{MENU.upper()}  \n{NOTICE}",
    f"{MENU}",
    f"third\n{NOTICE}\nlast\n",
    f"{NOTICE.strip()}\n{'x' * 20}\n{'y' * 19}",
    f"{'x' * 20}\n{'y' * 19}",
    f"{'y' * 19}\n{NOTICE.replace('Ä', 'ä')}\n{'x' * 20}",
    None,
    "",
    "\n".join(f"line number {i} of a very long text" for i in range(30_000)) + f"\n{MENU}",
    *[f"{MENU}\n{i}\n\x00{MENU}" for i in range(60)],
]


def _expected(rows):
    lower = {c: c + 32 for c in range(65, 91)}
    split = [(d, [(line, line.strip(" \t\n\x0b\f\r").translate(lower)) for line in (t or "").split("\n")]) for d, t in rows]
    holders = {}
    for d, own in split:
        for _, key in own:
            holders.setdefault(key, set()).add(d)
    # Documents without an id come first.
    last = {k: max(h, key=lambda d: -1 if d is None else d) for k, h in holders.items() if len(k) >= 20 and len(h) >= 3}
    left = [(d, [line for line, key in own if last.get(key, d) == d], len(own)) for d, own in split]
    return Counter((d, "\n".join(own), n, n - len(own)) for d, own, n in left)


@pytest.mark.parametrize("tasks", [1, 8])
def test_repeated_lines(spark, tasks):
    """With eight tasks, frequent lines are spread over several ranges."""
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (3, f"another text\n{MENU}"), (None, TEXTS[0]), (None, f"{MENU}\nno id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("share", F.lit("x")).withColumn("flips", F.lit(1))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        found = lines.repeated_lines(docs)
        assert Counter(map(tuple, lines.without_lines(docs, found).collect())) == _expected(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {r.flips[0] for r in found.where("doc_id = 9").collect()} == {30_000}


def test_no_lines(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert lines.without_lines(docs, lines.repeated_lines(docs)).collect() == []
