"""Removal of lines that repeat across documents, such as menus and notices.

A line counts by its key: without white space at its ends, A-Z in lower case.
Digests of the keys are dealt out by range and sorted by document and position, so
the first occurrence of a key comes first. A key that fills many rows is spread over
several ranges, each of which sees some of its documents whole; their few findings
are put together afterwards. Texts don't travel: the result says per document at
which line numbers keeping ends or begins again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelens.llm.exact_dedup import ascii_lower
from pagelens.session import materialize, run_dir

WHITE_SPACE = " \t\n\x0b\f\r"
# A range of rows holds about one in so many of a task's rows of one key.
RANGES_PER_TASK = 4

# The same result as SQL, with a digest of the text that stays.
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
    SELECT k.*, r.key IS NOT NULL AND k.doc_id != r.keeper AS dropped FROM keyed k LEFT JOIN repeated r USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def _version(text: F.Column) -> F.Column:
    """Tells texts apart that share a doc_id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, version, position, digest) of the lines whose key is long enough."""
    keys = F.split(ascii_lower(F.col("text")), "\n", -1)
    lines = docs.select(F.col("doc_id").cast("bigint"), _version(F.col("text")).alias("version"), F.posexplode(keys))
    key = F.btrim("col", F.lit(WHITE_SPACE))
    lines = lines.select("doc_id", "version", F.col("pos").alias("position"), key.alias("key"))
    return lines.where(F.char_length("key") >= min_chars).withColumn("digest", F.unhex(F.md5("key"))).drop("key")


def _ranged(lines: DataFrame) -> DataFrame:
    """The lines in ranges of (digest, share), where only frequent keys have several
    shares. A document's lines of one key are in one share.

    Keys are counted in groups. Few groups can hold more than their part of all rows,
    at most RANGES_PER_TASK for each task, so their list is small at any size.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = max(1, lines.count() // (RANGES_PER_TASK * tasks))
    group = F.pmod(F.xxhash64("digest"), F.lit(64 * tasks))
    crowded = lines.groupBy(group.alias("group")).count().where(F.col("count") > most)
    crowded = crowded.select("group", F.ceil(F.col("count") / most).alias("shares"))
    dealt = lines.withColumn("group", group).join(F.broadcast(crowded), "group", "left").drop("group")
    dealt = dealt.withColumn("shares", F.coalesce("shares", F.lit(1)))
    dealt = dealt.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.col("shares")))
    return dealt.repartitionByRange(tasks, "digest", "share")


def repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Where documents lose lines that at least ``min_docs`` documents hold.

    Keys of at least ``min_chars`` characters count. The document with the largest
    doc_id keeps all its lines of a key, the others lose theirs. Returns one row per
    text that loses a line: doc_id, version (a hash of the text) and ``flips``, a
    bitmap of the lines in compressed form: the ascending line numbers, from 0, at
    which dropping begins, ends, begins again and so on.

    Null counts as an empty text. Rows that share a doc_id are one document, and so
    are all rows without one, which come before all others; each of their texts gets
    its own result, and rows repeated whole share one.
    """
    folder = run_dir(docs.sparkSession, "repeated_lines")
    lines = materialize(_long_lines(docs, min_chars), f"{folder}/lines")
    key = Window.partitionBy("digest", "share")
    in_order = key.orderBy(F.desc("doc_id"), "position")
    same_document = (F.row_number().over(in_order) > 1) & F.lag("doc_id").over(in_order).eqNullSafe(F.col("doc_id"))
    found = (
        _ranged(lines)
        .withColumn("first", (~same_document).cast("int"))
        .withColumn("documents", F.sum("first").over(key))
        .withColumn("keeper", F.max("doc_id").over(key))
    )
    elsewhere = ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    repeated = (F.col("documents") >= min_docs) & elsewhere
    found = materialize(found.where((F.col("shares") > 1) | repeated).drop("first"), f"{folder}/found")

    shared = found.where("shares > 1")
    totals = shared.groupBy("digest", "shares", "share").agg(F.max("documents").alias("documents"), F.max("keeper").alias("keeper"))
    totals = totals.groupBy("digest", "shares").agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))
    totals = totals.where(F.col("documents") >= min_docs)
    totals = totals.select("digest", "keeper", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    columns = ["doc_id", "version", "position"]
    dropped = shared.drop("keeper").join(totals, ["digest", "share"]).where(elsewhere).select(columns)
    dropped = dropped.unionByName(found.where("shares = 1").select(columns))

    at = dropped.groupBy("doc_id", "version").agg(F.collect_set("position").alias("at"))
    then = F.transform("at", lambda i: i + 1)
    flips = F.array_union(F.array_except("at", then), F.array_except(then, "at"))
    return at.select("doc_id", "version", F.sort_array(flips).alias("flips"))


def without_lines(docs: DataFrame, flips: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` found in them.

    Returns for every row: doc_id, text (null becomes empty), n_lines before and
    n_dropped.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("version", _version(F.col("text")))
    listed = flips.select(F.col("doc_id").alias("listed_id"), F.col("version").alias("listed_version"), "flips")
    same = F.col("doc_id").eqNullSafe(F.col("listed_id")) & (F.col("version") == F.col("listed_version"))
    both = texts.join(listed, same, "left").select("doc_id", "text", "flips", F.split("text", "\n", -1).alias("lines"))

    def kept(i: F.Column) -> F.Column:
        """The lines between the end of a dropped stretch and the start of the next."""
        start = F.coalesce(F.get("flips", 2 * i - 1), F.lit(0))
        end = F.coalesce(F.get("flips", 2 * i), F.size("lines"))
        return F.slice("lines", start + 1, end - start)

    stretches = F.sequence(F.lit(0), (F.size("flips") / 2).cast("int"))
    left = F.array_join(F.flatten(F.transform(stretches, kept)), "\n")
    signed = F.transform("flips", lambda at, i: F.when(i % 2 == 0, -at).otherwise(at))
    n_dropped = F.aggregate(signed, F.lit(0).cast("bigint"), lambda total, at: total + at)
    return both.select(
        "doc_id",
        F.when(F.col("flips").isNull(), F.col("text")).otherwise(left).alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).alias("n_dropped"),
    )
