"""License notices in texts: MinHash bands retrieve templates, shingles verify them.

Notices too short for shingles are found by what stands around a licence's name: a tag,
the line that it fills, or a verb. Everything here is built from DataFrame functions, so it stays in the JVM.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.llm.notices import VERBS, short_names, wordings
from pagelens.operators.common import fence
from pagelens.session import materialize, run_dir

# Usual one-line notices. ``notices.wordings`` has phrases, file headers and full texts.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

# Words of a window; also of a shingle. Inside a window, pairs of neighbouring
# words are hashed.
WORDS = 5
# A band holds ROWS minima. Windows of Jaccard similarity s share one of the bands
# with probability 1 - (1 - s**ROWS)**BANDS: always if they are equal. A text that
# holds 0.8 of a template's shingles has equal windows, so no such text is missed.
# So many of a template's last windows are looked up that not all can be missing.
BANDS, ROWS = 2, 2
SEEDS = [0x0, 0x5DEECE66D1234567, 0x2545F4914F6CDD1D, 0x1B873593CC9E2D51]


def _shifted(values: str, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values), F.lit(1)))


def _permuted(seed: int) -> Callable[[Column], Column]:
    return lambda h: h.bitwiseXOR(F.lit(seed))


def _key(band: int) -> Callable[[Column, Column], Column]:
    return lambda a, b: F.xxhash64(F.lit(band), a, b)


def banded(texts: DataFrame) -> DataFrame:
    """Adds ``words`` (lower-case runs of letters and digits) and ``bands``: for
    each band an array with the key of every window, by its first word.

    Each step reads an array more than once, so it is fenced off from the one
    before; otherwise the arrays would be built again for each use.
    """
    plain = F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), "[^\\p{L}\\p{N}]+", " ")
    kept = [c for c in texts.columns if c != "text"]
    out = fence(texts.select(*kept, F.split(F.trim(plain), " ").alias("words")))
    out = fence(out.select(*kept, "words", F.zip_with("words", _shifted("words", 1), lambda a, b: F.xxhash64(a, b)).alias("pairs")))
    permuted = [F.transform("pairs", _permuted(s)).alias(f"m{i}") for i, s in enumerate(SEEDS)]
    out = fence(out.select(*kept, "words", *permuted))
    for by in (1, 2):
        minima = [F.zip_with(f"m{i}", _shifted(f"m{i}", by), lambda a, b: F.least(a, b)).alias(f"m{i}") for i in range(len(SEEDS))]
        out = fence(out.select(*kept, "words", *minima))
    bands = [F.zip_with(f"m{ROWS * b}", f"m{ROWS * b + 1}", _key(b)) for b in range(BANDS)]
    return fence(out.select(*kept, "words", F.array(*bands).alias("bands")))


def _shingles(words: Column) -> Column:
    last = F.size(words) - WORDS + 1
    each = F.transform(F.sequence(F.lit(1), last), lambda i: F.concat_ws(" ", F.slice(words, i, WORDS)))
    return F.when(last >= 1, each).otherwise(F.array().cast("array<string>"))


def _templates(spark: SparkSession, texts: list[tuple[str, str]], containment: float) -> DataFrame:
    """(license, length, template, ends, keys, marks) of every wording.

    ``ends`` are its last windows and ``keys`` their bands. ``marks`` has the shingles that each
    similar wording of another licence lacks: versions of a licence differ in few words.
    """
    folder = run_dir(spark, "licenses")
    rows = F.from_json(F.lit(json.dumps([{"license": k, "text": t} for k, t in texts])), "array<struct<license: string, text: string>>")
    cut = banded(spark.range(1).select(F.posexplode(rows).alias("id", "row")).select("id", "row.*"))
    cut = fence(cut.withColumn("template", F.array_distinct(_shingles(F.col("words")))).where(F.size("template") > 0))
    windows = F.size("words") - WORDS + 1
    last = windows - F.ceil(F.size("template") * F.lit(containment) - 1e-9).cast("int") + 1
    keys = F.array_distinct(F.flatten(F.transform("bands", lambda b: F.slice(b, windows - last + 1, last))))
    ends = F.array_distinct(F.slice(_shingles(F.col("words")), windows - last + 1, last))
    cut = cut.select("id", "license", F.size("words").alias("length"), "template", ends.alias("ends"), keys.alias("keys"))
    own = materialize(cut, f"{folder}/wordings")

    one = own.select("id", "license", F.size("template").alias("size"), F.explode("template").alias("shingle"))
    two = one.select(F.col("id").alias("other"), F.col("license").alias("rival"), "shingle")
    pairs = one.join(two, "shingle").where("license != rival").groupBy("id", "other", "size").count()
    similar = pairs.where((F.col("count") >= F.col("size") * containment - 1e-9) & (F.col("count") < F.col("size")))
    rivals = own.select(F.col("id").alias("other"), F.col("template").alias("theirs"))
    lacking = similar.join(own, "id").join(rivals, "other").groupBy("id").agg(F.collect_set(F.array_except("template", "theirs")).alias("marks"))
    marks = F.coalesce("marks", F.array().cast("array<array<string>>")).alias("marks")
    return materialize(own.join(lacking, "id", "left").select("license", "length", "template", "ends", "keys", marks), f"{folder}/templates")


def _stretches(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """The parts of texts that may hold a template: (doc_id, license, template, marks, start, near).

    They are twice as long as the template and start at every half of its length, so
    hits close to each other share them, and the work grows with the length of the text.
    """
    known = [r.key for r in templates.select(F.explode("keys").alias("key")).distinct().collect()]
    is_known = f"key IN ({', '.join(f'{k}L' for k in known) or 'null'})"
    cut = banded(docs.select(F.col("doc_id").cast("bigint"), "text")).where(F.expr(f"exists(flatten(bands), key -> {is_known})"))
    at = F.expr(f"flatten(transform(bands, band -> filter(transform(band, (key, i) -> if({is_known}, i, null)), i -> i IS NOT NULL)))")
    cut = fence(cut.select("doc_id", "words", F.array_distinct(at).alias("at")))
    hits = F.transform("at", lambda i: F.struct(i.alias("at"), F.concat_ws(" ", F.slice("words", i + 1, WORDS)).alias("shingle")))
    cut = fence(cut.select("doc_id", "words", hits.alias("hits")))
    cut = fence(cut.withColumn("found", F.array_distinct("hits.shingle")))

    by_license = templates.groupBy("license").agg(F.array_distinct(F.flatten(F.collect_list("ends"))).alias("all_ends"))
    cut = cut.join(F.broadcast(by_license), F.arrays_overlap("found", "all_ends")).drop("all_ends")
    named = templates.drop("keys").withColumnRenamed("license", "name")
    cut = cut.join(F.broadcast(named), F.expr("license = name AND arrays_overlap(found, ends)"))
    own = F.filter("hits", lambda h: F.array_contains("ends", h.shingle))
    half = F.ceil(F.col("length") / 2).cast("int")
    cut = fence(cut.select("doc_id", "license", "words", "length", "template", "marks", half.alias("half"), own.alias("hits")))
    around = F.transform(
        "hits", lambda h: F.sequence(F.greatest(F.ceil((h.at - 2 * F.col("length")) / F.col("half")), F.lit(0)), F.floor(h.at / F.col("half")))
    )
    cut = cut.withColumn("part", F.explode(F.array_distinct(F.flatten(around))))
    start = (F.col("part") * F.col("half")).cast("int")
    near = F.slice("words", start + 1, 2 * F.col("length") + WORDS)
    cut = fence(cut.select("doc_id", "license", "template", "marks", start.alias("start"), near.alias("near")))
    return fence(cut.withColumn("near", _shingles(F.col("near"))))


# A tag for machines, with one licence or several.
SPDX = r"SPDX-License-Identifier:\s*\(*([A-Za-z0-9.+-]+(?:\)*\s+(?:AND|OR|WITH)\s+\(*[A-Za-z0-9.+-]+)*)"
DENIED = rf"(?i)(\bnot|n['\u2019]t)\s+(?:{'|'.join(VERBS)})\s+under\b"


def _named(docs: DataFrame) -> DataFrame:
    """(doc_id, license, containment, place) of notices by a licence's name or tag."""
    names = short_names()
    longest = sorted(names, key=lambda n: (-len(n), n))
    apart = r"[^\p{L}\p{N}\n]+"
    one_of = lambda some: f"(?:{'|'.join(n.replace(' ', apart) for n in some)})"
    name, title = one_of(longest), one_of([n for n in longest if re.search("licen[sc]e", n)])
    # The name must not go on, as in "GPL-compatible".
    after_verb = rf"\b(?:{'|'.join(VERBS)})\s+under\s+(?:(?:the|an?)\s+)?{name}(?![\p{{L}}\p{{N}}-])"
    other = r"[^\p{L}\p{N}\n]*"
    whole_line = rf"^{other}(?:licen[sc]e\s*[:=]{other}{name}|(?:the\s+)?{title})(?:\s*\([^)\n]*\))?{other}$"
    said = F.regexp_extract_all("text", F.lit(f"(?im){after_verb}|{whole_line}"), 0)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")

    found = fence(texts.select("doc_id", "text", F.explode(F.array_distinct(said)).alias("said")))
    plain = F.trim(F.regexp_replace(F.lower("said"), "[^\\p{L}\\p{N}]+", " "))
    found = found.select("doc_id", "text", "said", F.regexp_extract(plain, rf"\b({'|'.join(longest)})\b", 1).alias("name"))
    known = F.from_json(F.lit(json.dumps(names)), "map<string, string>")
    found = found.select("doc_id", "text", "said", F.element_at(known, F.col("name")).alias("license"))

    tags = fence(texts.select("doc_id", "text", F.explode(F.regexp_extract_all("text", F.lit(SPDX), 1)).alias("said")))
    licences = F.split(F.regexp_replace("said", r"\s+WITH\s+\S+", ""), r"[()\s]+(?:AND|OR)[()\s]+")
    tags = tags.select("doc_id", "text", "said", F.explode(licences).alias("license"))
    tags = tags.withColumn("license", F.regexp_replace("license", r"(?:-only|-or-later|\+)?\.?$", ""))

    before = F.substring("text", F.lit(1), F.instr("text", F.col("said")) - 1)
    place = F.regexp_count(before, F.lit("[\\p{L}\\p{N}]+"))
    return found.unionByName(tags).select("doc_id", "license", F.lit(1.0).alias("containment"), (-place).alias("place"))


def scan(docs: DataFrame, notices: Mapping[str, str] | None = None, containment: float = 0.8) -> DataFrame:
    """Find the licence notices that texts contain.

    Returns one row per doc_id and licence: doc_id, license, containment (the
    share of the notice's five-word shingles found together) and first_word (the
    place of the best match, from 0). Windows at every word of the whole text are
    looked up by their MinHash bands; the stretches around hits are then checked
    exactly. A notice needs half of what sets it apart from each similar notice of
    another licence. Texts without a notice, null and empty ones included, give no
    row. Rows with equal doc_id, or none, are reported together. ``notices`` maps
    names to texts of five words or more, to look for these instead of all known
    wordings; it must fit on the driver.

    Without ``notices``, SPDX tags, lines that hold just a licence's name and names
    after words like "released under" count too. A licence that has versions goes by
    its bare name (``GPL``) if the document gives none. "Not licensed under" is no notice.
    """
    texts = [*NOTICES.items(), *wordings()] if notices is None else [*notices.items()]
    if notices is None:
        # As many words as before, so that places stay.
        docs = docs.select("doc_id", F.regexp_replace("text", DENIED, "$1 not not").alias("text"))
    found = _stretches(docs, _templates(docs.sparkSession, texts, containment))
    found = fence(found.withColumn("shared", F.array_intersect("near", "template")))
    share = F.size("shared") / F.size("template")
    apart = F.forall("marks", lambda m: 2 * F.size(F.array_intersect(m, F.col("shared"))) >= F.size(m))
    first = F.col("start") + F.array_position("near", F.get("shared", F.lit(0))) - 1
    matches = found.where((share >= containment) & apart).select("doc_id", "license", share.alias("containment"), (-first).alias("place"))
    if notices is None:
        matches = matches.unionByName(_named(docs))
    best = matches.groupBy("doc_id", "license").agg(F.max(F.struct("containment", "place")).alias("best"))
    # One entry per licence; a bare name gives way to the same licence with a version.
    own = best.groupBy("doc_id").agg(F.collect_list(F.struct("license", "best")).alias("own"))
    versioned = lambda a: F.exists("own", lambda b: F.startswith(b["license"], F.concat(a["license"], F.lit("-"))))
    kept = own.select("doc_id", F.explode(F.filter("own", lambda a: ~versioned(a))).alias("row"))
    return kept.select(
        "doc_id", "row.license", "row.best.containment", (-F.col("row.best.place")).cast("bigint").alias("first_word")
    )
