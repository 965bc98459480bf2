"""Delete runs of lines that occurred before, found by winnowing over line hashes.

Every line starts a gram: the lines from it on that hold ``GRAM_WORDS`` words.
Of the grams that start within ``WINDOW_WORDS`` words of each other the one
with the smallest hash is a fingerprint, so every repeated run of
``GRAM_WORDS + WINDOW_WORDS`` words or more holds a fingerprint in each of its
copies. A fingerprint is compared with its first occurrence, which gives at most
one match for each fingerprint however often a passage repeats. The match is
extended both ways over equal lines, and the later copy is deleted. Where the
first occurrence goes on differently, a hash of all lines from the fingerprint
to each further one finds the earlier copies that go on alike.

A line counts as at most ``GRAM_WORDS`` words. That changes no gram, and keeps
the fingerprints of a run and its last lines within reach of each other however
long its lines are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.scratch import passing_tables, saved

GRAM_WORDS = 40
WINDOW_WORDS = 10
# Fingerprints of a longer run are closer to each other than this, so one match need not reach further.
REACH_WORDS = GRAM_WORDS + WINDOW_WORDS


def equal_lines(left: Column, right: Column) -> Column:
    """The leading elements of ``left`` whose lines equal those of ``right``."""
    same = F.zip_with(left, right, lambda x, y: F.coalesce(x["line"] == y["line"], F.lit(False)))
    first_other = F.array_position(same, F.lit(False))
    return F.slice(left, F.lit(1), F.when(first_other == 0, F.size(left)).otherwise(first_other - 1).cast("int"))


def fingerprints(docs: DataFrame) -> DataFrame:
    """The fingerprints of documents given as ``doc``, ``copy`` and ``text``, with the lines around each."""
    lines = (docs.select("doc", "copy", F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .withColumn("line", F.trim(F.regexp_replace("line", "[\t\r]", " "))).filter("line <> ''")
             .select("doc", "copy", "at", F.xxhash64("line").alias("line"),
                     F.least(F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1, F.lit(GRAM_WORDS))
                     .cast("long").alias("words"))
             .distinct())
    document = Window.partitionBy("doc", "copy")
    placed = lines.withColumn("start", F.sum("words").over(document.orderBy("at")) - F.col("words"))
    by_word = document.orderBy("start")
    gram = by_word.rangeBetween(0, GRAM_WORDS - 1)
    line = F.struct("line", "at")
    grams = placed.select(
        "doc", "copy", "at", "start",
        F.when(F.sum("words").over(gram) >= GRAM_WORDS, F.xxhash64(F.collect_list("line").over(gram))).alias("gram"),
        F.collect_list(line).over(by_word.rangeBetween(0, GRAM_WORDS + REACH_WORDS)).alias("ahead"),
        F.reverse(F.collect_list(line).over(by_word.rangeBetween(-REACH_WORDS, -1))).alias("behind"))
    least = F.min(F.struct("gram", "at", "ahead", "behind")).over(by_word.rangeBetween(0, WINDOW_WORDS - 1))
    return (grams.filter("gram IS NOT NULL").select("doc", "copy", least.alias("found"))
            .select("doc", "copy", "found.*").dropDuplicates(["doc", "copy", "at"]))


def compared_lines(repeated: DataFrame) -> DataFrame:
    """The lines (``at``) around each later fingerprint (``mark``) that can be in a repeated run.

    ``path`` is null for lines that go on as the fingerprint's ``first``
    occurrence does, and for others a hash of all lines from the fingerprint on.
    """
    sides = F.array(*(F.struct(F.lit(side).alias("side"), F.col(side).alias("own"), F.col(f"first.{side}").alias("other"))
                      for side in ("ahead", "behind")))
    lines = (repeated.select("doc", "copy", F.col("at").alias("mark"), "gram", "n", F.explode(sides).alias("s"))
             .select("doc", "copy", "mark", "gram", "n", "s.side", "s.own",
                     F.size(equal_lines(F.col("s.own"), F.col("s.other"))).alias("same"))
             .select("*", F.posexplode("own").alias("place", "line")))
    path = F.xxhash64("gram", "side", F.slice(F.col("own.line"), F.lit(1), F.col("place") + 1))
    # Of two occurrences the later has no other to go on alike with.
    return lines.filter("place < same OR n > 2").select(
        "doc", "copy", "mark", F.col("line.at").alias("at"), F.when(F.col("place") >= F.col("same"), path).alias("path"))


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every later copy of a repeated run of lines cut out of ``text``, and ``removed_lines``.

    Runs of at least ``GRAM_WORDS + WINDOW_WORDS`` words are always found, runs
    of fewer than ``GRAM_WORDS`` never. Copies are ordered by document id (null
    first), then by place in the text; the first stays. Blank lines and white
    space around lines are ignored. Rows that repeat in id and text are one
    document and change alike. Null and empty texts stay as they are.
    """
    docs = docs.drop("removed_lines")
    keyed = docs.withColumn("_copy", F.xxhash64(text))
    with passing_tables() as passing:
        marks = passing(fingerprints(keyed.select(F.col(id_column).alias("doc"), F.col("_copy").alias("copy"),
                                                  F.col(text).alias("text"))), "fingerprints")
        place = F.struct("doc", "copy", "at")
        firsts = (marks.groupBy("gram").agg(F.min(F.struct("doc", "copy", "at", "ahead", "behind")).alias("first"),
                                            F.count("*").alias("n")).filter("n > 1"))
        repeated = marks.join(firsts, "gram").filter(place != F.struct("first.doc", "first.copy", "first.at"))
        found = saved(compared_lines(repeated), "compared-lines")
    mark = F.struct("doc", "copy", "mark")
    first_paths = (found.filter("path IS NOT NULL").groupBy("path").agg(F.min(mark).alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").drop("n"))
    alike = found.join(first_paths, "path").filter(mark != F.col("first"))
    cut = (found.filter("path IS NULL").select("doc", "copy", "at").union(alike.select("doc", "copy", "at"))
           .groupBy(F.col("doc").alias("_doc"), "copy").agg(F.collect_set("at").alias("_cut")))
    joined = keyed.join(cut, keyed[id_column].eqNullSafe(cut["_doc"]) & (keyed["_copy"] == cut["copy"]), "left")
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_cut")
    rest = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    return joined.select(*(F.when(F.col("_cut").isNull(), F.col(text)).otherwise(rest).alias(c) if c == text else keyed[c]
                           for c in docs.columns), F.coalesce(F.size("_cut"), F.lit(0)).alias("removed_lines"))
