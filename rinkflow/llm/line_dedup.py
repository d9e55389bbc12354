"""Removes lines that repeat an earlier line, word for word or but for one word.

Two lines within one edit (a word added, dropped or replaced) become equal
when the right word is taken out of one or both. So each line sends a hashed
key for every such variant; lines with equal keys meet; the edit distance is
verified on their words. A key keeps only its earliest line, so a line that a
third of all documents share costs one row, not a pair for each two of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rinkflow.llm.blocks import stored
from rinkflow.session import configure

#: In lines with fewer words, a changed word says more, so less of it may differ.
LEAST_WORDS = 9
#: Such a line may differ in one part of so many, by characters.
SHORT_PARTS = 4
#: Stands for the place of the word left out where a variant is the whole line.
WHOLE = -1


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: where it stands, the line, and its hash."""
    return (
        docs.select("place", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .select(F.struct("place.doc_id", "pos", "place.text_hash").alias("at"), F.trim("line").alias("line"))
        .where("line != ''")
        .withColumn("hash", F.xxhash64("line"))
    )


def _distinct(lines: DataFrame) -> DataFrame:
    """One row per distinct line: hash, where it first stands, whether it is short, and hashes of its ends if it isn't much so.

    One edit leaves the first or the last m words of a line alone, if it has
    over 2 m. So lines one edit apart share such an end, with m the greatest
    power of two that the shorter line allows. The longer one may have the
    next power; it gives the ends for both.
    """
    words = F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1
    power = lambda n: F.pow(F.lit(2), F.floor(F.log2((n - 1) / 2))).cast("int")
    line = lines.select("hash", "at", "line", words.alias("words")).withColumn("ends", F.array(power(F.col("words")), power(F.greatest(F.col("words") - 1, F.lit(3)))))
    hashed = "transform(array_distinct(ends), m -> array(xxhash64(substring_index(line, ' ', m), m), xxhash64(substring_index(line, ' ', -m), -m)))"
    ends = F.when(F.col("words") >= LEAST_WORDS - 1, F.flatten(F.expr(hashed)))
    short = (F.col("words") < LEAST_WORDS).alias("short")
    return line.select("hash", "at", ends.alias("ends"), short).groupBy("hash").agg(
        F.min("at").alias("first"), F.any_value("ends").alias("ends"), F.any_value("short").alias("short")
    )


def _common(a: Column, b: Column) -> Column:
    """How many words two word lists share from the start."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(a)).cast("int")


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether one word added, dropped or replaced turns one word list into the other."""
    kept = _common(a, b) + _common(F.reverse(a), F.reverse(b))
    return kept >= F.greatest(F.size(a), F.size(b)) - 1


def _variants(texts: DataFrame) -> DataFrame:
    """(key, i, hash): each line of ``texts`` without its word i, and whole with i = WHOLE.

    A variant's key is the exclusive or of its words' hashes, each taken with
    its place, so running values give all variants of a line in one pass.

    A short line leaves out a word, or the rest of it after a beginning or
    before an end, only where that is a small part of the line. So all lines
    that share a key are repeats of its earliest one, and no pair is missed.
    """
    line = Window.partitionBy("hash")
    so_far = line.orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    most = F.floor(F.length(F.array_join("words", " ")) / SHORT_PARTS).cast("int")
    most = F.when(F.size("words") < LEAST_WORDS, most).alias("most")
    pieces = F.expr("""
        if(most is null, array(0L), concat(if(length(word) <= most, array(0L), array()), flatten(transform(
            if(word = '', array(), sequence(greatest(length(word) - most, 1), length(word))),
            n -> array(xxhash64(left(word, n), i, 'start'), xxhash64(right(word, n), i, 'end'))))))
    """).alias("pieces")
    word = texts.select("hash", most, F.posexplode("words").alias("i", "word")).select(
        "hash", "i", F.xxhash64("word", "i").alias("here"), F.xxhash64("word", F.col("i") - 1).alias("moved"), pieces
    )
    before = F.bit_xor("here").over(so_far).bitwiseXOR(F.col("here"))
    after = F.bit_xor("moved").over(line).bitwiseXOR(F.bit_xor("moved").over(so_far))
    keyed = word.select("hash", "i", "pieces", before.bitwiseXOR(after).alias("rest"), F.bit_xor("here").over(line).alias("all"))
    without = F.transform("pieces", lambda piece: F.struct(F.col("rest").bitwiseXOR(piece).alias("key"), F.col("i").alias("i")))
    whole = F.when(F.col("i") == 0, F.struct(F.col("all").alias("key"), F.lit(WHOLE).alias("i")))
    return keyed.select("hash", F.explode(F.concat(without, F.array(whole))).alias("v")).where("v is not null").select("v.*", "hash")


def _near_repeats(distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """Hashes of the distinct lines that are one edit from an earlier one; ``docs`` has place and text.

    A line matches another's variant when that one has a word more, and two
    variants without the same place match when that word was replaced. Most
    keys belong to one line only, so they are counted before anything else is
    sent along with them.
    """
    by_end = distinct.select("hash", F.explode("ends").alias("end"))
    shared = by_end.groupBy("end").count().where("count > 1")
    candidates = by_end.join(shared, "end", "left_semi").select("hash").union(distinct.where("short").select("hash")).distinct()
    firsts = distinct.join(candidates, "hash", "left_semi").select(
        F.struct("first.doc_id", "first.text_hash").alias("place"), F.struct("first.doc_id", "first.pos").alias("first"), "hash"
    )
    line = F.trim(F.element_at(F.split("text", "\n"), F.col("first.pos") + 1))
    texts = docs.join(firsts, "place").select("hash", "first", F.split(line, " ").alias("words")).dropDuplicates(["hash"])
    texts = stored(texts, "candidate-lines")

    variants = _variants(texts)
    met = variants.join(variants.groupBy("key").count().where("count > 1"), "key", "left_semi")
    met = stored(met.join(texts.select("hash", F.struct("first", "hash").alias("mine")), "hash").select("key", "i", "mine"), "equal-variants")
    is_whole = F.col("i") == WHOLE
    by_place = met.groupBy("key", "i").agg(F.min("mine").alias("replaced"))
    by_key = by_place.groupBy("key").agg(
        F.min(F.when(is_whole, F.col("replaced"))).alias("whole"), F.min(F.when(~is_whole, F.col("replaced"))).alias("without")
    )
    partners = F.array("replaced", F.when(is_whole, F.col("without")).otherwise(F.col("whole")))
    pairs = (
        met.join(by_place, ["key", "i"]).join(by_key, "key").select("mine", F.explode(partners).alias("other"))
        .where("other.first < mine.first").select("mine.hash", F.col("other.hash").alias("earlier")).distinct()
    )
    words = texts.select("hash", "words")
    return (
        pairs.join(words, "hash").join(words.toDF("earlier", "earlier_words"), "earlier")
        .where(within_one_edit(F.col("words"), F.col("earlier_words"))).select("hash").distinct()
    )


def dedup_lines(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with repeated lines taken out of ``text``.

    A line goes if an earlier one has the same words or differs by one. If the
    longer of the two has under LEAST_WORDS words, the differing words, apart
    from a common beginning or end, must also be at most one in SHORT_PARTS of
    their lines' characters. Earlier means a smaller doc_id (NULL first),
    then a higher place in the text. Words are what single spaces separate; spaces
    around a line don't count; blank lines stay. Rows repeated whole count as one document and are cut
    alike. A text whose lines all repeat becomes empty; NULL stays NULL.
    """
    configure(docs.sparkSession)
    place = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("place")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    keyed = docs.select(place, "text", *([F.struct(*others).alias("others")] if others else []))
    lines = _lines(keyed)
    distinct = stored(_distinct(lines), "distinct-lines")
    near = _near_repeats(distinct, keyed.select("place", "text")).withColumn("near", F.lit(True))
    judged = distinct.select("hash", "first").join(near, "hash", "left")
    repeats = (
        lines.select("hash", "at").join(judged, "hash").where("near or at > first")
        .groupBy(F.struct("at.doc_id", "at.text_hash").alias("place")).agg(F.collect_set("at.pos").alias("gone"))
    )
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    columns = {
        "doc_id": F.col("place.doc_id"), "text": F.when(F.col("gone").isNull(), F.col("text")).otherwise(left),
        **{c: F.col("others").getField(c) for c in others},
    }
    return keyed.join(repeats, "place", "left").select(*(columns[c].alias(c) for c in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that repeat an earlier line of the corpus."""
    return dedup_lines(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
