"""Find lines that a corpus has already shown, up to one changed character.

Lines that differ by one inserted, deleted or replaced character agree on their
first or on their last half.  Halves that only one line has are set aside, which
ends the matter for most lines.  For the others every way to delete one character
from the rest is emitted as a hashed key, and lines that meet in a key are compared.
A long rest is halved further first, so a key hashes a short stretch and the work for
a line grows with its length, not with the square of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.session import table, work_root

# In shorter lines one character is often what they say, as in "Step 1" and "Step 2".
LEAST_CHARS = 20
# Characters in which variants of a line are formed.
STRETCH = 64
PLACE = ["doc_id", "line_no"]
# What a key tells of a line: one character replaced, the whole line, one character deleted.
REPLACED, WHOLE, DELETED = 0, 1, 2


def _numbered_lines(text: Column) -> Column:
    """Lines of a text; null gives none."""
    return F.coalesce(F.split(text, "\n"), F.array().cast("array<string>"))


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _half(line: Column, side: str, size: Column) -> Column:
    """Hash of the first or last ``size`` characters of a line."""
    shared = F.substring(line, F.lit(1), size) if side == "first" else F.right(line, size)
    return F.xxhash64(F.lit(side), size, shared)


def _halves(line: Column, chars: Column) -> Column:
    """The halves by which lines at most one character longer or shorter can meet this one."""
    sizes = [F.floor(chars / 2).cast("int"), F.floor((chars - 1) / 2).cast("int")]
    return F.array_distinct(F.array(*[
        F.struct(_half(line, side, size).alias("half"), F.lit(side).alias("side"), size.alias("size"))
        for side in ("first", "last") for size in sizes]))


def _stretches(key: Column, rest: Column, longer: int) -> Column:
    """Cut what two lines may differ in down to stretches of at most about ``STRETCH`` characters.

    One edit leaves the first or the last half of ``rest`` as it is, so each step hashes
    one half into the key and goes on with the other, both ways round.  ``longer`` is 1
    if the line has one character more than its partner: both must cut at the same sizes.
    """
    def cut(part: Column) -> Column:
        chars = F.char_length(part["rest"])
        size = F.floor((chars - longer) / 2).cast("int")
        return F.array(
            F.struct(F.xxhash64(part["key"], F.lit("first"), F.substring(part["rest"], F.lit(1), size)).alias("key"),
                     F.substring(part["rest"], size + 1, chars).alias("rest")),
            F.struct(F.xxhash64(part["key"], F.lit("last"), F.right(part["rest"], size)).alias("key"),
                     F.substring(part["rest"], F.lit(1), chars - size).alias("rest")))

    shorter = F.greatest(F.char_length(rest) - longer, F.lit(1))
    cuts = F.greatest(F.ceil(F.log2(shorter / STRETCH)), F.lit(0)).cast("int")
    return F.aggregate(F.array_repeat(F.lit(0), cuts), F.array(F.struct(key.alias("key"), rest.alias("rest"))),
                       lambda parts, _: F.flatten(F.transform(parts, cut)))


def _variants(line: Column, half: Column, side: Column, size: Column) -> Column:
    """Keys of a line whose given half is shared: the whole rest, and the rest without each character."""
    chars = F.char_length(line)
    rest = F.when(side == "first", F.substring(line, size + 1, chars)).otherwise(F.substring(line, F.lit(1), chars - size))

    def key(part: Column, at: Column, left: Column, role: int) -> Column:
        return F.struct(F.xxhash64(part["key"], at, left).alias("key"), F.lit(role).alias("role"))

    def without(role: int):
        def each(part: Column) -> Column:
            text, length = part["rest"], F.char_length(part["rest"])
            return F.transform(F.sequence(F.lit(1), length), lambda i: key(
                part, i if role == REPLACED else F.lit(-1),
                F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length)), role))
        return each

    def same_or_replaced(part: Column) -> Column:
        return F.concat(F.array(key(part, F.lit(-1), part["rest"], WHOLE)), without(REPLACED)(part))

    none = F.array().cast("array<struct<key:bigint,role:int>>")
    return F.concat(
        F.when(size == F.floor(chars / 2), F.flatten(F.transform(_stretches(half, rest, 0), same_or_replaced)))
        .otherwise(none),
        F.when(size == F.floor((chars - 1) / 2), F.flatten(F.transform(_stretches(half, rest, 1), without(DELETED))))
        .otherwise(none))


def _one_edit_apart(one: Column, other: Column) -> Column:
    """Whether two different lines differ in one inserted, deleted or replaced character.

    Finds their common beginning in ever smaller leaps, then compares what follows the edit.
    """
    sizes = F.char_length(one), F.char_length(other)
    leaps = F.array(*[F.lit(1 << k) for k in range(30, -1, -1)])
    shared = F.aggregate(leaps, F.lit(0), lambda at, leap: F.when(
        (at + leap <= F.least(*sizes)) & (F.substring(one, at + 1, leap) == F.substring(other, at + 1, leap)),
        at + leap).otherwise(at))
    longer = sizes[0] - sizes[1]

    def rest_equal(at: Column) -> Column:
        return (F.substring(one, at + F.when(longer >= 0, 2).otherwise(1), sizes[0])
                == F.substring(other, at + F.when(longer <= 0, 2).otherwise(1), sizes[1]))
    return longer.between(-1, 1) & F.exists(F.array(shared), rest_equal)


def _first_places(docs: DataFrame, least_chars: int) -> DataFrame:
    """Every different line once: where it comes first, and its halves unless it is short."""
    line = F.col("line")
    rows = docs.select("doc_id", F.posexplode(_numbered_lines(F.col("text"))).alias("line_no", "line")).filter(
        _has_word(line))
    chars = F.char_length(line)
    return (rows.groupBy(F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
            .agg(F.min(F.struct(*PLACE)).alias("place"),
                 F.min(F.when(chars >= least_chars, _halves(line, chars))).alias("halves"))
            .select("place.*", "halves"))


def _nearly_repeated(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """Places of lines of which a line one character different comes earlier."""
    halves = firsts.select(*PLACE, F.explode("halves").alias("h")).select(*PLACE, "h.*")
    met = halves.groupBy("half").count().filter("count > 1").select("half")
    wanted = (halves.join(met, "half").groupBy("doc_id")
              .agg(F.collect_list(F.struct("line_no", "half", "side", "size")).alias("wanted")))
    lines = (docs.select(F.col("doc_id").alias("_id"), _numbered_lines(F.col("text")).alias("lines"))
             .join(wanted, F.col("_id").eqNullSafe(F.col("doc_id")))
             .select("doc_id", "lines", F.explode("wanted").alias("w"))
             .select("doc_id", "w.*", F.element_at("lines", F.col("w.line_no") + 1).alias("line")).checkpoint())
    keys = lines.select(*PLACE, F.explode(_variants(*map(F.col, ("line", "half", "side", "size")))).alias("v")).select(
        F.struct(*PLACE).alias("place"), "v.*")
    # Different lines under one key differ in one character at most, so groups stay small.
    group = Window.partitionBy("key")
    first = {role: F.min(F.when(F.col("role") == role, F.col("place"))).over(group)
             for role in (REPLACED, WHOLE, DELETED)}
    earlier = (F.when(F.col("role") == REPLACED, first[REPLACED])
               .when(F.col("role") == WHOLE, first[DELETED]).otherwise(first[WHOLE]))
    pairs = keys.withColumn("earlier", earlier).filter("earlier < place").select("place", "earlier").distinct()
    texts = lines.select(F.struct(*PLACE).alias("place"), "line").dropDuplicates(["place"])
    return (pairs.join(texts, "place").join(texts.select(F.col("place").alias("earlier"), F.col("line").alias("other")), "earlier")
            .filter(_one_edit_apart(F.col("line"), F.col("other"))).select("place.*").distinct())


def repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Which lines of each document came earlier, in it or in a document with a smaller id.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Lines end at line feeds; blank ones are never counted nor removed.  A line is
    repeated if an equal line comes earlier or, from ``least_chars`` characters on, one that
    differs by a single inserted, deleted or replaced character, whether or not that
    one is repeated itself.  Returns ``doc_id``, ``n_lines`` and ``removed``, the
    numbers of the repeated lines from 0.  Null and blank texts have no lines.
    """
    work_root(docs.sparkSession)
    firsts = _first_places(docs, least_chars).checkpoint()
    new = firsts.select(*PLACE).join(_nearly_repeated(docs, firsts), PLACE, "left_anti")
    kept = new.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("line_no").alias("kept"))
    numbers = F.filter(F.transform(_numbered_lines(F.col("text")), lambda line, i: F.when(_has_word(line), i)),
                       lambda i: i.isNotNull())
    return (docs.select("doc_id", numbers.alias("lines")).join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                    F.array_except("lines", F.coalesce("kept", F.array().cast("array<int>"))).alias("removed")))


def drop_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs``, all columns, with the repeated lines taken out of ``text``."""
    removed = repeated_lines(docs, least_chars).filter(F.size("removed") > 0).select(F.col("doc_id").alias("_id"), "removed")
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return (docs.join(removed, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns]))


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that the corpus has shown before."""
    found = repeated_lines(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")
