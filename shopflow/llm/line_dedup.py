"""Lines repeated across documents, also with one character changed, removed but for the earliest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopflow.session import ensure_checkpoint_dir

#: Characters of a line that are hashed anew for each character left out.
PIECE = 32

#: Words of 64 bits that a broadcast bitmap has at most.
MOST_WORDS = 1 << 20


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20) -> DataFrame:
    """``id_col, line``: lines that an earlier line, equal or one edit away, makes redundant.

    Lines end at ``\\n`` and count from 0. Earlier means a smaller id, then a smaller line
    number. An edit inserts, deletes or replaces one character. A chain of lines, each one
    edit from the next, keeps those that have no earlier neighbour. Lines of fewer than
    ``min_chars`` characters must be equal, as one edit can change what they say. Blank lines
    are never repeated lines, nor are those of documents with a null id. Rows that share an id
    count as one document.

    Each different line is represented by its first occurrence. Leaving out each character in
    turn gives the keys under which lines one edit apart meet. Two such lines also agree in
    their first or second half, and in all but one piece, so characters are left out only in
    pieces around which a line agrees with another. Lines that share a key are not paired:
    each is compared with the earliest.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("doc"), F.posexplode(F.split(text_col, "\n")).alias("line", "text"))
        .where(F.col("text").rlike(r"\S"))
    )
    place = F.struct("doc", "line")
    long_halves = F.when(F.length("text") >= min_chars, _halves(F.col("text")))
    # The digest stands for the whole line, so texts are not moved.
    kinds = (
        lines.select(place.alias("place"), F.unhex(F.md5("text")).alias("digest"), long_halves.alias("halves"))
        .groupBy("digest")
        .agg(F.min("place").alias("first"), F.any_value("halves").alias("halves"), F.count("*").alias("n"))
        .checkpoint()
    )
    halves = kinds.select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half").checkpoint()
    suspects = likely_lines(halves, shared).join(shared, "half").select("first.*").distinct().checkpoint()
    texts = likely_lines(lines, suspects).join(suspects, ["doc", "line"]).select(place.alias("first"), "text").distinct().checkpoint()
    # A kind of line keeps its first place, or none where an earlier neighbour stands for it.
    again = kinds.where("n > 1").select("digest", "first")
    late = (
        _one_edit_earlier(texts)
        .select(F.unhex(F.md5("text")).alias("digest"), F.lit(None).cast(again.schema["first"].dataType).alias("first"))
        .distinct()
        .checkpoint()
    )
    keep = again.join(late.select("digest"), "digest", "left_anti").union(late)
    return (
        lines.select("doc", "line", F.unhex(F.md5("text")).alias("digest"))
        .join(keep, "digest")
        .where(F.col("first").isNull() | (F.col("first") != place))
        .select(F.col("doc").alias(id_col), "line")
        .distinct()
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20) -> DataFrame:
    """The documents with ``repeated_lines`` taken out of their texts, and ``removed_lines``.

    All rows and columns stay; an existing ``removed_lines`` is replaced. A null text stays
    null.
    """
    removed = (
        repeated_lines(docs, id_col, text_col, min_chars)
        .groupBy(F.col(id_col).alias("__doc"))
        .agg(F.collect_set("line").alias("__lines"))
    )
    kept = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("__lines", i))
    return (
        docs.join(removed, F.col(id_col) == F.col("__doc"), "left")
        .withColumn(text_col, F.when(F.col("__lines").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
        .withColumn("removed_lines", F.greatest(F.size("__lines"), F.lit(0)).cast("bigint"))
        .drop("__doc", "__lines")
    )


def likely_lines(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """All ``lines``, or parts of lines, whose keys are in ``chosen``, and about an eighth of the others.

    The keys are the columns of ``chosen``. An inner join with it then shuffles few rows in
    vain; a semi join would, as Spark moves it ahead of this. The lines are held against a
    bitmap with eight bits for each chosen key, broadcast in words of 64. The bitmap stops
    growing at ``MOST_WORDS``; with more keys, more of the others stay.
    """
    keys = chosen.columns
    word = F.pmod(F.xxhash64(*keys), F.lit(min(chosen.count() // 8 + 1, MOST_WORDS))).alias("word")
    # Another hash, so that the place in a word does not depend on which word it is.
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(1, {', '.join(keys)}), 64) as int))").alias("bit")
    words = chosen.select(word, bit).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    likely = lines.select("*", word, bit).join(F.broadcast(words), "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0)
    return likely.select(*lines.columns)


def _halves(text: Column) -> Column:
    """Hashes of both halves of a line, as the shorter and as the longer of two neighbours.

    Of two lines one edit apart, the shorter has ``m`` characters and the longer ``m`` or one
    more. The edit leaves the first ``m / 2`` characters or the last ones alike.
    """
    def pair(m: Column) -> list[Column]:
        head = F.floor(m / 2).cast("int")
        return [F.xxhash64(m, F.lit(0), F.substr(text, F.lit(1), head)), F.xxhash64(m, F.lit(1), F.right(text, m - head))]

    return F.array_distinct(F.array(*pair(F.length(text)), *pair(F.length(text) - 1)))


def _hashed(part: Column) -> Column:
    """Hash of a piece's characters at its place in the line; zero if it has none."""
    return F.when(F.length(part) > 0, F.xxhash64("piece", part)).otherwise(F.lit(0).cast("bigint"))


def _pieces(texts: DataFrame) -> DataFrame:
    """``first, n, piece, part``: the pieces of ``PIECE`` characters of each line, with the next character.

    A line of full pieces only has an empty one at its end, where a longer neighbour has a character.
    """
    n = F.length("text")
    return texts.select(
        "first", "text", F.explode(F.sequence(F.lit(0), F.floor(n / PIECE).cast("int"))).alias("piece")
    ).select("first", n.alias("n"), "piece", F.substr("text", F.col("piece") * PIECE + 1, F.lit(PIECE + 1)).alias("part"))


def edited_pieces(texts: DataFrame) -> DataFrame:
    """``first, n, piece, part, around``: pieces of lines that may hold the only edit to another line.

    ``around`` combines the hashes of the line's other pieces when a character of this one is
    left out, so that those beyond are moved by one; ``n`` counts the characters then left. Of
    two lines one edit apart, both agree in that at the edit, or the longer one agrees with the
    shorter one as it is.
    """
    line = Window.partitionBy("first").orderBy("piece")
    plain, moved = F.left("part", F.lit(PIECE)), F.substr("part", F.lit(2), F.lit(PIECE))

    def xor(part: Column, start: int, end: int) -> Column:
        return F.coalesce(F.bit_xor(_hashed(part)).over(line.rowsBetween(start, end)), F.lit(0))

    before = xor(plain, Window.unboundedPreceding, -1)
    known = _pieces(texts.repartition("first")).select(
        "first", "n", "piece", "part",
        before.bitwiseXOR(xor(moved, 1, Window.unboundedFollowing)).alias("cut"),
        before.bitwiseXOR(xor(plain, 1, Window.unboundedFollowing)).alias("whole"),
    )
    cut = F.struct((F.col("n") - 1).alias("n"), F.col("cut").alias("around"), F.lit(1).alias("cut"))
    whole = F.struct("n", F.col("whole").alias("around"), F.lit(0).alias("cut"))
    shared = (
        known.select("piece", F.inline(F.array(cut, whole)))
        .groupBy("n", "piece", "around")
        .agg(F.count("*").alias("lines"), F.max("cut").alias("cut"))
        .where("lines > 1 AND cut = 1")
        .select("n", "piece", "around")
        .checkpoint()
    )
    pieces = known.where("part <> ''").select("first", (F.col("n") - 1).alias("n"), "piece", "part", F.col("cut").alias("around"))
    return likely_lines(pieces, shared).join(shared, ["n", "piece", "around"]).select(*pieces.columns)


def _one_edit_earlier(texts: DataFrame) -> DataFrame:
    """Those of ``first, text`` that have an earlier line one edit away.

    A line without one of its characters is known by a hash that combines the hashes of its
    pieces. So each character costs one piece, not the whole line.
    """
    whole = _pieces(texts).groupBy("first", "n").agg(F.bit_xor(_hashed(F.left("part", F.lit(PIECE)))).alias("key"))
    at = F.col("at")
    gap = F.concat(F.left("part", at), F.substr("part", at + 2, F.lit(PIECE)))
    cut = edited_pieces(texts).checkpoint().select(
        "*", F.explode(F.sequence(F.lit(0), F.least(F.length("part"), F.lit(PIECE)) - 1)).alias("at")
    ).select(
        "first", "n", (F.col("piece") * PIECE + at).alias("gap"), F.col("around").bitwiseXOR(_hashed(gap)).alias("key")
    )
    # Lines alike but for the character at one place: the earliest of them stands for all.
    replaced = cut.groupBy("n", "gap", "key").agg(F.min("first").alias("other"), F.count("*").alias("lines")).where("lines > 1")
    by_replacing = cut.join(replaced, ["n", "gap", "key"]).select("first", "other")
    # A line that is another one without a character: either may be the earlier.
    pairs = whole.join(cut.select("n", "key", F.col("first").alias("long")), ["n", "key"])
    by_adding = pairs.select(F.greatest("first", "long").alias("first"), F.least("first", "long").alias("other"))
    found = by_replacing.union(by_adding).where("other < first").distinct()
    other = texts.select(F.col("first").alias("other"), F.col("text").alias("other_text"))
    return found.join(texts, "first").join(other, "other").where(F.levenshtein("text", "other_text", 1).between(0, 1))
