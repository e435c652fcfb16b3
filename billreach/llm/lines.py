"""Near-duplicate lines by an exact set-similarity join in DataFrame operations.

A line's tokens are its five-word shingles, put in one order for all lines,
rarest first. Two sets can only be similar enough if their first few tokens in
that order meet, so only these prefixes are joined. Length and the number of
tokens that two prefixes share rule out most of what meets; the rest is
verified on the whole sets. Lines with the same set are one row of the join,
however often they occur.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billreach.llm.components import connected_components
from billreach.llm.tables import text_of, written

#: Counters that token frequencies are kept in; tokens that share one count as equally rare.
COUNTERS = 1 << 14
#: Bits of a token's hash; those above hold its rarity.
TOKEN_BITS = 53
#: Bits of the map that tells which lines may be wanted again.
SLOTS = 1 << 25


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line: ``id``, ``line`` and ``text``."""
    return docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(F.split(text_of(text_col), "\n")).alias("line", "text"))


def _worded(lines: DataFrame) -> DataFrame:
    """Lines with their ``words`` in place of the text."""
    return lines.withColumn("words", F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")).drop("text")


def _shingle(first: Column, at: Column, n: int) -> Column:
    """Hash of the n words that begin with the word ``first`` at ``at``."""
    return F.xxhash64(first, *[F.get("words", at + i) for i in range(1, n)])


def _shingles(n: int) -> Column:
    """How many shingles a line has; a line of fewer than n words has one."""
    return F.greatest(F.size("words") - (n - 1), F.lit(1))


def _rarity(lines: DataFrame, n: int) -> Column:
    """How often tokens occur over all lines, as a constant array of counters.

    Counts are levels on a logarithmic scale, moved to the bits over a token's own.
    """
    at = F.col("at")
    counter = F.pmod(_shingle(F.get("words", at), at, n), F.lit(COUNTERS)).alias("counter")
    counted = (lines.select("words", F.explode(F.sequence(F.lit(0), _shingles(n) - 1)).alias("at"))
               .groupBy(counter).agg(F.count("*").alias("n")))
    levels = {r.counter: int(8 * math.log2(r.n + 1)) for r in counted.collect()}
    return F.split(F.lit(",".join(str(levels.get(i, 0) << TOKEN_BITS) for i in range(COUNTERS))), ",").cast("array<long>")


def _tokens(rarity: Column, n: int) -> Column:
    """The distinct tokens of a line, rarest first: each is its rarity followed by its hash.

    None can be null, so Spark sorts them as plain numbers.
    """
    def ranked(t: Column) -> Column:
        level = F.coalesce(F.get(rarity, F.pmod(t, F.lit(COUNTERS)).cast("int")), F.lit(0).cast("long"))
        return level.bitwiseOR(t.bitwiseAND(F.lit((1 << TOKEN_BITS) - 1)))

    hashes = F.transform(F.slice("words", F.lit(1), _shingles(n)), lambda word, at: _shingle(word, at, n))
    return F.sort_array(F.array_distinct(F.transform(hashes, ranked)))


def _prefix(size: Column, threshold: float) -> Column:
    """How many of a set's first tokens are sure to meet those of any set that is similar enough."""
    return size - F.ceil(size * threshold - 1e-9).cast("int") + 1


def _likely(rows: DataFrame, wanted: DataFrame, *by: str) -> DataFrame:
    """Tell in a column ``likely`` which rows are in ``wanted`` by these columns, without a shuffle of the rows.

    What is wanted is marked in a bitmap of fixed size by its hash, which is small enough for every task.
    Few other rows share a mark; no wanted row is without one.
    """
    slot = F.pmod(F.xxhash64(*by), F.lit(SLOTS))
    word, bit = F.shiftright(slot, 6).alias("word"), slot.bitwiseAND(F.lit(63)).cast("int")
    marks = wanted.select(word, F.expr("1L").alias("one"), bit.alias("bit")).groupBy("word").agg(F.expr("bit_or(shiftleft(one, bit))").alias("marks"))
    return (rows.select("*", word).join(F.broadcast(marks), "word", "left")
            .withColumn("likely", F.coalesce(F.getbit("marks", bit) == 1, F.lit(False))).drop("word", "marks"))


def _name(tokens: str) -> Column:
    """A 128-bit name of a token set.

    It is declared as never null, or a join would first look for nulls by computing the tokens once more.
    """
    halves = [F.lpad(F.hex(F.xxhash64(c)), 16, "0") for c in (F.col(tokens), F.reverse(tokens))]
    return F.coalesce(F.unhex(F.concat(*halves)), F.lit(b""))


def _can_match(size_a: Column, size_b: Column, threshold: float) -> Column:
    """Whether two different sets of these sizes can be similar enough; of equal sizes, each lacks a token of the other."""
    common = F.least(size_a, size_b) - (size_a == size_b).cast("int")
    return common >= threshold / (1 + threshold) * (size_a + size_b) - 1e-9


def _heads(marked: DataFrame, copies: DataFrame, threshold: float) -> DataFrame:
    """Each different set once, with its ``key``, ``size`` and ``prefix``, if another set can be similar enough.

    Only sets that may have copies are shuffled to find them.
    """
    size = F.col("size")
    able = _can_match(size, size, threshold) | _can_match(size, size + 1, threshold) | _can_match(size - 1, size, threshold)
    told = _likely(marked.where(able), copies, "name").select(F.xxhash64("name").alias("key"), "size", "prefix", "likely")
    return told.where("not likely").drop("likely").union(told.where("likely").drop("likely").distinct())


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Lines with a Jaccard similarity of ``threshold`` or more to another line.

    Returns one row per such line: ``id_col``, ``line`` (from 0), ``first_id``
    and ``first_line``, the first of all lines it is linked with, directly or
    through others, ``n_links`` (other lines linked directly, equal ones
    included) and ``kept`` (whether it is that first line). Lines are earlier
    by document id, then by number. All other lines match nothing and stay.
    Words are lower-cased runs of letters and digits; a line of fewer than n
    words is one token. Lines without words, null texts and rows with a null id
    take no part; rows that share an id count as one document.
    """
    lines = _lines(docs, id_col, text_col)
    worded = _worded(lines.where(F.col("text").rlike(r"[\p{L}\p{N}]")))
    rarity = _rarity(worded, n)
    marked = written(worded.select("id", "line", _tokens(rarity, n).alias("tokens")).select(
        "id", "line", _name("tokens").alias("name"), F.size("tokens").alias("size"),
        F.slice("tokens", F.lit(1), _prefix(F.size("tokens"), threshold)).alias("prefix")), "lines")

    first = F.min(F.struct("id", "line")).alias("first")
    copies = written(marked.groupBy("name").agg(first, F.count("*").alias("n")).where("n > 1"), "line-copies")
    heads = _heads(marked, copies, threshold).select("key", "size", F.explode("prefix").alias("token"))
    one, two = (heads.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("key", "size")]) for side in "ab")
    # Of two prefixes, the one that ends earlier in the order shares nothing with the other set but what the prefixes share.
    rest = F.greatest(*[F.col(c) - _prefix(F.col(c), threshold) for c in ("size_a", "size_b")])
    pairs = written(one.join(two, "token").where("key_a < key_b")
                    .where(_can_match(F.col("size_a"), F.col("size_b"), threshold))
                    .groupBy("key_a", "key_b", "size_a", "size_b").agg(F.count("*").alias("shared"))
                    .where(F.col("shared") + rest >= threshold / (1 + threshold) * (F.col("size_a") + F.col("size_b")) - 1e-9)
                    .select("key_a", "key_b"), "line-pairs")

    needed = pairs.select("key_a").union(pairs.select("key_b")).distinct().toDF("key")
    keyed = marked.select("id", "line", "name", F.xxhash64("name").alias("key"))
    places = written(_likely(keyed, needed, "key").where("likely").join(needed, "key")
                     .groupBy("key", "name").agg(first, F.count("*").alias("n")), "line-places")
    again = _likely(lines, places.select("first.*"), "id", "line").where("likely")
    sets = written(_worded(again).select(_tokens(rarity, n).alias("tokens")).select(_name("tokens").alias("name"), "tokens")
                   .dropDuplicates(["name"]).join(places.drop("first"), "name"), "line-sets")
    checked = pairs
    for side in "ab":
        checked = checked.join(sets.select(*[F.col(c).alias(f"{c}_{side}") for c in ("key", "name", "n", "tokens")]), f"key_{side}")
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    links = written(checked.withColumn("common", common)
                    .where(F.col("common") >= threshold * (F.size("tokens_a") + F.size("tokens_b") - F.col("common")))
                    .select("name_a", "name_b", "n_a", "n_b"), "line-links")
    partners = (links.select(F.col("name_a").alias("name"), F.col("n_b").alias("partners")).union(links.select("name_b", "n_a"))
                .groupBy("name").agg(F.sum("partners").alias("partners")))
    classes = connected_components(links, "name_a", "name_b").withColumnRenamed("node", "name").join(partners, "name")

    sizes = copies.union(places.where("n = 1").select("name", "first", "n"))
    grouped = written(sizes.join(classes, "name", "left").where("n > 1 or component is not null")
                      .select("name", "first", F.coalesce("component", "name").alias("component"),
                              (F.col("n") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links")), "line-groups")
    firsts = grouped.groupBy("component").agg(F.min("first").alias("first"))
    verdicts = written(grouped.drop("first").join(firsts, "component").select("name", "first", "n_links"), "line-verdicts")
    return _likely(marked.select("id", "line", "name"), verdicts, "name").where("likely").join(verdicts, "name").select(
        F.col("id").alias(id_col), "line", F.col("first.id").alias("first_id"), F.col("first.line").alias("first_line"),
        "n_links", (F.struct("id", "line") == F.col("first")).alias("kept"))


def without_lines(docs: DataFrame, matched: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the later ones of the lines that ``repeated_lines`` matched."""
    gone = matched.where("not kept").groupBy(F.col(id_col).alias("gone_id")).agg(F.collect_set("line").alias("gone"))
    kept = F.filter(F.split(text_col, "\n"), lambda line, at: ~F.array_contains("gone", at))
    return (docs.join(gone, F.col(id_col) == F.col("gone_id"), "left")
            .withColumn(text_col, F.when(F.col("gone").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
            .drop("gone_id", "gone"))
