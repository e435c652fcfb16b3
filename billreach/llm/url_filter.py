"""Accepting and rejecting web addresses by rules, and by character models learned from them.

Addresses that a rule accepts train one Markov model over characters, those that
a rule rejects another. An address without a rule is judged by the difference of
its log-likelihoods under the two, divided by its length. A context that is rare
leans on the next shorter one, so the order of the models varies with what they
have seen. Both models together are one array with a log ratio for every
possible run of characters, which has the same size however many addresses there are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billreach.functions.frames import with_value
from billreach.llm.tables import written

#: Characters told apart: all digits are one, any other character is another, and the blank stands before the address.
CHARACTERS = " abcdefghijklmnopqrstuvwxyz./-0"
SYMBOLS = len(CHARACTERS) + 1
#: A context seen this often weighs as much as the next shorter one.
PRIOR = 4.0
#: Scores are told apart to this many places when the split between the models is sought.
PLACES = 3


def host_of(url: str | Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A to Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str | Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits: its host is the address's or a parent of it, and the path starts with its path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        of_host = (host == domain) | host.endswith(f".{domain}")
        found = F.when(of_host & path.startswith(f"/{start}"), rule).otherwise(found)
    return found


def with_runs(pages: DataFrame, url_col: str, context: int) -> DataFrame:
    """Add ``runs``: each character with the ``context`` before it, as a number whose last digit is the character."""
    text = F.concat(F.lit(" " * context), F.translate(F.lower(url_col), "123456789", "000000000"))
    coded = with_value(pages, "codes", F.transform(F.split(text, ""), lambda c: F.call_function("locate", c, F.lit(CHARACTERS))))

    def run(code: Column, at: Column) -> Column:
        return sum((F.get("codes", at + i) * SYMBOLS ** (context - i) for i in range(context)), code)

    found = F.transform(F.slice("codes", F.lit(context + 1), F.size("codes")), run)
    return with_value(coded, "runs", F.coalesce(found, F.array().cast("array<int>"))).drop("codes")


def log_ratios(judged: DataFrame, context: int) -> DataFrame:
    """One row with one array: for every possible run, the log ratio of its last character's probability, accepted to rejected.

    ``judged`` has ``runs`` and the boolean ``accepted``. A count is smoothed by
    the probability under the next shorter context, the shortest by equal ones.
    """
    counts = (judged.select("accepted", F.explode("runs").alias("run")).groupBy("run")
              .agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")))
    every = judged.sparkSession.range(SYMBOLS ** (context + 1)).select(F.col("id").cast("int").alias("run"))
    table = every.join(counts, "run", "left").na.fill(0)
    for length in range(1, context + 2):
        ending = F.col("run") % SYMBOLS ** length
        for kind in ("accepted", "rejected"):
            shorter = F.col(f"p_{kind}") if length > 1 else F.lit(1 / SYMBOLS)
            seen = F.sum(kind).over(Window.partitionBy(ending))
            before = F.sum(kind).over(Window.partitionBy(F.floor(ending / SYMBOLS)))
            table = table.withColumn(f"p_{kind}", (seen + PRIOR * shorter) / (before + PRIOR))
    ratio = F.struct("run", F.log(F.col("p_accepted") / F.col("p_rejected")).alias("ratio"))
    return table.agg(F.array_sort(F.collect_list(ratio)).alias("all")).select("all.ratio")


def best_split(scored: DataFrame) -> float | None:
    """The score from which on to accept, so that the shares of accepted and of rejected addresses judged right are highest together.

    None where addresses of one kind are missing.
    """
    at = F.round("score", PLACES).alias("at")
    bins = scored.groupBy(at).agg(F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    below, everything = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    right = [F.coalesce(F.sum(kind).over(below), F.lit(0)) / F.nullif(F.sum(kind).over(everything), F.lit(0)) for kind in ("rejected", "accepted")]
    between = (F.col("at") + F.lag("at", 1, 0).over(Window.orderBy("at"))) / 2
    return bins.select(between.alias("split"), (right[0] - right[1]).alias("gain")).agg(F.max_by("split", F.struct("gain", "split"))).first()[0]


def judged_addresses(pages: DataFrame, rules: Mapping[str, str], url_col: str = "url", context: int = 2) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (``allow`` or ``block``) to every row.

    ``rules`` gives the verdict for addresses that begin with a host, or a
    subdomain of it, and a path, written like ``example.org/news/``; the longest
    that fits wins. The models learn from one half of the addresses that have a
    rule, chosen by hash, and the split between them is placed on the other
    half. ``score`` is the mean log ratio a character, 0 for a null or empty
    address. Where the rules accept or reject nothing, the rest is allowed.
    Repeated rows count each time; columns of the same names are replaced.
    """
    found = ["host", "path", "rule", "score", "verdict"]
    rest = F.struct(*(F.col(f"`{name}`") for name in pages.columns if name.lower() not in found) or (F.lit(0),)).alias("row")
    host, path = host_of(url_col), path_of(url_col)
    rows = pages.select(rest, F.col(url_col).alias("url"), host.alias("host"), path.alias("path"), rule_for(host, path, rules).alias("rule"))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.lit(None).cast("string"))

    examples = with_runs(rows.where("rule is not null").select("url", (by_rule == "allow").alias("accepted")), "url", context)
    fits = F.pmod(F.xxhash64("url"), F.lit(2)) == 0
    ratios = written(log_ratios(examples.where(fits), context), "url-models")
    split = best_split(_scored(examples.where(~fits), ratios))

    by_model = F.lit("allow") if split is None else F.when(F.col("score") >= split, "allow").otherwise("block")
    return _scored(with_runs(rows, "url", context), ratios).select(
        "row.*", "host", "path", "rule", "score", F.coalesce(by_rule, by_model).alias("verdict"))


def _scored(rows: DataFrame, ratios: DataFrame) -> DataFrame:
    total = F.aggregate("runs", F.lit(0.0), lambda so_far, run: so_far + F.get("ratios", run))
    return rows.withColumn("ratios", ratios.scalar()).withColumn("score", total / F.greatest(F.size("runs"), F.lit(1)))
