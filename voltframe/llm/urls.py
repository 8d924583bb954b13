"""URL filtering by hand-written rules and by association rules mined from what they decide.

Hand-written rules decide the hosts and paths they name.  Their verdicts label
those urls, and frequent-pattern mining finds combinations of url tokens that
go with one verdict.  The confident ones judge all other urls, matched through
an index from token to rule.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.common import staged, table

#: Verdict, host (with all its subdomains) and start of the path; the longest rule that fits wins.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
#: Mined rules cover this share of the labelled urls and are right this often among them.
SUPPORT, CONFIDENCE = 0.005, 0.8
#: Tokens that a mined rule combines at most.
TOKENS = 3
#: Verdict where neither kind of rule fits.
OTHERWISE = "allow"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffixes(host: Column) -> Column:
    """The host and its parent domains."""
    names = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of length, rule and verdict; null if none does."""
    by_host: dict[str, list[Column]] = {}
    for verdict, name, start in rules:
        by_host.setdefault(name, []).append(F.struct(
            F.lit(len(name + start)).alias("length"), F.lit(name + start).alias("rule"),
            F.lit(verdict).alias("verdict"), F.lit(start).alias("start")))
    known = F.create_map(*[x for name, held in by_host.items() for x in (F.lit(name), F.array(*held))])
    near = F.flatten(F.filter(F.transform(suffixes(host), lambda s: F.try_element_at(known, s)), lambda r: r.isNotNull()))
    return F.array_max(F.filter(near, lambda r: F.startswith(path, r["start"])))


def tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens of a url: domains, words of the path, its ending and the names of query fields."""
    tag = lambda kind, values: F.transform(values, lambda v: F.concat(F.lit(kind), v))
    words = F.filter(F.split(path, "/"), lambda v: (v != "") & ~v.rlike("[0-9]"))
    fields = F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)="), F.lit(1))
    ending = F.filter(F.array(F.regexp_extract(path, r"\.([A-Za-z]+)$", 1)), lambda v: v != "")
    found = F.concat(tag("host ", suffixes(host)), tag("path ", words), tag("ending ", ending), tag("field ", fields))
    return F.array_sort(F.array_distinct(F.coalesce(found, tag("host ", suffixes(host)))))


def always_together(labelled: DataFrame, support: float = SUPPORT) -> dict[str, str]:
    """Frequent tokens that occur in just the same urls as another one, each with the first such token.

    Such tokens make the same rules, but each more of them doubles the number
    of combinations to mine.  Sets of urls are compared by 128-bit digests.
    Frequent tokens are at most the tokens of a url over the support, so few
    reach the driver.
    """
    least = support * labelled.count()
    kinds = labelled.groupBy("tokens").agg(F.count("*").alias("urls"))
    frequent = (kinds.select(F.explode("tokens").alias("token"), "urls", F.xxhash64("tokens").alias("x"),
                             F.xxhash64(F.lit(1), "tokens").alias("y"))
                .groupBy("token").agg(F.sum("urls").alias("urls"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
                .where(F.col("urls") >= least))
    groups = frequent.groupBy("urls", "x", "y").agg(F.array_sort(F.collect_list("token")).alias("same")).where("size(same) > 1")
    return {token: r["same"][0] for r in groups.collect() for token in r["same"][1:]}


def merged(tokens: Column, first: dict[str, str]) -> Column:
    """``tokens`` with each one replaced by the token that stands for it in ``first``."""
    if not first:
        return tokens
    known = F.create_map(*[F.lit(x) for pair in first.items() for x in pair])
    return F.array_distinct(F.transform(tokens, lambda t: F.coalesce(F.try_element_at(known, t), t)))


def mine(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE, longest: int = TOKENS) -> DataFrame:
    """Rules (antecedent, verdict, confidence, support) from rows of tokens and verdict.

    Rules combine up to ``longest`` tokens.  A rule goes when one with fewer of
    its tokens and the same verdict is at least as sure.
    """
    baskets = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict "), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(baskets)
    rules = staged(model.associationRules.where(
        F.startswith(F.col("consequent")[0], F.lit("verdict ")) & (F.size("antecedent") <= longest)).select(
        F.array_sort("antecedent").alias("antecedent"), F.expr("substring(consequent[0], 9)").alias("verdict"),
        "confidence", "support"), "url-rules")
    token = F.explode("antecedent").alias("token")
    shorter = rules.select(token, F.col("antecedent").alias("part"), F.col("verdict").alias("v"), F.col("confidence").alias("c"))
    longer = rules.select(token, "antecedent", "verdict", "confidence")
    weaker = (longer.join(shorter, "token").where(
        (F.col("verdict") == F.col("v")) & (F.col("c") >= F.col("confidence")) & (F.size("part") < F.size("antecedent"))
        & (F.size(F.array_except("part", "antecedent")) == 0)).select("antecedent", "verdict").distinct())
    return rules.join(weaker, ["antecedent", "verdict"], "left_anti")


def filter_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and mined_rule of every row of ``pages`` (page_id, url).

    A null url, or one without ``://``, has an empty host and path.  Urls that
    no rule of either kind fits are allowed.  Urls with the same tokens are
    judged once, so a host with a third of all pages costs no more than another.
    Where tokens always occur together in judged urls, mined_rule names the
    first of them, and any of them fits.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parsed = (pages.select("page_id", host.alias("host"), path.alias("path"), "url")
              .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
              .select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("given"),
                      tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens")))
    parsed = staged(parsed, "url-tokens")
    first = always_together(parsed.where("given is not null"))
    parsed = parsed.withColumn("tokens", merged(F.col("tokens"), first))
    mined = staged(mine(parsed.where("given is not null").select("tokens", F.col("given").alias("verdict"))), "url-mined")
    # Frequent tokens are at most the tokens of a url over the support, so this list stays short.
    useful = [r[0] for r in mined.select(F.explode("antecedent")).distinct().collect()]
    known = F.array(*[F.lit(t) for t in useful]) if useful else F.array().cast("array<string>")
    open_pages = parsed.withColumn("known", F.array_intersect("tokens", known))
    index = mined.select(F.explode("antecedent").alias("token"), "antecedent", "verdict", "confidence", "support")
    kinds = open_pages.where("given is null").select("known").distinct()
    fits = (kinds.withColumn("token", F.explode("known")).join(index, "token")
            .groupBy("known", "antecedent", "verdict", "confidence", "support").agg(F.count("*").alias("met"))
            .where(F.col("met") == F.size("antecedent")))
    best = fits.groupBy("known").agg(F.max(F.struct("confidence", "support", "verdict", "antecedent")).alias("best"))
    return (open_pages.join(best, "known", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("given", "best.verdict", F.lit(OTHERWISE)).alias("verdict"),
        F.when(F.col("given").isNull(), F.array_join("best.antecedent", ", ")).alias("mined_rule")))


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    return filter_urls(table(spark, folder, "pages"))
