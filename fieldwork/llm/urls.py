"""URL verdicts from host and path rules, and from how a URL is spelled.

URLs that a rule decides teach two character models, one of accepted and one
of rejected URLs. The models are of variable order: a character's probability
after three characters is smoothed with that after two, one and none. URLs
without a rule are judged by the difference of the two log-likelihoods per
character, against a threshold set halfway between the mean difference of
accepted and of rejected URLs that the models have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = 4
SMOOTHING = 2.0
SALTS = 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _model(grams: DataFrame) -> DataFrame:
    """Log-likelihood difference of the last character of every gram.

    Counts come from the taught URLs; grams that only others hold get the
    smoothed probabilities of their shorter endings.
    """
    counts = grams.groupBy("gram").agg(*[F.sum(F.when(F.col("teaches") == v, 1).otherwise(0)).alias(v) for v in ("allow", "block")])
    lower = None
    for n in range(1, ORDER + 1):
        level = counts.groupBy(F.substring("gram", ORDER - n + 1, n).alias("g")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        context = Window.partitionBy(F.substring("g", 1, n - 1)) if n > 1 else None
        if context is None:
            totals = level.agg(F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"), F.count("*").alias("kinds"))
            level = level.join(F.broadcast(totals)).select(  # one row of totals
                "g", *[((F.col(v) + 1) / (F.col(f"all_{v}") + F.col("kinds"))).alias(f"p_{v}") for v in ("allow", "block")])
        else:
            level = level.select("g", F.substring("g", 2, n - 1).alias("ending"), *[
                x for v in ("allow", "block") for x in (F.col(v), F.sum(v).over(context).alias(f"all_{v}"))])
            level = level.join(lower.withColumnRenamed("g", "ending"), "ending").select("g", *[
                ((F.col(v) + SMOOTHING * F.col(f"p_{v}")) / (F.col(f"all_{v}") + SMOOTHING)).alias(f"p_{v}") for v in ("allow", "block")])
        lower = level
    return lower.select(F.col("g").alias("gram"), (F.log("p_allow") - F.log("p_block")).alias("gain"))


def judge(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and likelihood gain.

    The longest fitting rule decides; ``rule`` names it as host and path. Other
    URLs get the models' verdict, and ``allow`` where nothing speaks against
    them: with no taught URLs the gain is zero. Null ids and repeated rows are
    kept.
    """
    host, path = host_and_path(F.col(url_col))
    fitting = [(F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))))
               for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    rows = (pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), F.coalesce(F.col(url_col), F.lit("")).alias("url"))
            .withColumn("decided", F.coalesce(*fitting, none))
            .withColumn("key", F.xxhash64("page_id", "url")))
    # A fifth of the URLs that rules decide is kept from the models to set the threshold.
    unseen = F.pmod("key", F.lit(5)) == 0
    text = F.concat(F.lit("^" * (ORDER - 1)), F.col("url"), F.lit("$"))
    grams = rows.select(
        "key", F.when(~unseen, F.col("decided.verdict")).alias("teaches"), text.alias("text")).select(
        "key", "teaches", F.explode(F.transform(F.sequence(F.lit(1), F.length("text") - (ORDER - 1)),
                                                lambda i: F.substring("text", i, F.lit(ORDER)))).alias("gram"))
    # Some grams occur in every URL: each is spread over several join keys.
    model = _model(grams).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = grams.select("key", "gram", F.pmod(F.shiftright("key", 8), F.lit(SALTS)).cast("int").alias("salt"))
    gains = salted.join(model, ["gram", "salt"]).groupBy("key").agg(F.avg("gain").alias("gain"))
    scored = rows.join(gains, "key", "left").withColumn("gain", F.coalesce("gain", F.lit(0.0)))
    mean = lambda v: F.avg(F.when(unseen & (F.col("decided.verdict") == v), F.col("gain")))
    threshold = scored.agg(F.coalesce((mean("allow") + mean("block")) / 2, F.lit(0.0)).alias("threshold"))
    return scored.join(F.broadcast(threshold)).select(  # one row
        "page_id", "host", "path", F.col("decided.rule").alias("rule"),
        F.coalesce(F.col("decided.verdict"), F.when(F.col("gain") >= F.col("threshold"), "allow").otherwise("block")).alias("verdict"),
        "gain")
