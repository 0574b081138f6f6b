"""URL filter: host and path rules, and gradient-boosted trees for what no rule covers."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenureflow.llm.common import stored

FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "hyphens", "labels", "suffix_share", "ending_share"]
SUFFIXES = 1024


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty when the URL is NULL or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), r"(?s)^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host`` + ``path``, and its verdict; NULL when none does.

    ``rules`` are (verdict, host, path). A rule fits its host and all subdomains when
    the path starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        name, verdict = F.when(fits, domain + start).otherwise(name), F.when(fits, action).otherwise(verdict)
    return name, verdict


def _entropy(text: Column) -> Column:
    """Bits per character of the letters, digits and marks usual in URLs."""
    n, total = F.greatest(F.char_length(text), F.lit(1)), F.lit(0.0)
    for c in "abcdefghijklmnopqrstuvwxyz0123456789./-_=&?:%":
        share = (F.char_length(text) - F.char_length(F.replace(text, F.lit(c), F.lit("")))) / n
        total = total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)
    return total


def lexical(urls: DataFrame) -> DataFrame:
    """Add lexical features of ``url``, ``host`` and ``path``, and the buckets of its two suffixes."""
    url = F.lower(F.coalesce("url", F.lit("")))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    bucket = lambda text: F.pmod(F.xxhash64(text), F.lit(SUFFIXES)).cast("int")
    return urls.withColumns({
        "length": F.char_length(url).cast("double"), "host_length": F.char_length("host").cast("double"),
        "depth": count(F.col("path"), "/"), "digits": count(url, "[0-9]") / F.greatest(F.char_length(url), F.lit(1)),
        "entropy": _entropy(url), "parameters": count(url, "[?&][^=&#]+="), "hyphens": count(F.col("host"), "-"),
        "labels": count(F.col("host"), r"\."),
        "suffix": bucket(F.substring_index("host", ".", -1)), "ending": bucket(F.regexp_extract("path", r"\.[a-z0-9]+$", 0))})


class UrlClassifier:
    """Boosted trees with the blocked share of each suffix bucket, or one verdict when only one was seen."""

    def __init__(self, labelled: DataFrame, trees: int = 10, depth: int = 3, rows: int = 20_000, seed: int = 7):
        """Fit on labelled URLs: host, path, url and ``blocked`` (0 or 1).

        The blocked shares of suffixes and endings count all of them, the trees are fitted
        on at most about ``rows``, chosen by a hash of the URL, so a rerun fits the same trees.
        """
        features = lexical(labelled.select("url", "host", "path", F.col("blocked").cast("double").alias("blocked")))
        buckets = F.explode(F.create_map(F.lit("suffix"), "suffix", F.lit("ending"), "ending")).alias("name", "bucket")
        counts = (features.select("blocked", buckets).groupBy("name", "bucket")
                  .agg(F.count("*").alias("n"), F.sum("blocked").alias("blocked")).collect())  # at most SUFFIXES rows for each name
        total = sum(r["n"] for r in counts if r["name"] == "suffix")
        mean = sum(r["blocked"] for r in counts if r["name"] == "suffix") / max(total, 1)
        share = min(1.0, rows / max(total, 1))
        sample = stored(features.filter(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < share * (1 << 20)))
        blocked = sample.agg(F.coalesce(F.avg("blocked"), F.lit(0.0))).first()[0]
        self.default, self.trees, self.shares = float(blocked > 0.5), None, {}
        if 0 < blocked < 1:
            self.shares = {name: [mean] * SUFFIXES for name in ("suffix", "ending")}
            for r in counts:
                self.shares[r["name"]][r["bucket"]] = (r["blocked"] + 5 * mean) / (r["n"] + 5)
            self.trees: GBTClassificationModel = GBTClassifier(
                featuresCol="features", labelCol="blocked", maxIter=trees, maxDepth=depth, maxBins=32, seed=seed,
                stepSize=0.3).fit(self._assembled(sample).select("features", "blocked"))

    def _assembled(self, df: DataFrame) -> DataFrame:
        df = df.withColumns({f"{name}_share": F.element_at(F.array(*map(F.lit, table)), F.col(name) + 1)
                             for name, table in self.shares.items()})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)

    def blocked(self, urls: DataFrame) -> DataFrame:
        """Add ``blocked_share``, the estimated probability that a URL is to be blocked."""
        if self.trees is None:
            return urls.withColumn("blocked_share", F.lit(self.default))
        scored = self.trees.transform(self._assembled(lexical(urls)))
        return scored.select(*urls.columns, vector_to_array("probability")[1].alias("blocked_share"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], rows: int = 20_000) -> DataFrame:
    """Judge every URL by the longest rule that fits, else by trees learned from the URLs that rules cover.

    Returns page_id, host, path, rule, verdict (allow or block) and blocked_share.
    NULL URLs and URLs without ``://`` have empty host and path and are judged by the
    trees. When no rule covers any URL, everything else is allowed. Other columns
    are ignored.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumns({"rule": rule, "known": verdict})
    model = UrlClassifier(judged.filter("known is not null").withColumn("blocked", F.col("known") == "block"), rows=rows)
    guess = F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")
    return model.blocked(judged).select("page_id", "host", "path", "rule", F.coalesce("known", guess).alias("verdict"), "blocked_share")
