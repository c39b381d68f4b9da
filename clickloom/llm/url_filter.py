"""URL verdicts: explicit rules first, and boosted trees on lexical features for all other URLs.

The trees learn from labelled URLs: length, depth, share of digits, entropy of the characters,
number of parameters, and how often the URL's last host label was blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.session import ensure_checkpoint_dir

#: Most labelled URLs that the trees learn from.
SAMPLE = 50_000
#: A host ending needs this share of the labelled URLs for a rate of its own, so there are at most 1,000.
SUFFIX_SHARE = 0.001
FEATURES = ["length", "depth", "digits", "entropy", "parameters", "suffix_rate"]


@dataclass(frozen=True)
class Rule:
    """``site`` is a host, with all its subdomains, and the beginning of a path, such as ``com/fr/``."""

    verdict: str
    site: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.site.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case (A-Z)."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of (site, verdict); null if none does."""
    choice = F.lit(None).cast("struct<site:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.site)):
        choice = F.when(rule.fits(host, path), F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))
                        ).otherwise(choice)
    return choice


def _entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters, in bits."""
    size = F.length(text)
    def part(sign: Column) -> Column:
        share = (size - F.length(F.replace(text, sign, F.lit("")))) / size
        return -share * F.log2(share)
    signs = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)))
    return F.when(size > 0, F.aggregate(F.transform(signs, part), F.lit(0.0), lambda a, b: a + b)).otherwise(0.0)


def lexical_features(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with the features of each URL; a missing URL has the features of an empty one."""
    text = F.coalesce(F.col(url), F.lit(""))
    size = F.length(text)
    return urls.withColumns({
        "length": size.cast("double"),
        "depth": F.size(F.filter(F.split(url_path(text), "/"), lambda part: part != "")).cast("double"),
        "digits": F.coalesce(F.regexp_count(text, F.lit("[0-9]")) / F.nullif(size, F.lit(0)), F.lit(0.0)),
        "entropy": _entropy(text),
        "parameters": F.regexp_count(text, F.lit(r"[?&][^=&#]+=")).cast("double"),
        "suffix": F.regexp_extract(url_host(text), r"([^.:]*)(:[0-9]*)?$", 1)})


@dataclass
class UrlModel:
    suffixes: DataFrame | None
    overall: float
    trees: PipelineModel | None

    def blocked(self, urls: DataFrame, url: str = "url", out: str = "blocked") -> DataFrame:
        """``urls`` with ``out``, true where the trees hold a URL for unwanted; false for all without a model."""
        if self.trees is None:
            return urls.withColumn(out, F.lit(False))
        rows = lexical_features(urls.select(F.struct("*").alias("row"), F.col(url).alias("url")))
        scored = self.trees.transform(rows.join(F.broadcast(self.suffixes), "suffix", "left")
                                      .fillna(self.overall, ["suffix_rate"]))
        return scored.select("row.*", (F.col("prediction") == 1).alias(out))


def train_url_model(labelled: DataFrame, url: str = "url", label: str = "blocked", sample: int = SAMPLE) -> UrlModel:
    """Boosted trees from at most ``sample`` labelled URLs; every URL is wanted if there are no labels of both kinds."""
    rows = (lexical_features(labelled.select(F.col(url).alias("url"), F.col(label).cast("double").alias("label"))
                             .where("label is not null").orderBy(F.xxhash64("url"), "label").limit(sample))
            .repartition("url").checkpoint())
    total = rows.agg(F.count("*").alias("n"), F.avg("label").alias("rate")).first()
    if not total.n or total.rate in (0.0, 1.0):
        return UrlModel(None, 0.0, None)
    suffixes = (rows.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("bad"))
                .where(F.col("n") >= SUFFIX_SHARE * total.n)
                .select("suffix", ((F.col("bad") + 10 * total.rate) / (F.col("n") + 10)).alias("suffix_rate"))
                .checkpoint())
    training = rows.join(F.broadcast(suffixes), "suffix", "left").fillna(total.rate, ["suffix_rate"])
    trees = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", maxDepth=4, maxIter=12, stepSize=0.3, seed=1)]).fit(training)
    return UrlModel(suffixes, total.rate, trees)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each URL.

    The longest fitting rule decides, else trees that have learnt from the URLs that rules do
    decide. A URL that is missing or has no ``://`` has an empty host and path and fits no rule.
    Input columns of these names are replaced.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    found = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).withColumn(
        "rule", matching_rule(F.col("host"), F.col("path"), rules))
    model = train_url_model(found.where("rule is not null").select(
        F.col(url).alias("url"), (F.col("rule.verdict") == "block").alias("blocked")))
    judged = model.blocked(found, url, "verdict")
    return judged.withColumn("verdict", F.coalesce("rule.verdict", F.when(F.col("verdict"), "block").otherwise("allow"))
                             ).withColumn("rule", F.col("rule.site"))
