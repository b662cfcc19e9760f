"""Allow or block web addresses: by rule where one fits, else by boosted trees.

Rules name a host and the start of a path, as in ``example.com/de/``, and cover
all subdomains. Addresses that a rule judges are the labelled ones: gradient-
boosted trees learn from their spelling (lengths, depth, digits, entropy,
parameters, suffix) how to judge the rest. Everything runs inside the JVM.

A null address, or one without ``://``, has an empty host and path and is
judged by the trees like any other; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalake.llm.staging import staged

BLOCK, ALLOW = "block", "allow"
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
# The trees are fitted on about this many labelled addresses, drawn by hash.
TRAINING_URLS = 50_000
TREES = 20
DEPTH = 4
# A suffix with few labelled addresses is drawn towards an even share of blocked ones.
SUFFIX_PRIOR = 10

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = [
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "host_digit_ratio",
    "hyphens", "host_entropy", "path_entropy", "parameters", "suffix_urls", "suffix_blocked",
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    start = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise(F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(
        rest, "^[^/?#]*([^?#]*)", 1
    )


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, start = rule.partition("/")
        on_host = (host == rule_host) | host.endswith("." + rule_host)
        found = F.when(on_host & path.startswith(slash + start), F.lit(rule)).otherwise(found)
    return found


def _share(part: Column, whole: Column) -> Column:
    return F.when(F.length(whole) > 0, F.length(part) / F.length(whole)).otherwise(0.0)


def _entropy(text: Column) -> Column:
    """Bits per character."""
    length = F.length(text)
    return F.aggregate(
        F.array_distinct(F.filter(F.split(text, ""), lambda c: c != "")),
        F.lit(0.0),
        lambda total, c: total + _bits((length - F.length(F.replace(text, c, F.lit("")))) / length),
    )


def _bits(share: Column) -> Column:
    return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)


def _spelling(url: Column) -> dict[str, Column]:
    host, path = F.col("host"), F.col("path")
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.size(F.split(host, "[.]")),
        "path_depth": F.size(F.filter(F.split(path, "/"), lambda part: part != "")),
        "digit_ratio": _share(F.regexp_replace(url, "[^0-9]", ""), url),
        "host_digit_ratio": _share(F.regexp_replace(host, "[^0-9]", ""), host),
        "hyphens": F.length(F.regexp_replace(host, "[^-]", "")),
        "host_entropy": _entropy(host),
        "path_entropy": _entropy(path),
        "parameters": F.length(F.regexp_replace(F.regexp_extract(url, "[?]([^#]*)", 1), "[^=]", "")),
    }


def judge_urls(
    pages: DataFrame, rules: dict[str, str] = RULES, id_column: str = "page_id", training_urls: int = TRAINING_URLS
) -> DataFrame:
    """Judges every row: ``<id_column>, host, path, rule, verdict, block_probability``.

    ``rule`` is the rule that decided, else null. Without any labelled address
    all others are allowed; if all labels agree, so does the verdict.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = url_parts(F.col("url"))
    parts = (
        pages.select(id_column, url.alias("url"), host.alias("host"), path.alias("path"))
        .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
        .withColumn("suffix", F.substring_index("host", ".", -1))
    )
    blocking = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == BLOCK])
    parts = parts.withColumn("blocked", blocking.cast("double"))  # null where no rule fits
    suffixes = staged(
        parts.groupBy("suffix").agg(
            F.log1p(F.count("*")).alias("suffix_urls"),
            ((F.coalesce(F.sum("blocked"), F.lit(0)) + SUFFIX_PRIOR / 2) / (F.count("blocked") + SUFFIX_PRIOR)).alias(
                "suffix_blocked"
            ),
            F.count("blocked").alias("labelled"),
            F.coalesce(F.sum("blocked"), F.lit(0)).alias("labelled_blocked"),
        ),
        "url_suffixes",
    )
    labelled, bad = suffixes.agg(F.sum("labelled"), F.sum("labelled_blocked")).first()
    featured = parts.join(suffixes.drop("labelled", "labelled_blocked"), "suffix").withColumns(_spelling(F.col("url")))
    if labelled and 0 < bad < labelled:
        chance = _boosted_chance(featured, min(1.0, training_urls / labelled))
    else:
        chance = featured.withColumn("block_probability", F.lit(1.0 if bad else 0.0))
    by_trees = F.when(F.col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    by_rule = F.when(F.col("blocked") == 1, BLOCK).when(F.col("blocked") == 0, ALLOW)
    return chance.select(
        id_column, "host", "path", "rule", F.coalesce(by_rule, by_trees).alias("verdict"), "block_probability"
    )


def _boosted_chance(featured: DataFrame, share: float) -> DataFrame:
    """``featured`` with ``block_probability`` by trees fitted on a share of the labelled rows."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    drawn = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000)
    training = staged(featured.where(F.col("blocked").isNotNull() & drawn).select("blocked", *FEATURES), "url_training")
    trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=1)
    model = trees.fit(vectors.transform(training))
    return model.transform(vectors.transform(featured)).withColumn(
        "block_probability", vector_to_array("probability")[1]
    )
