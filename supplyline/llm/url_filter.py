"""Allow or block web pages by their URLs.

Rules name a host and the start of a path and hold for all subdomains; the
longest rule that fits decides.  URLs that no rule fits are judged by
gradient-boosted trees on lexical features, trained on the URLs that the rules
have labelled.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.session import materialize

#: Labelled URLs that the trees are fitted on, at most; a larger table is sampled evenly by a hash of the URL.
MOST_TRAINING_ROWS = 50_000

FEATURES = ["length", "host_length", "depth", "labels", "digits", "marks", "hyphens", "parameters", "entropy",
            "suffix_urls", "suffix_blocked", "first_urls", "first_blocked"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` (host and path start, verdict) that fits, and its verdict; nulls if none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def lexical(rows: DataFrame) -> DataFrame:
    """Add lexical features of ``url`` (never null), ``host`` and ``path``."""
    url, host = F.col("url"), F.col("host")
    count = lambda text, pattern: F.char_length(F.regexp_replace(text, pattern, "")).cast("double")
    size = F.greatest(F.char_length(url), F.lit(1)).cast("double")
    letters = F.filter(F.split(F.lower(url), ""), lambda c: c != "")
    share = lambda c: F.size(F.filter(letters, lambda d: d == c)) / size
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    return (rows.withColumn("length", F.char_length(url).cast("double"))
            .withColumn("host_length", F.char_length(host).cast("double"))
            .withColumn("depth", count(F.col("path"), "[^/]"))
            .withColumn("labels", count(host, "[^.]"))
            .withColumn("digits", count(url, "[^0-9]") / size)
            .withColumn("marks", count(url, "[A-Za-z0-9]") / size)
            .withColumn("hyphens", count(host, "[^-]"))
            .withColumn("parameters", count(F.regexp_extract(url, r"\?([^#]*)", 1), "[^=]"))
            .withColumn("entropy", entropy)
            .withColumn("suffix", F.substring_index(host, ".", -1))
            .withColumn("first", F.split_part(F.col("path"), F.lit("/"), F.lit(2))))


def with_statistics(rows: DataFrame, key: str) -> DataFrame:
    """Add how common each value of ``key`` is and how often rules block it (0.5 where none applies)."""
    blocked = F.count(F.when(F.col("decided") == "block", 1))
    known = rows.groupBy(key).agg(
        F.log1p(F.count(F.lit(1))).alias(key + "_urls"),
        ((blocked + 0.5) / (F.count("decided") + 1)).alias(key + "_blocked"))
    return rows.join(known, key)


def judge(pages: DataFrame, rules: list[tuple[str, str]], most_rows: int = MOST_TRAINING_ROWS) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    A null URL and one without ``://`` have an empty host and path.  If the
    rules label no URL, or all alike, there is nothing to learn: other URLs
    are then allowed, or get that one label.
    """
    host, path = split_url(F.col("url"))
    rows = pages.select(F.col("page_id"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"))
    rows = rows.withColumns({"host": host, "path": path})
    rule, decided = fitting_rule(F.col("host"), F.col("path"), rules)
    rows = lexical(rows.withColumns({"rule": rule, "decided": decided}))
    rows = materialize(with_statistics(with_statistics(rows, "suffix"), "first"), "urls")

    labels = {r[0]: r[1] for r in rows.filter("decided is not null").groupBy("decided").count().collect()}
    if len(labels) < 2:
        other = F.lit(next(iter(labels), "allow"))
        return rows.select("page_id", "host", "path", "rule", F.coalesce("decided", other).alias("verdict"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    share = min(1.0, most_rows / sum(labels.values()))
    chosen = rows.filter("decided is not null").filter(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000))
    training = vectors.transform(chosen.withColumn("label", (F.col("decided") == "block").cast("double"))).select("features", "label")
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(training)
    scored = model.transform(vectors.transform(rows))
    guess = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("decided", guess).alias("verdict"))
