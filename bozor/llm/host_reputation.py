"""URL filter: fixed rules, then an empirical-Bayes reputation of each host.

Labelled pages count as good or bad outcomes of their host. A host's rate is
estimated with a beta-binomial prior taken from its registered domain, whose own
rate leans on its public suffix, whose rate leans on all labelled pages. Hosts
with few labels thus stay close to their surroundings. A page is blocked when
even the lower bound of its host's rate of bad pages is above the rate of all
labelled pages: the host is surely worse than usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bozor.sources.tables import table_path

# (rule, verdict): a host and its subdomains, with the start of the path. The longest rule that fits decides.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]

# Suffixes of two labels under which names are registered; any other suffix is the last label.
DOUBLE_SUFFIXES = "co.uk org.uk ac.uk gov.uk com.au net.au org.au co.jp co.nz co.za com.br com.cn com.mx co.in com.tr".split()

PRIOR_PAGES = 10.0  # how many pages a level's parent counts for
MOST_RATE = 0.5  # a host that surely has more bad pages than this is blocked even where that is usual
BOUND_WIDTH = 1.645  # standard deviations below the mean: a one-sided bound of 95 %


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): the host after the first ``://``, A-Z lower-cased, and the path after it.

    Both are empty for null and for texts without ``://``.
    """
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules) -> Column:
    """A struct (rule, verdict) of the longest fitting rule, null where none fits."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def _levels(df: DataFrame) -> DataFrame:
    """Add the registered domain and the suffix of ``host``."""
    labels = F.split("host", r"\.")
    last_two = F.array_join(F.slice(labels, -2, 2), ".")
    double = last_two.isin(DOUBLE_SUFFIXES)
    tail = lambda n: F.when(F.size(labels) >= n, F.array_join(F.slice(labels, -n, n), ".")).otherwise(F.col("host"))
    return df.withColumns(
        {"suffix": F.when(double, last_two).otherwise(F.element_at(labels, -1)), "domain": F.when(double, tail(3)).otherwise(tail(2))}
    )


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, n_pages, n_bad, bad_rate, bad_rate_bound, usual_rate) from labelled pages (host, bad).

    ``usual_rate`` is that of all labelled pages, the same in every row. Rows with a null host or outcome say nothing and are left out. Counts are
    taken by host first, so a host with many pages reaches each shuffle as a few rows.
    """
    hosts = (
        _levels(outcomes.where("host IS NOT NULL AND bad IS NOT NULL").select("host", F.col("bad").cast("int").alias("bad")))
        .groupBy("host", "domain", "suffix")
        .agg(F.count("*").alias("n_pages"), F.sum("bad").alias("n_bad"))
    )

    def rates(level: str, parent: DataFrame, up: str | None) -> DataFrame:
        """Posterior mean of each name at a level, with its parent's mean as prior."""
        keys = [level] if up is None else [level, up]
        counts = hosts.groupBy(*keys).agg(F.sum("n_pages").alias("n"), F.sum("n_bad").alias("k"))
        joined = counts.crossJoin(F.broadcast(parent)) if up is None else counts.join(parent, up)
        mean = (F.col("k") + PRIOR_PAGES * F.col("mean")) / (F.col("n") + PRIOR_PAGES)
        return joined.select(level, mean.alias("mean"))

    overall = hosts.agg(((F.sum("n_bad") + 1) / (F.sum("n_pages") + 2)).alias("mean"))  # one row
    by_suffix = rates("suffix", overall, None)
    by_domain = rates("domain", by_suffix, "suffix")
    a = F.col("n_bad") + PRIOR_PAGES * F.col("mean")
    b = F.col("n_pages") - F.col("n_bad") + PRIOR_PAGES * (1 - F.col("mean"))
    rate = a / (a + b)
    spread = F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    return (
        hosts.join(by_domain, "domain")
        .select("host", "n_pages", "n_bad", rate.alias("bad_rate"), (rate - BOUND_WIDTH * spread).alias("bad_rate_bound"))
        .crossJoin(F.broadcast(overall.select(F.col("mean").alias("usual_rate"))))
    )


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules=None) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_rate_bound) for every row of ``pages`` (page_id, url).

    ``outcomes`` holds (page_id, bad) for labelled pages; a page labelled several
    times counts each time, and nulls are left out. Pages that no rule fits are
    blocked by their host's reputation; hosts without labels are allowed.
    Repeated rows each give a row.
    """
    host, path = url_parts(F.col("url").cast("string"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    labelled = outcomes.select("page_id", "bad").join(parts.select("page_id", "host"), "page_id")
    reputation = host_reputation(labelled.where("host <> ''").select("host", "bad")).select("host", "bad_rate_bound", "usual_rate")
    ruled = parts.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), RULES if rules is None else rules))
    own = F.when(F.col("bad_rate_bound") > F.least("usual_rate", F.lit(MOST_RATE)), F.lit("block")).otherwise(F.lit("allow"))
    return ruled.join(reputation, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fits.rule").alias("rule"),
        F.coalesce(F.col("fits.verdict"), own).alias("verdict"),
        "bad_rate_bound",
    )


def shown_document(url: Column) -> Column:
    """The number of the document that a page shows: the last number in its path. Null where there is none."""
    return F.regexp_extract(url_parts(url)[1], r"([0-9]+)[^0-9]*$", 1).try_cast("long")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every stored page by its URL; a page is bad when the document it shows is labelled poor or toxic."""
    pages = spark.read.parquet(table_path(root, "pages"))
    labels = spark.read.parquet(table_path(root, "labels"))
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    shown = pages.select("page_id", shown_document(F.col("url")).alias("doc_id"))
    return filter_urls(pages, shown.join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("page_id", "bad"))
