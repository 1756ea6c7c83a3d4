"""Allow or block pages by URL rules and, where no rule fits, by the link graph of their hosts.

Hosts that only allow rules fit are trusted seeds, hosts with blocked pages are distrusted ones. A
page divides itself among the hosts that it names, and a host's pages count alike.

Trust runs along links as a personalised PageRank. Its part in the plain PageRank tells which share of
a host's standing comes from trusted hosts. Distrust runs against the links: it tells how often someone
who follows them from a host ends at blocked pages. A host is blocked if its distrust exceeds its share
of trust by LIMIT. Both lie between 0 and 1, however large the graph is, so one odd link among many
pages blocks nobody. Pages that a rule blocks weigh on hosts that link to them, not on their own host.
Hosts that pages only link to are part of the graph; rules for whole hosts make them seeds too.
All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.session import checkpoint_root

#: (verdict, host, path): a rule fits its host and all subdomains if the URL's path starts with its path.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

ROUNDS = 8
DAMPING = 0.85
#: Distrust beyond the share of trust from which a host is blocked.
LIMIT = 0.2
#: Tasks over which the pages of one host are spread when they meet its verdict.
SPREAD = 16

#: Host names in a page: in absolute links and as plain text.
_HOST = r"(?<![A-Za-z0-9.@-])(?:[A-Za-z0-9](?:[A-Za-z0-9-]{0,62})\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9.-]*[A-Za-z0-9])"


def judge_pages(pages: DataFrame, rules: tuple = RULES, rounds: int = ROUNDS) -> DataFrame:
    """For each page: page_id, host, path, rule and verdict.

    rule is the longest rule that fits, as host and path, else null. A null url, or one without
    ://, has an empty host and path, fits no rule and is allowed. Rows repeat as they come; other
    columns than page_id, url and html are ignored, and a null html has no links.
    """
    named = pages.select("page_id", "html", *_host_and_path(F.col("url").cast("string")))
    longest = _longest_rule(rules)
    judged = named.select("page_id", "host", "path", longest.rule.alias("rule"), longest.verdict.alias("verdict"))
    hosts = host_verdicts(judged, host_links(named), rules, rounds)
    final = F.coalesce("verdict", "host_verdict", F.lit("allow"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))
    blocked = hosts.where("host_verdict = 'block'").select("host", "host_verdict", salts.alias("_salt"))
    salted = judged.withColumn("_salt", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int"))
    return salted.join(blocked, ["host", "_salt"], "left").select("page_id", "host", "path", "rule", final.alias("verdict"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between hosts from pages with host and html: source, target and links.

    A page counts 1 in all, divided among the hosts that it names and the domain that its host belongs to.
    """
    named = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_HOST), F.lit(0)), _lower))
    targets = F.array_union(F.coalesce(named, F.array().cast("array<string>")), F.array(_parent("host")))
    others = pages.where("host <> ''").select("host", F.filter(targets, lambda x: (x != "") & (x != F.col("host"))).alias("targets"))
    links = others.select(F.col("host").alias("source"), F.size("targets").alias("named"), F.explode("targets").alias("target"))
    return links.groupBy("source", "target").agg(F.sum(1 / F.col("named")).alias("links"))


def host_verdicts(judged: DataFrame, links: DataFrame, rules: tuple = RULES, rounds: int = ROUNDS) -> DataFrame:
    """host and host_verdict of all hosts with pages, from pages with host and verdict and from links between hosts.

    A host without pages is judged as its front page would be, and links to the domain that it belongs to.
    """
    checkpoint_root(judged.sparkSession)
    blocked = F.count_if(F.col("verdict") == "block")
    allowed = F.count_if(F.col("verdict") == "allow")
    trusted = F.when(blocked == 0, allowed / F.count("*")).otherwise(0.0)
    crawled = judged.where("host <> ''").groupBy("host").agg((blocked / F.count("*")).alias("bad"), trusted.alias("good"), F.count("*").alias("pages")).checkpoint()
    links = links.checkpoint()
    others = links.select(F.explode(_domains(F.col("target"))).alias("host")).distinct().join(crawled, "host", "left_anti").checkpoint()
    verdict = F.coalesce(_longest_rule(rules).verdict, F.lit(""))
    front = others.withColumn("path", F.lit("/")).select("host", (verdict == "block").cast("double").alias("bad"), (verdict == "allow").cast("double").alias("good"))
    hosts = crawled.drop("pages").union(front).checkpoint()
    shares = links.join(crawled, links["source"] == crawled["host"]).select("source", "target", (F.col("links") / F.col("pages")).alias("share"))
    upward = others.select(F.col("host").alias("source"), _parent("host").alias("target"), F.lit(1.0).alias("share")).where("target <> ''")
    scores = host_scores(hosts, shares.union(upward).checkpoint(), rounds)
    verdicts = scores.select("host", F.when(F.col("distrust") > LIMIT + F.col("trust") / F.col("rank"), "block").otherwise("allow").alias("host_verdict"))
    return verdicts.join(crawled, "host", "left_semi")


def host_scores(hosts: DataFrame, shares: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """PageRank over hosts with host, good and bad, and over links with source, target and share.

    Returns host, trust (PageRank with `good` as the seeds), rank (with all hosts as seeds) and distrust
    (how likely links lead from the host to blocked pages). A source's shares add up to at most 1.
    """
    scores = hosts.select("host", "bad", F.col("good").alias("trust"), F.lit(1.0).alias("rank"), F.lit(0.0).alias("distrust"))
    for n in range(1, rounds + 1):
        share = F.col("share")
        passed = shares.join(scores, shares["source"] == scores["host"]).groupBy(F.col("target").alias("host")).agg(F.sum(share * F.col("trust")).alias("trust_in"), F.sum(share * F.col("rank")).alias("rank_in"))
        blame = F.col("bad") + (1 - F.col("bad")) * F.col("distrust")
        blamed = shares.join(scores, shares["target"] == scores["host"]).groupBy(F.col("source").alias("host")).agg(F.sum(share * blame).alias("blame"))
        damped = lambda found: DAMPING * F.coalesce(found, F.lit(0.0))
        new = ((1 - DAMPING) * F.col("good") + damped("trust_in")).alias("trust"), (1 - DAMPING + damped("rank_in")).alias("rank"), damped("blame").alias("distrust")
        scores = hosts.join(passed, "host", "left").join(blamed, "host", "left").select("host", "bad", *new)
        if n % 2 == 0 or n == rounds:
            scores = scores.checkpoint()
    return scores.drop("bad")


def _host_and_path(url: Column) -> tuple[Column, Column]:
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (_lower(F.coalesce(F.regexp_extract(url, rest, 1), F.lit(""))).alias("host"), F.coalesce(F.regexp_extract(url, rest, 2), F.lit("")).alias("path"))


def _lower(text: Column) -> Column:
    """Lower-case A-Z only, so that host names of other scripts stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _parent(host: str) -> Column:
    """The domain that a host belongs to, empty if that is a top-level one."""
    return F.regexp_extract(host, r"^[^.]+\.(.+\..+)$", 1)


def _domains(host: Column) -> Column:
    """A host and all domains that it belongs to, without the top-level one."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def _longest_rule(rules: tuple) -> Column:
    """The longest rule that fits the columns host and path: size, rule and verdict, else null."""
    fits = [F.when(_fits(host, path), F.struct(F.lit(len(host + path)).alias("size"), F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, host, path in rules]
    return F.array_max(F.array(*fits))


def _fits(host: str, path: str) -> Column:
    return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
