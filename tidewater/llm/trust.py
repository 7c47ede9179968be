"""URL filtering by rules and by trust spread over the links between hosts.

A url that a rule covers gets the rule's verdict. For all others the host graph
decides: trust flows from hosts that rules allow along their links, distrust
flows from blocked hosts against the links, to those that link to them. Both are
personalised PageRanks over host edges; a host with more distrust than trust is
blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.sources.tables import read_table

#: (host, start of the path, verdict); a host covers its subdomains.
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
DAMPING = 0.85
#: Rank that may still be on its way when the spreading stops, which it never does while new hosts are reached.
TOLERANCE = 1e-2
STEPS_A_TABLE = 8
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)"""
#: The rest of a tag up to its href and the value of that, after any other attributes.
_HREF = r"""(?=[\s/])(?:[\s/]*+(?!href\s*+=)[^\s=/>"']++(?:\s*+=\s*+""" + _VALUE + r")?+)*+[\s/]*+href\s*+=\s*+(" + _VALUE + ")"
#: Tags with links, and whole comments and elements without markup, so that no link is found in these.
_PIECE = r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|template|textarea)\b.*?(?:</\1\s*>|\z)|(?:a|area|base)" + _HREF + ")"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty for a null url or one without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumn("host", F.coalesce(host, F.lit(""))).withColumn(
        "path", F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def _whole_url(link: Column, base: Column) -> Column:
    """``link`` if it names its host, else ``base``; null for links that are no places, as mail addresses."""
    bare = F.trim(F.translate(F.regexp_replace(link, "^[\"']|[\"']$", ""), "\t\r\n", ""))
    return F.when(bare.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), bare).when(F.startswith(bare, F.lit("//")), F.concat(F.lit("http:"), bare)).when(
        ~bare.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), base)


def page_links(pages: DataFrame) -> DataFrame:
    """The links that ``pages`` (url, html) hold to other hosts, as (source, target), repeated ones included."""
    def hrefs(tags: str) -> Column:
        return F.transform(F.filter("pieces", lambda p: p.rlike(rf"(?i)^<(?:{tags})[\s/]")), lambda p: F.regexp_extract(p, r"(?is)^<\w+" + _HREF, 1))

    # The array around the pieces has them searched once for each page, not once for each use.
    pieces = F.explode(F.array(F.regexp_extract_all("html", F.lit(_PIECE), F.lit(0))))
    found = with_host_and_path(pages).select(F.col("host").alias("source"), pieces.alias("pieces")).select(
        "source", _whole_url(F.coalesce(F.get(hrefs("base"), F.lit(0)), F.lit("")), F.lit("")).alias("base"), F.explode(hrefs("a|area")).alias("link"))
    return with_host_and_path(found.select("source", _whole_url(F.col("link"), F.col("base")).alias("url"))).select(
        "source", F.col("host").alias("target")).where("source <> '' AND target <> '' AND source <> target")


def _matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that covers host and path, as (rule, verdict); null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    return F.coalesce(*[F.when(((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) & F.startswith(F.col("path"), F.lit(path)),
                               F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))) for host, path, verdict in ordered])


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust of every host that either reaches.

    ``links`` has (source, target), repeated links counting as often; ``seeds`` has
    (host, allowed, blocked), the weights that rank returns to. Trust follows links
    and distrust runs against them. A host shares its rank among its edges by their
    number; rank that ends at a host without edges is lost to all alike.
    Returns (host, trust, distrust).
    """
    counted = stored(links.where("source IS NOT NULL AND target IS NOT NULL AND source <> target").groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("n")), "host-links")
    both = counted.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "n").unionByName(
        counted.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), "n"))
    out = both.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    edges = stored(both.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("all")).alias("share")), "host-edges")
    weights = seeds.where("host IS NOT NULL").select("host", F.expr("stack(2, 'trust', double(allowed), 'distrust', double(blocked)) AS (kind, weight)"))
    total = weights.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = stored(weights.where("weight > 0").groupBy("kind", "host").agg(F.sum("weight").alias("weight")).join(
        F.broadcast(total), "kind").select("kind", "host", (F.col("weight") / F.col("total")).alias("seed")), "host-seeds")
    rank, left, reached, before = start.withColumnRenamed("seed", "rank"), 1.0, 0, -1
    while left > tolerance or reached > before:
        for _ in range(STEPS_A_TABLE):
            moved = rank.join(edges, ["kind", "host"]).select("kind", F.col("to").alias("host"), (damping * F.col("rank") * F.col("share")).alias("rank"))
            rank = moved.unionByName(start.select("kind", "host", ((1 - damping) * F.col("seed")).alias("rank"))).groupBy("kind", "host").agg(
                F.sum("rank").alias("rank"))
            left *= damping
        rank = stored(rank, "host-ranks")
        before, reached = reached, rank.count()
    one = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return rank.groupBy("host").agg(one("trust"), one("distrust"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Add host, path, ``rule``, ``verdict`` (allow or block), ``trust`` and ``distrust`` to every row of ``pages`` (url).

    ``links`` has (source, target) hosts. Seeds are hosts with urls that a rule
    covers, weighted by how many. A host that nothing reaches, as an empty one, is
    allowed. Columns of these names in ``pages`` are replaced.
    """
    names = ("host", "path", "rule", "verdict", "trust", "distrust")
    ruled = with_host_and_path(pages.drop(*names)).withColumn("_by_rule", _matching_rule(RULES if rules is None else rules))
    seeds = ruled.where("_by_rule IS NOT NULL").groupBy("host").agg(
        F.count_if(F.col("_by_rule.verdict") == "allow").alias("allowed"), F.count_if(F.col("_by_rule.verdict") == "block").alias("blocked"))
    ranks = stored(spread_trust(links, seeds), "host-trust")
    by_links = F.when(F.coalesce("distrust", F.lit(0.0)) > F.coalesce("trust", F.lit(0.0)), "block").otherwise("allow")
    return ruled.join(ranks, "host", "left").select(
        *[c for c in pages.columns if c not in names], "host", "path", F.col("_by_rule.rule").alias("rule"),
        F.coalesce("_by_rule.verdict", by_links).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page, by the rules and by the links that the pages hold."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return judge_urls(pages.drop("html"), page_links(pages)).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
