"""URL filter: allow and block rules, and trust spread over the link graph for the rest.

Rules decide about the urls that they fit. For all other urls their host decides:
personalised PageRank carries trust from hosts with allowed pages along links, and
distrust from hosts with blocked pages against them, since a page answers for what
it links to. Blocked hosts spread distrust even if none of their pages is known. A host whose distrust exceeds its trust is blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dumpling.llm.storage import saved

#: Share of a host's score that goes on along its links.
DAMPING = 0.85
ROUNDS = 16
#: Rounds after which the scores are saved, so that plans stay short.
ROUNDS_PER_SAVE = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The host of a url in an attribute or in text, also one that takes its scheme from the page.
_LINKED_HOST = r"""(?<=[:"'=])//([^/?#\s"'<>]{1,255})"""

#: ``(verdict, host, beginning of the path)``; a host stands for its subdomains too.
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(rules: list[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits; of equally long ones, the last in the list."""
    text = verdict = F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        text = F.when(fits, rule_host + rule_path).otherwise(text)
        verdict = F.when(fits, decision).otherwise(verdict)
    return text, verdict


def host_links(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``src, dst, n, verdict``: how often pages of one host link to another host.

    ``pages`` has ``host`` and ``html``. All urls in a page count as links, names without ``//`` before them don't.
    The other host has pages too, or a rule for the whole host fits it. ``verdict`` is that
    rule's decision on hosts without pages, else null.
    """
    named = pages.select(F.col("host").alias("src"), F.explode(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1)).alias("dst"))
    counts = named.withColumn("dst", F.translate("dst", _UPPER, _LOWER)).where("src <> '' and dst <> src").groupBy("src", "dst").agg(F.count("*").alias("n"))
    crawled = pages.select(F.col("host").alias("dst"), F.lit(True).alias("crawled")).distinct()
    _, decision = _first_rule([r for r in rules if r[2] in ("", "/")], F.col("dst"), F.lit("/"))
    verdict = F.when(F.col("crawled").isNull(), decision)
    return counts.join(crawled, "dst", "left").withColumn("verdict", verdict).where("crawled or verdict is not null").select("src", "dst", "n", "verdict")


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of several graphs at once: ``kind, host, score``.

    ``edges`` has ``kind, src, dst, n`` and ``seeds`` has ``kind, host, seed`` with seeds
    that sum to 1 in each kind. Score that reaches a host without links ends there.
    """
    total = edges.groupBy("kind", "src").agg(F.sum("n").alias("total"))
    shares = saved(edges.join(total, ["kind", "src"]).select("kind", "src", "dst", (F.col("n") / F.col("total")).alias("share")), "host-links")
    start = saved(seeds, "host-seeds")
    scores = start.withColumnRenamed("seed", "score")
    for done in range(1, ROUNDS + 1):
        passed = shares.join(scores.withColumnRenamed("host", "src"), ["kind", "src"]).select(
            "kind", F.col("dst").alias("host"), (F.col("score") * F.col("share") * DAMPING).alias("score")
        )
        own = start.select("kind", "host", (F.col("seed") * (1 - DAMPING)).alias("score"))
        scores = passed.union(own).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if done % ROUNDS_PER_SAVE == 0:
            scores = saved(scores, "host-scores")
    return scores


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for each row of ``pages`` (``page_id, url, html``).

    ``rule`` is the longest rule that fits, or null; then the host's trust and distrust
    decide. Hosts that neither reaches are allowed, also the empty host of null and
    malformed urls. Each repeated row gives a row and counts as a page.
    """
    host, path = F.col("host"), F.col("path")
    rule, decision = _first_rule(rules, host, path)
    judged = (
        pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .withColumn("rule", rule)
        .withColumn("decision", decision)
    )
    links = saved(host_links(pages.select(url_host(F.col("url")).alias("host"), "html"), rules), "host-link-counts")
    edges = links.select(F.lit("allow").alias("kind"), "src", "dst", "n").union(
        links.select(F.lit("block"), F.col("dst"), F.col("src"), "n")
    )
    known = judged.where("decision is not null and host <> ''").groupBy(F.col("decision").alias("kind"), "host").agg(F.count("*").alias("n"))
    # a blocked host without pages counts as one page; an allowed one has no links to carry its trust on
    known = known.union(links.where("verdict = 'block'").select("verdict", "dst", F.lit(1).cast("long")).distinct())
    totals = known.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = known.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("seed"))
    score = spread(edges, seeds).groupBy("host").agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(name) for k, name in (("allow", "trust"), ("block", "distrust"))]
    )
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    return judged.join(score, "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("decision", F.when(distrust > trust, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
