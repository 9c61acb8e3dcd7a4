"""URL verdicts from host and path rules, and from a tree of path templates.

Addresses under a rule are labelled by it.  All others are judged by what the
labels say about pages built alike: each host's paths form a tree of templates
in which segments that vary from page to page are wildcards.  Sibling branches
with like shares of blocked pages pool their evidence, and a template is
rejected where the smoothed share of blocked pages among its labelled ones is high.
A template without labelled pages is judged by the branches of its nearest
ancestor that has some.
Everything here is made of built-in SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawstats.llm.common import stored

WILDCARD = "*"


def host_of(url: Column) -> Column:
    """From the first ``://`` up to the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the ``rules`` (``host/path`` and verdict) that fits, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    out = F.lit(None).cast("string")
    for pattern, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = pattern.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        out = F.when(fits, F.lit(pattern)).otherwise(out)
    return out


def _segments(path: Column) -> Column:
    """Lower-case path segments; one with a digit, or longer than any name, varies from page to page."""
    named = F.filter(F.split(F.lower(path), "/"), lambda s: s != "")
    return F.transform(named, lambda s: F.when(s.rlike(r"[0-9%*]") | (F.length(s) > 40), WILDCARD).otherwise(s))


def _inherited(tree: DataFrame, smoothing: float) -> DataFrame:
    """The ``share`` that each template without labelled pages takes from its nearest labelled ancestor.

    Rules label whole branches, so a branch counts once, however many pages it
    has.  Few labelled branches thus never condemn the clean pages of another one.
    """
    nodes = F.explode(F.transform(F.sequence(F.lit(0), F.size("template")), lambda i: F.struct(F.slice("template", 1, i).alias("above"), F.get("template", i).alias("name"))))
    branches = (
        tree.where("labelled > 0")
        .select("host", "blocked", "labelled", nodes.alias("node"))
        .groupBy("host", "node.above", "node.name")
        .agg((F.sum("blocked") / F.sum("labelled")).alias("share"))
    )
    ancestors = branches.groupBy("host", "above").agg(((F.sum("share") + smoothing / 2) / (F.count("*") + smoothing)).alias("share"))
    return (
        tree.where("labelled = 0")
        .select("host", "template", nodes.alias("node"))
        .select("host", "template", "node.above")
        .join(ancestors, ["host", "above"])
        .groupBy("host", "template")
        .agg(F.max_by("share", F.size("above")).alias("share"))
    )


def templates(counts: DataFrame, *, variety: int = 20, nested: int = 2) -> DataFrame:
    """``counts`` with the ``template`` of each row's ``segments``.

    A branch of a host's tree with more than ``variety`` names below it that hardly
    repeat has a wildcard there; its siblings keep their names.  The tree is gone
    through ``nested`` times, each time with the wildcards found before, so that
    many varying levels may lie below one another.
    """
    out = counts.withColumn("template", F.col("segments"))
    for _ in range(nested):
        parts = out.select(
            "host", "segments", "pages",
            F.explode(F.transform("template", lambda s, i: F.struct(i.alias("level"), F.slice("template", 1, i).alias("above"), s.alias("name")))).alias("part"),
        ).select("host", "segments", "pages", "part.*")
        varying = (
            parts.groupBy("host", "above", "name")
            .agg(F.sum("pages").alias("pages"))
            .groupBy("host", "above")
            .agg(F.count("*").alias("names"), F.sum("pages").alias("pages"))
            .where((F.col("names") > variety) & (F.col("pages") < 2 * F.col("names")))
            .select("host", "above")
        )
        # Only the levels to replace come back, so most rows are not gathered again.
        levels = parts.join(varying, ["host", "above"]).groupBy("host", "segments").agg(F.collect_list("level").alias("varying"))
        name = F.transform("template", lambda s, i: F.when(F.array_contains("varying", i), WILDCARD).otherwise(s))
        out = out.join(levels, ["host", "segments"], "left").withColumn("template", F.when(F.col("varying").isNull(), F.col("template")).otherwise(name)).drop("varying")
    return out


def rejected_templates(counts: DataFrame, *, smoothing: float = 2.0, purity: float = 0.8) -> DataFrame:
    """The paths (``host``, ``segments``) whose template is rejected.

    ``counts`` has ``host``, ``segments``, ``pages``, ``blocked`` and ``labelled``.
    """
    paths = templates(counts)
    tree = paths.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    known = (
        tree.where("labelled > 0")
        .withColumn("parent", F.slice("template", 1, F.greatest(F.size("template") - 1, F.lit(0))))
        .withColumn("band", F.round(F.col("blocked") / F.col("labelled"), 1))
    )
    pooled = known.groupBy("host", "parent", "band").agg(
        ((F.sum("blocked") + smoothing / 2) / (F.sum("labelled") + smoothing)).alias("share")
    )
    rejected = known.join(pooled.where(F.col("share") >= purity), ["host", "parent", "band"]).select("host", "template")
    inherited = _inherited(tree, smoothing).where(F.col("share") >= purity).select("host", "template")
    return paths.join(rejected.union(inherited), ["host", "template"]).select("host", "segments")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    Reads ``page_id`` and ``url`` alone.  ``rules`` are pairs like
    ``("example.com/en/", "block")`` with the verdicts ``allow`` and ``block``.
    A null address, one without ``://`` and one whose host has no labelled
    pages are allowed.  Repeated rows each get their row.
    """
    verdicts = F.create_map(*[F.lit(x) for rule in rules for x in rule]) if rules else F.create_map().cast("map<string,string>")
    parsed = (
        pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("label", verdicts[F.col("rule")])
        .withColumn("segments", _segments(F.col("path")))
    )
    counts = stored(parsed.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count_if(F.col("label") == "block").alias("blocked"), F.count("label").alias("labelled")
    ), "path-counts")
    rejected = rejected_templates(counts).withColumn("rejected", F.lit(True))
    return parsed.join(rejected, ["host", "segments"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("label", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict")
    )
