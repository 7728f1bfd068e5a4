"""URL verdicts from fixed host rules and from rules mined from labelled URLs.

Fixed rules name a host and the beginning of a path; a rule holds for its host
and all subdomains, and the longest one that fits decides.  URLs without one
are judged by association rules: FP-growth finds combinations of URL tokens
that labelled URLs share, and those that point to blocked URLs with enough
confidence and support are kept.  A mined rule is indexed under its rarest
token, so a URL meets only rules that share it.  Labels can come from anywhere;
``shown_labels`` takes them from the pages themselves.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
end, A-Z taken as a-z; the path follows up to ``?``, ``#`` or the end.  A null
URL or one without ``://`` has an empty host and path and is allowed.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

from gearshift.llm.components import written

#: Host, path prefix and verdict.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
BLOCKED = "label=block"
#: Words in a host's name that mark sites no corpus wants.
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "pills", "poker", "porn", "sex", "spam",
            "viagra", "xxx")
#: Most host labels or path segments in a token.
DEPTH = 4
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(rest, F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fixed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """Struct of ``rule`` (host and path) and ``verdict`` of the longest fitting rule, or null."""
    longest = sorted(rules, key=lambda r: (-len(r[0]) - len(r[1]), r))
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for name, start, verdict in reversed(longest):
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(start))
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def shown_labels(pages: DataFrame, words: tuple[str, ...] = UNWANTED, least: int = 200) -> DataFrame:
    """``page_id`` and ``blocked`` of pages (page_id, url, html), from what they show.

    A page is to be blocked if its host holds one of ``words``, or if its html has
    fewer than ``least`` characters of readable text.
    """
    readable = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|\s+", "")
    named = F.arrays_overlap(host_words(F.col("url")), F.array(*[F.lit(w) for w in words]))
    return pages.select("page_id", (F.coalesce(named, F.lit(False)) | (F.char_length(readable) < least)).alias("blocked"))


def host_words(url: Column) -> Column:
    return F.array_remove(F.split(host(url), "[^a-z]+"), "")


def url_tokens(url: Column) -> tuple[Column, Column]:
    """Tokens of a URL: those of which a rule may hold several, and those of which it holds one at most.

    The first are endings of the host of up to ``DEPTH`` labels and beginnings of the
    path of up to as many segments, digits as 0; the second are words of the host and query keys.
    """
    labels = F.reverse(F.split(host(url), r"\."))
    segments = F.filter(F.split(F.regexp_replace(path(url), "[0-9]+", "0"), "/"), lambda s: s != "")

    def chain(parts: Column, name: str, mark: str, backwards: bool) -> Column:
        def joined(k: Column) -> Column:
            some = F.slice(parts, 1, k)
            return F.concat(F.lit(name), F.array_join(F.reverse(some) if backwards else some, mark))

        return F.transform(F.filter(F.sequence(F.lit(1), F.lit(DEPTH)), lambda k: k <= F.size(parts)), joined)

    keys = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    single = F.concat(F.transform(host_words(url), lambda w: F.concat(F.lit("word="), w)),
                      F.transform(keys, lambda k: F.concat(F.lit("query="), k)))
    return F.concat(chain(labels, "host=", ".", True), chain(segments, "path=", "/", False)), F.array_distinct(single)


def _all_tokens(url: Column) -> Column:
    several, single = url_tokens(url)
    return F.concat(several, single)


def _met(has: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of ``has`` (with an array ``has``) next to each of ``rules`` (with an array ``tokens``) that they hold whole.

    A rule is looked up under its least frequent token, ``rarest``, only.
    """
    return (has.select("*", F.explode("has").alias("rarest")).join(rules, "rarest")
            .where(F.size(F.array_except("tokens", "has")) == 0).drop("rarest"))


def mine_rules(urls: DataFrame, support: float = 0.0005, confidence: float = 0.5, least: int = 10) -> DataFrame:
    """Token combinations that point to blocked URLs: ``tokens``, ``rarest``, ``confidence`` and ``support``.

    ``urls`` has url and blocked (boolean).  A rule must hold for at least the
    share ``support`` of all labelled URLs and for ``least`` of them that are
    blocked.  A combination is left out if some of its tokens already make a rule.

    FP-growth gets one basket for each token of which a rule holds only one, so a basket
    stays small however many query keys a URL has.  What it finds is then
    counted on whole URLs.
    """
    several, single = url_tokens(F.col("url"))
    known = written(urls.where("url is not null and blocked is not null").select("blocked", several.alias("several"), single.alias("single")))
    total = known.count()
    enough = max(least, support * total)
    marks = F.when(F.col("blocked"), F.array(F.lit(BLOCKED))).otherwise(F.array().cast("array<string>"))
    baskets = written(known.select(F.explode_outer("single").alias("one"), "several", marks.alias("marks")).select(
        F.concat("several", F.array_compact(F.array("one")), "marks").alias("items")))
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, enough / max(baskets.count(), 1))).fit(baskets)
    itemsets = model.freqItemsets.where(F.array_contains("items", BLOCKED) & (F.size("items") > 1))

    has = known.select("blocked", F.concat("several", "single").alias("has"))
    counts = has.select(F.explode("has").alias("token")).groupBy("token").count()
    tokens = itemsets.select(F.array_sort(F.array_remove("items", BLOCKED)).alias("tokens"))
    found = tokens.select("tokens", F.explode("tokens").alias("token")).join(counts, "token").groupBy("tokens").agg(
        F.min_by("token", F.struct("count", "token")).alias("rarest"))
    held = _met(has, found.withColumnRenamed("rarest", "key").withColumn("rarest", F.col("key"))).groupBy("tokens", "key").agg(
        F.count("*").alias("n"), F.count_if("blocked").alias("bad"))
    good = written(held.where((F.col("bad") >= enough) & (F.col("bad") >= confidence * F.col("n"))).select(
        "tokens", F.col("key").alias("rarest"), (F.col("bad") / F.col("n")).alias("confidence"), (F.col("bad") / total).alias("support")))
    parts = good.select("rarest", "tokens")
    wider = _met(good.select(F.col("tokens").alias("has")), parts).where(F.size("tokens") < F.size("has")).select(
        F.col("has").alias("tokens")).distinct()
    return good.join(wider, "tokens", "left_anti")


def matched_rules(urls: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    """``key`` and highest confidence of the URLs that hold all tokens of a mined rule."""
    has = urls.select(key, _all_tokens(F.col("url")).alias("has"))
    return _met(has, rules.select("tokens", "rarest", "confidence")).groupBy(key).agg(F.max("confidence").alias("confidence"))


def url_verdicts(pages: DataFrame, labels: DataFrame, support: float = 0.0005, confidence: float = 0.5) -> DataFrame:
    """Per page_id: host, path, rule, verdict and the confidence of a mined rule, if one fits.

    ``labels`` has page_id and blocked.  Rows that repeat a page_id are each
    judged by their own URL for fixed rules, and together for mined ones.
    """
    known = pages.select("page_id", "url").join(labels.select("page_id", "blocked"), "page_id").checkpoint()
    mined = matched_rules(pages, mine_rules(known, support, confidence), "page_id")
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    judged = parts.withColumn("fixed", fixed_rule(F.col("host"), F.col("path"))).join(mined, "page_id", "left")
    learned = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fixed.rule").alias("rule"),
                         F.coalesce("fixed.verdict", learned).alias("verdict"), "confidence")
