"""Allow and block rules for web pages, carried over to aliases of a page.

A rule names a host and a path. It fits that host, its subdomains and every
path that begins with its own; the longest fitting rule decides. Pages that
redirect to each other or name each other as canonical are the same page
under several addresses: if a rule blocks one address, all addresses without a
rule of their own are blocked too. An address that a rule allows stays allowed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrec.llm.components import connected_components
from basketrec.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, like ``example.com/de/``, that fits; NULL if none does. ``rules`` maps rules to verdicts."""
    chosen = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        chosen = F.when(fits, rule) if chosen is None else chosen.when(fits, rule)
    return F.lit(None).cast("string") if chosen is None else chosen


def _address(url: Column) -> Column:
    """An address without its scheme and fragment, which never lead to another page.

    Addresses that merely look alike, by a last slash or a parameter, stay
    apart unless a page links them.
    """
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]+)", 1)
    return F.concat(url_host(url), F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/")), query)


# A tag up to its end; a ``>`` in a quoted value does not end it.
_LINK_TAG = r"""(?i)<(?:link|meta|base)\b(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _unquoted(value: Column) -> Column:
    return F.regexp_replace(value, r"""(?s)^(["'])(.*?)(?:\1.*)?\z""", "$2")


def _attribute(tag: Column, name: str) -> Column:
    """The value of a tag's attribute, character references decoded; empty if it has none."""
    value = _unquoted(F.regexp_extract(tag, rf"""(?i)[\s"'/]{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", 1))

    def decoded(text: Column, reference: Column) -> Column:
        number = F.regexp_extract(reference, r"(?i)^&#x?0*([0-9a-f]+)", 1)
        code = F.when(reference.rlike("(?i)^&#x"), F.conv(number, 16, 10)).otherwise(number).cast("int")
        return F.replace(text, reference, F.char(code))

    # Only ASCII characters are written as numbers in addresses; others are percent-encoded.
    numbers = F.lit(r"(?i)&#(?:0*(?:3[2-9]|[4-9][0-9]|1[01][0-9]|12[0-6])|x0*[2-7][0-9a-f]);")
    return _once(value, lambda text: F.regexp_replace(
        F.reduce(F.array_distinct(F.regexp_extract_all(text, numbers, F.lit(0))), text, decoded), r"(?i)&amp;", "&"))


def _without_dots(url: Column) -> Column:
    """``url`` with the ``.`` and ``..`` steps of its path taken."""
    origin = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    path = F.regexp_replace(url_path(url), r"(/\.\.?)\z", "$1/")

    def step(taken: Column, name: Column) -> Column:
        return (F.when(name == ".", taken).when(name == "..", F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(1))))
                .otherwise(F.concat(taken, F.array(name))))

    steps = F.reduce(F.split(path, "/"), F.array().cast("array<string>"), step)
    rest = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(.*)\z", 1)
    return F.when(path.rlike(r"/\.\.?/"), F.concat(origin, F.array_join(steps, "/"), rest)).otherwise(url)


def _resolved(base: Column, target: Column) -> Column:
    """The full url that ``target`` means on a page at ``base``; ``base`` itself if it is empty."""
    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_replace(url_path(base), r"[^/]*\z", "")
    full = (F.when(target == "", base)
            .when(target.rlike(r"(?i)^[a-z][a-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
            .when(target.startswith("/"), F.concat(origin, target))
            .when(target.startswith("?"), F.concat(origin, url_path(base), target))
            .when(target.startswith("#"), F.concat(F.regexp_replace(base, r"(?s)#.*\z", ""), target))
            .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), target)))
    return _once(full, _without_dots)


def link_targets(url: Column, html: Column) -> Column:
    """The full urls that a page's canonical links and its redirects name.

    Relative targets start from the page's folder, or from the address in its
    ``base`` tag. Targets that are no web addresses are left out.
    """
    def named(tag: Column) -> Column:
        # A redirect's content is a number of seconds and a url, like ``0; url=http://example.com``.
        content = F.regexp_replace(_attribute(tag, "content"), r"(?i)^\s*[\d.]*\s*[;,]?\s*(url\s*=\s*)?", "")
        return F.trim(F.when(tag.rlike("(?i)^<link") & _attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"), _attribute(tag, "href"))
                      .when(tag.rlike("(?i)^<meta") & _attribute(tag, "http-equiv").rlike(r"(?i)^\s*refresh\s*$"), _unquoted(content)))

    def found(tags: Column) -> Column:
        base_tag = F.get(F.filter(tags, lambda tag: tag.rlike(r"""(?i)^<base\b.*[\s"'/]href\s*=""")), F.lit(0))
        base = F.coalesce(F.trim(_attribute(base_tag, "href")), F.lit(""))
        targets = F.filter(F.transform(tags, named), lambda target: target != "")
        return F.when(F.size(targets) > 0, _once(_once(base, lambda href: _resolved(url, href)), lambda start: F.transform(
            targets, lambda target: _resolved(start, target)))).otherwise(F.array().cast("array<string>"))

    tags = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(_LINK_TAG), F.lit(0))
    return F.filter(_once(tags, found), lambda target: target.rlike("(?i)^https?://"))


def judge_pages(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Without a rule, a page is blocked if an alias is blocked by one, and
    allowed otherwise. Pages that share an address are aliases, and so is every
    address that a page names, whether it has a row of its own or not. An address that
    a third of all pages name only ties each of them to the smallest page id.
    """
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.create_map(F.lit(""), F.lit(""))

    def is_blocked(target: Column) -> Column:
        return F.coalesce(F.try_element_at(verdicts, fitting_rule(url_host(target), url_path(target), rules)) == "block", F.lit(False))

    linked = pages.select(F.col("page_id").cast("long"), "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                          link_targets(F.col("url"), F.col("html")).alias("targets"))
    ruled = linked.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = materialize(ruled.withColumn("verdict", F.try_element_at(verdicts, F.col("rule")))
                         .withColumn("names_blocked", F.exists("targets", is_blocked)), "judged-pages")

    urls = F.filter(F.concat(F.array(_without_dots(F.col("url"))), "targets"), lambda target: target.contains("://"))
    named = materialize(judged.where("page_id IS NOT NULL").select("page_id", F.explode(urls).alias("target"))
                        .select("page_id", _address(F.col("target")).alias("address")).distinct(), "page-addresses")
    first = materialize(named.groupBy("address").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
                        .drop("n"), "shared-addresses")
    aliases = materialize(connected_components(named.join(first, "address"), "page_id", "first"), "aliases")
    placed = judged.join(aliases, judged["page_id"] == aliases["id"])
    blocked = materialize(placed.where("verdict = 'block' OR names_blocked").select("component_id").distinct(), "blocked-components")
    spread = materialize(aliases.join(blocked, "component_id").select(F.col("id").alias("page_id"), F.lit("block").alias("by_alias")), "blocked-aliases")
    by_target = F.when(F.col("names_blocked"), "block")
    return judged.join(spread, "page_id", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_target, "by_alias", F.lit("allow")).alias("verdict"))
