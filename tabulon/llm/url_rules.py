"""Allow and block rules for page URLs, matched through a blocked Bloom filter and an exact join.

Each rule lists a host and the start of a path.  A URL can only meet a rule
through one of a few keys: an end of its host with as many labels as some rule's
host has, and a start of its path as long as some rule's path.  A blocked Bloom
filter (one 64-bit word per block, so a lookup touches one word) drops nearly all
keys that no rule lists; a hash join with the rules removes the rest.

A list of single URLs, of any length, may stand beside the rules.  It is matched in
the same two steps, by canonical URL: spellings that lead to the same page are one.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.tables import read_columns

#: (rule, verdict): a host, with all its subdomains, and the start of a path.
PAGE_RULES = [
    ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"),
]

#: Verdict on a URL that no listed rule fits.
UNLISTED = "allow"

#: Blocks of the filter at most: 16 MB as a table, whatever the length of the list.
MAX_BLOCKS = 1 << 20
_BITS_PER_KEY, _PROBES = 16, 4

PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '^(?:.*?)://([^/?#]*)', 1, 's'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '^(?:.*?)://[^/?#]*([^?#]*)', 1, 's') AS path
    FROM pages
), rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN LATERAL (
    SELECT * FROM rules r
    WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
    ORDER BY length(r.host || r.path) DESC LIMIT 1
) r ON true
"""


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _plain_escapes(text: Column) -> Column:
    """``text`` with escaped letters, digits and ``-._~`` spelled out, and capital digits in all other escapes."""

    def spelled(part: Column, at: Column) -> Column:
        digits, rest = F.upper(F.substring(part, 1, 2)), part.substr(F.lit(3), F.length(part))
        char = F.call_function("chr", F.conv(digits, 16, 10).cast("long"))
        escape = F.when(char.rlike("^[A-Za-z0-9._~-]$"), char).otherwise(F.concat(F.lit("%"), digits))
        return F.when(at == 0, part).when(part.rlike("^[0-9A-Fa-f]{2}"), F.concat(escape, rest)).otherwise(F.concat(F.lit("%"), part))

    return F.when(text.contains("%"), F.array_join(F.transform(F.split(text, "%"), spelled), "")).otherwise(text)


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` segments followed."""

    def follow(above: Column, segment: Column) -> Column:
        up = F.slice(above, F.lit(1), F.greatest(F.size(above) - 1, F.lit(0)))
        return F.when(segment == "..", up).when(segment == ".", above).otherwise(F.concat(above, F.array(segment)))

    # A path that ends in a dot segment names a folder.
    segments = F.split(F.regexp_replace(F.substring(path, 2, 1 << 30), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    followed = F.concat(F.lit("/"), F.array_join(F.aggregate(segments, F.array().cast("array<string>"), follow), "/"))
    return F.when(path.contains("/."), followed).otherwise(path)


def canonical_url(url: Column) -> Column:
    """Host, path and query of ``url`` in one spelling; null for a null url or one without a host.

    Scheme, fragment, the scheme's own port and a dot after the host are left out,
    escapes are unified and dot segments followed; an empty path is ``/``.
    """
    scheme = F.lower(F.regexp_extract(url, r"(?s)^(.*?)://", 1))
    port = F.when(scheme == "http", r":(80)?$").when(scheme == "https", r":(443)?$").otherwise(":$")
    host = F.regexp_replace(F.regexp_replace(url_host(url), port, F.lit("")), r"\.(?=$|:)", "")
    path = _without_dots(_plain_escapes(url_path(url)))
    query = _plain_escapes(F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]+)", 1))
    return F.when(host != "", F.concat(host, F.when(path == "", "/").otherwise(path), query))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """The bits of a key within its block's word."""
    code = F.xxhash64(key, F.lit(1))
    places = [F.shiftrightunsigned(code, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(_PROBES)]
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in places])


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of the ``key`` column: (block, word), one row per block in use."""
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("word"))


def might_be_listed(candidates: DataFrame, filter_blocks: DataFrame, blocks: int) -> DataFrame:
    """The rows of ``candidates`` whose ``key`` the filter may hold: all that are listed and a few others."""
    # The filter has no more than MAX_BLOCKS rows.
    found = candidates.withColumn("block", _block(F.col("key"), blocks)).join(F.broadcast(filter_blocks), "block")
    bits = _bits(F.col("key"))
    return found.where(F.col("word").bitwiseAND(bits) == bits).drop("block", "word")


def _filter_size(keys: DataFrame) -> int:
    return max(1, min(MAX_BLOCKS, keys.count() * _BITS_PER_KEY // 64))


def listed_urls(urls: DataFrame, listed: DataFrame) -> DataFrame:
    """The different canonical URLs (key) of ``urls`` (url) that are also in ``listed`` (url)."""
    asked, known = (t.select(canonical_url(F.col("url")).alias("key")).where("key IS NOT NULL").distinct() for t in (urls, listed))
    blocks = _filter_size(known)
    return might_be_listed(asked, bloom_blocks(known, blocks), blocks).join(known, "key", "left_semi")


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame | None = None) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by ``rules`` (rule, verdict).

    A rule such as ``example.org/es/`` fits its host and all subdomains if the
    path starts with the rule's; of several the longest wins (of equally long
    ones the first in the alphabet).  Returns page_id, host, path, rule (null if
    none fits) and verdict.  A URL that no rule fits is blocked if the ``url`` column
    of ``blocked`` holds it in any spelling, else it gets ``UNLISTED``.  A null url,
    or one without ``://``, has an empty host and path and fits nothing.  Repeated
    rows are judged each; other columns are left out.
    """
    if blocked is not None:
        judged = judge_urls(pages.select(F.struct("page_id", "url").alias("page_id"), "url"), rules)
        key = canonical_url(F.col("page_id.url"))
        found = listed_urls(pages, blocked).withColumn("verdict_on_url", F.lit("block"))
        # URLs without a key fit nothing; keys of their own deal them to all tasks.
        judged = judged.withColumn("key", F.coalesce(key, F.xxhash64("page_id.page_id").cast("string"))).join(found, "key", "left")
        verdict = F.when(F.col("rule").isNull(), F.coalesce("verdict_on_url", "verdict")).otherwise(F.col("verdict"))
        return judged.select(F.col("page_id.page_id").alias("page_id"), "host", "path", "rule", verdict.alias("verdict"))
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    listed = rules.where(F.col("rule").contains("/")).groupBy("rule").agg(F.min("verdict").alias("verdict"))
    host, labels = F.substring_index("rule", "/", 1), F.size(F.split(F.substring_index("rule", "/", 1), r"\."))
    # As many rows as rules differ in labels and path length, which the length of a URL bounds.
    shapes = listed.select(labels.alias("labels"), (F.length("rule") - F.length(host)).alias("length")).distinct().collect()
    keys = [
        F.when(
            (F.size(F.split("host", r"\.")) >= s["labels"]) & (F.length("path") >= s["length"]),
            F.concat(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["length"])),
        )
        for s in shapes
    ]
    if not keys:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(UNLISTED)})
    blocks = _filter_size(listed)
    urls = parts.where("host != ''").select("host", "path").distinct()
    candidates = urls.select("host", "path", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    possible = might_be_listed(candidates, bloom_blocks(listed.select(F.col("rule").alias("key")), blocks), blocks)
    hits = possible.join(listed, possible["key"] == listed["rule"])
    order = F.struct(-F.length("rule"), "rule")
    best = hits.groupBy("host", "path").agg(F.min_by(F.struct("rule", "verdict"), order).alias("best"))
    # Pages without a host fit no rule; a place of their own deals them to all tasks.
    place = F.when(F.col("host") == "", F.xxhash64("page_id")).otherwise(0).alias("place")
    judged = parts.select("*", place).join(best.withColumn("place", F.lit(0).cast("long")), ["host", "path", "place"], "left")
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(UNLISTED)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the page rules on every page's URL."""
    pages = read_columns(spark, tables_dir, "pages", "page_id", "url")
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for rule, verdict in PAGE_RULES])
    return judge_urls(pages, spark.range(1).select(F.inline(rules)))
