"""Match URLs against pattern rules without evaluating every rule on every URL.

A pattern is matched against the lowercase host followed by the path and the query:

* a leading ``||`` anchors it to the host or to one of its parent domains,
* a trailing ``|`` anchors it to the end,
* ``*`` matches anything, and ``^`` matches the end or a separator such as ``/``, ``?`` or ``:``.

Each rule is indexed by its literal token that occurs in the fewest URLs. Joining on a URL's tokens
yields a small set of candidate rules, and only their regular expressions are evaluated.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.relational import bloom_prefilter, broadcast_or_materialize
from tillbook.workspace import materialize

RULE_COLUMNS = "pattern string, verdict string, priority int"

_TOKEN_CHARS = "A-Za-z0-9"
# Added to every URL as the join key for rules that have no literal token.
_MATCH_ALL_TOKEN = ""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: after the first ``://``, up to ``/``, ``?`` or ``#``."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each ``page_id`` with its ``host``, ``path``, winning ``pattern`` and ``verdict``.

    Matching rules are ranked by highest ``priority``, then longest pattern, then ``block`` over
    ``allow``. If none matches, the pattern is null and the verdict is ``default``. A null URL, or
    one without ``://``, has an empty host and path. Long URLs are not truncated. Duplicate pages
    and null ids are preserved. Rules missing a pattern or verdict are ignored, as are extra
    columns. Empty input produces no rows.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_df = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        F.regexp_extract(url, "://[^/?#]*([^#]*)", 1).alias("rest"),
    )
    normalized_url = F.concat("host", "rest")
    tokens = F.array_union(
        F.split(normalized_url, f"[^{_TOKEN_CHARS}]+"), F.array(F.lit(_MATCH_ALL_TOKEN))
    )
    url_tokens = parsed_df.withColumn("token", F.explode(tokens))

    candidates = url_tokens.join(
        broadcast_or_materialize(index_rules(rules, url_tokens.select("token"))),
        "token",
    )
    matches = candidates.filter(F.regexp_like(normalized_url, "regex"))
    rank = F.struct("priority", F.length("pattern"), "verdict", "pattern")
    best_matches = (
        matches.select(*parsed_df.columns, rank.alias("rule"))
        .unionByName(parsed_df.withColumn("copy", F.lit(1)), allowMissingColumns=True)
        .groupBy(*parsed_df.columns)
        .agg(F.max("rule").alias("rule"), F.count("copy").alias("copies"))
    )
    return best_matches.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(
        "page_id",
        "host",
        F.substring_index("rest", "?", 1).alias("path"),
        "rule.pattern",
        F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its least frequent ``token`` in ``url_tokens``."""
    rules = rules.select("pattern", "verdict", "priority").dropna(
        subset=["pattern", "verdict"]
    )
    # Require a boundary on both sides; otherwise the token could be part of a longer one.
    token_regex = f"(?<=[^{_TOKEN_CHARS}*])[{_TOKEN_CHARS}]+(?=[^{_TOKEN_CHARS}*])"
    rule_tokens = rules.filter(F.col("pattern") != "").withColumn(
        "token", F.explode_outer(F.regexp_extract_all("pattern", F.lit(token_regex), 0))
    )
    token_counts = (
        bloom_prefilter(url_tokens, rule_tokens, "token").groupBy("token").count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    rarest_token = F.coalesce(F.min(sort_key)["token"], F.lit(_MATCH_ALL_TOKEN)).alias(
        "token"
    )
    indexed_rules = (
        rule_tokens.join(token_counts, "token", "left")
        .groupBy(*rules.columns)
        .agg(rarest_token)
    )
    return materialize(
        indexed_rules.withColumn("regex", _pattern_to_regex(F.col("pattern"))),
        "url-rules",
    )


def _pattern_to_regex(pattern: Column) -> Column:
    body = F.regexp_replace(pattern, r"\A\|\||\|\z", "")
    body = F.regexp_replace(body, r"[\\.+?$|()\[\]{}]", r"\\$0")
    body = F.replace(body, F.lit("*"), F.lit(".*"))
    body = F.replace(body, F.lit("^"), F.lit(rf"(?:[^{_TOKEN_CHARS}_.%-]|\z)"))
    return F.concat(
        F.lit("(?s)"),
        F.when(pattern.startswith("||"), r"\A(?:[^/?]*\.)?").otherwise(""),
        body,
        F.when(pattern.endswith("|"), r"\z").otherwise(""),
    )
