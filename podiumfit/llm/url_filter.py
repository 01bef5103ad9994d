"""Allows or blocks URLs by pattern rules, using only built-in Spark functions.

A rule is a row ``(rule, kind, verdict, regex, tokens)``. Its regex is searched for in ``//<host><path>?<query>``, and
``tokens`` are complete alphanumeric tokens that every matching URL must contain. Each rule is indexed by its token that
is rarest among the URLs, so a URL is tested only against the few rules indexed by its own tokens. Rules are stored
in a DataFrame, so they scale to millions of entries. Combine the builders' results with ``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    length,
    lit,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from podiumfit.functions.names import column, unique_column_name
from podiumfit.llm.expressions import ascii_lower, null_to_empty, split_words
from podiumfit.operators.skew import broadcast_or_salted_join, salted_join
from podiumfit.sources.inline import inline_table
from podiumfit.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
SITE = "site"
HOST_WORD = "host_word"
WILDCARD = "wildcard"

# Hostname keywords that indicate gambling, adult, pharmacy, advertising and malicious sites.
BLOCKED_HOST_WORDS = """
    casino casinos poker roulette bets betting gambling
    adult porn porno xxx escort escorts
    pills viagra cialis
    ads adserver adtrack clicktrack popunder
    spam phishing malware warez keygen
""".split()

# URL patterns for logins, carts, sessions, ads and executables, which contain no prose.
BLOCKED_WILDCARDS = (
    "/wp-login.php^",
    "/wp-admin/",
    "^add-to-cart=",
    "^phpsessid=",
    "^jsessionid=",
    "/adserver/",
    "/ads/*banner",
    "/download/*.exe^",
)

_SEPARATORS = "^a-z0-9"

# Added to every URL and used as the index key for rules that have no tokens.
_CATCH_ALL_TOKEN = ""


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(null_to_empty(url), r"://([^/?#]*)([^?#]*)([^#]*)", group)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def _distinct_tokens(text: Column) -> Column:
    return array_distinct(split_words(ascii_lower(text), _SEPARATORS))


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"[\\.\[\]{}()*+?^$|]", r"\\$0")


def _build_rules(
    df: DataFrame, kind: str, name: Column, regex: Column, token_source: Column
) -> DataFrame:
    """Build rule rows. Tokens need a delimiter on both sides in ``token_source``, or a URL could extend them."""
    delimiter = f"[{_SEPARATORS}*]"
    tokens = regexp_extract_all(
        ascii_lower(token_source), lit(f"(?<={delimiter})[a-z0-9]+(?={delimiter})"), 0
    )
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(
            concat_ws(" ", lit("A verdict must be allow or block; see the rule"), name)
        )
    )
    fields = {
        "rule": name,
        "kind": lit(kind),
        "verdict": verdict,
        "regex": regex,
        "tokens": tokens,
    }
    return df.select([value.alias(field) for field, value in fields.items()]).filter(
        "regex IS NOT NULL"
    )


def site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``(host, path, verdict)`` rows that match a path prefix on a host and its subdomains."""
    host = ascii_lower(col("host"))
    path = null_to_empty(col("path"))
    regex = concat(
        lit(r"^//(?:[^/?]*\.)?"),
        _escape_regex(host),
        lit("(?![^/?])"),
        _escape_regex(path),
    )
    return _build_rules(
        sites, SITE, concat(host, path), regex, concat(lit("/"), host, lit("/"), path)
    )


def host_word_rules(words: DataFrame) -> DataFrame:
    """Build rules from ``(word, verdict)`` rows that match a whole word in the host: ``bets`` but not ``alphabets``."""
    word = ascii_lower(col("word"))
    regex = concat(
        lit("^//[^/?]*?(?<![a-z0-9])"), _escape_regex(word), lit("(?![a-z0-9])")
    )
    return _build_rules(words, HOST_WORD, word, regex, concat(lit("/"), word, lit("/")))


def wildcard_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from ``(pattern, verdict)`` rows that match anywhere in the URL, ignoring ASCII case.

    ``*`` matches any text, and ``^`` matches the end of the URL or one non-alphanumeric character.
    """
    pattern = col("pattern")

    def char_to_regex(character: Column) -> Column:
        wildcard_regex = when(character == "*", ".*?").when(
            character == "^", rf"(?:[{_SEPARATORS}]|\z)"
        )
        return wildcard_regex.otherwise(_escape_regex(character))

    regex = concat(
        lit("(?is)"), array_join(transform(split(pattern, ""), char_to_regex), "")
    )
    return _build_rules(patterns, WILDCARD, pattern, regex, pattern)


def default_rules(spark: SparkSession) -> DataFrame:
    """Build rules that block ``BLOCKED_HOST_WORDS`` and ``BLOCKED_WILDCARDS``."""
    words = inline_table(
        spark,
        [(word, BLOCK) for word in BLOCKED_HOST_WORDS],
        "word string, verdict string",
    )
    patterns = inline_table(
        spark,
        [(text, BLOCK) for text in BLOCKED_WILDCARDS],
        "pattern string, verdict string",
    )
    return host_word_rules(words).unionByName(wildcard_rules(patterns))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent ``token`` in ``url_tokens (target, token)``."""
    rule_tokens = (
        rules.withColumn("token", explode_outer("tokens"))
        .drop("tokens")
        .fillna({"token": _CATCH_ALL_TOKEN})
    )
    rule_tokens = materialize(rule_tokens)
    n_tokens = rule_tokens.count()
    matched = broadcast_or_salted_join(
        url_tokens,
        rule_tokens.select("token").distinct(),
        ["token"],
        "target",
        "left_semi",
        size=n_tokens,
    )
    counts = broadcast_or_salted_join(
        rule_tokens, matched.groupBy("token").count(), ["token"], "regex", size=n_tokens
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return counts.groupBy("rule", "kind", "verdict", "regex").agg(
        F.min(sort_key)["token"].alias("token")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    url_column: str = "url",
    id_column: str = "page_id",
) -> DataFrame:
    """Add ``host``, ``path``, ``verdict``, and the highest-priority matching ``rule`` and ``rule_kind`` to every row.

    Site rules take precedence, then the longest rule, then ``block``. An unmatched URL is allowed and has a null
    rule; so is one that is null or lacks ``://``, unless a rule matches everything. Each distinct URL is evaluated
    once, and ``id_column`` is used only to salt hot URLs. Duplicate rows are preserved; empty input gives empty output.
    """
    url = column(url_column).cast("string")
    target_col = unique_column_name("target", pages)
    best_rule_col = unique_column_name("best", pages)
    pages = pages.withColumn(
        target_col,
        concat(lit("//"), url_host(url), url_path(url), _extract_url_part(url, 3)),
    )
    targets = materialize(pages.select(col(target_col).alias("target")).distinct())
    url_tokens = targets.withColumn(
        "token",
        explode(array_append(_distinct_tokens(col("target")), _CATCH_ALL_TOKEN)),
    )

    index = materialize(index_rules(rules, url_tokens))
    candidates = broadcast_or_salted_join(
        url_tokens, index, ["token"], "target", "inner", size=index.count()
    )
    # Unlike rlike, regexp_instr caches the compiled pattern while consecutive rows share it.
    matches = candidates.filter(regexp_instr("target", col("regex")) > 0)
    rank = struct(
        (col("kind") == SITE).alias("is_site"),
        length("rule").alias("size"),
        "verdict",
        "rule",
        "kind",
    )
    best_rules = matches.groupBy(col("target").alias(target_col)).agg(
        F.max(rank).alias(best_rule_col)
    )
    new_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "verdict": coalesce(col(best_rule_col)["verdict"], lit(ALLOW)),
        "rule": col(best_rule_col)["rule"],
        "rule_kind": col(best_rule_col)["kind"],
    }
    return (
        salted_join(pages, best_rules, [target_col], column(id_column))
        .withColumns(new_columns)
        .drop(target_col, best_rule_col)
    )
