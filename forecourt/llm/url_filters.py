"""Allow and block URLs by pattern rules, without testing every rule against every URL.

Each rule is indexed by its rarest literal token: an alphanumeric sequence that every matching URL must contain, and
that occurs in the fewest input URLs. Joining on a URL's tokens yields its candidate rules, and only their regular
expressions are evaluated. Rules are a DataFrame, so a list of millions needs no broadcast.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup_join
from forecourt.session import materialize

RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# An alphanumeric sequence next to a wildcard may be only part of a URL's token.
_LITERAL_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Every URL gets this token. It is the index key for rules with no literal token.
_MATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, the ``host`` and ``path`` of its ``url``, the matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lowercased; the path continues to a
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows are preserved.

    A rule (:data:`RULE_SCHEMA`) matches its host and all subdomains, if its path is a prefix of the URL's. A ``*``
    matches any text within the host or the path, and a null or empty host or path matches everything. The longest rule
    wins, with ties going to ``block`` over ``allow``. Rules without a verdict are ignored. If no rule matches, ``rule``
    is null and the verdict is ``default``.
    """
    url = F.coalesce("url", F.lit(""))
    urls = pages.select(
        "page_id",
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("address", F.concat("host", "path"))
    tokens = urls.select(
        "address",
        F.explode(
            F.array_append(_extract_tokens("address", _TOKEN_PATTERN), _MATCH_ALL_TOKEN)
        ).alias("token"),
    )
    rule_index = materialize(_index_by_rarest_token(_compile_rules(rules), tokens))
    matches = tokens.join(rule_index, "token").filter(
        F.regexp_like("address", F.col("pattern"))
    )
    best_matches = matches.groupBy("address").agg(
        F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("winner")
    )
    return lookup_join(urls, best_matches, ["address"]).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Build each rule's text, its regular expression over host and path, and its literal tokens."""
    host = _lower_ascii(F.coalesce(F.nullif("host", F.lit("")), F.lit("*")))
    path = F.coalesce("path", F.lit(""))
    host_pattern = F.replace(_escape_regex(host), F.lit("*"), F.lit("[^/]*"))
    # The first match of the text after a wildcard is sufficient, so use an atomic group to avoid backtracking.
    path_pattern = F.regexp_replace(_escape_regex(path), r"\*([^*]*)", "(?>.*?$1)")
    return rules.filter(F.isnotnull("verdict")).select(
        "verdict",
        F.concat(host, path).alias("rule"),
        F.concat(
            F.lit(r"(?s)\A(?:[^/]*\.)?"), host_pattern, F.lit(r"(?=/|\z)"), path_pattern
        ).alias("pattern"),
        _extract_tokens(
            F.concat(host, F.lit("/"), path, F.lit("*")), _LITERAL_TOKEN_PATTERN
        ).alias("tokens"),
    )


def _index_by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    rule_tokens = rules.withColumn("token", F.explode_outer("tokens")).fillna(
        _MATCH_ALL_TOKEN, ["token"]
    )
    with_counts = lookup_join(
        rule_tokens, url_tokens.groupBy("token").count(), ["token"]
    )
    rarest_token = F.min(F.struct(F.zeroifnull("count"), "token"))["token"]
    return with_counts.groupBy("verdict", "rule", "pattern").agg(
        rarest_token.alias("token")
    )


def _extract_tokens(text: Column | str, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 0))


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"[\p{Punct}&&[^*]]", r"\\$0")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
