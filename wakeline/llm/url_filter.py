"""Check captured URLs against blocklists and allowlists as of their fetch time, using only Spark SQL.

List history is a table of effective-dated entries:

``list_name``
    The list the entry belongs to. Lists change independently of each other.
``scope`` and ``pattern``
    ``domain`` matches a host and its subdomains, ``path`` a host and everything at or below a path, and ``url`` a
    single URL including its query. Patterns are parsed as URLs; the scheme is optional.
``action``
    ``block``, ``allow``, or ``remove`` to delete the pattern from the list.
``effective_at`` and ``expires_at``
    An entry is valid from ``effective_at`` until ``expires_at`` (nullable) or the list's next entry for its pattern.

URLs are normalised before comparison: the host is lowercased, and the scheme, user, port, fragment, tracking
parameters, repeated and trailing slashes and a leading ``www.`` are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.joins import skew_aware_join
from wakeline.operators.ordered import OrderedGroups, lead_value, forward_fill
from wakeline.storage import materialize

# Both lists are in ascending order of precedence.
SCOPES = ["domain", "path", "url"]
ACTIONS = ["remove", "allow", "block"]

# Query parameters that identify the traffic source and don't affect which page is served.
TRACKING_PARAMETER = r"&(?:utm_\w*|gclid|fbclid|msclkid)(?:=[^&]*)?(?=&|$)"

_SCHEME_AND_USER = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_RULE_KEY = ["list_name", "scope", "pattern"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the intervals during which each rule is in effect.

    The columns are ``list_name``, ``scope``, ``pattern``, ``action``, ``valid_from`` and ``valid_to`` (exclusive; null
    if open-ended).

    Entries with the same list, pattern and effective time are deduplicated by action (block, then allow, then remove)
    and then by latest expiry, so duplicate rows have no effect. Entries with no effective time or host, or with an
    unknown scope or action, are ignored. A null list name is treated as an empty string.
    """
    parsed = _with_url_components(
        entries.select(
            "list_name",
            "scope",
            F.col("pattern").alias("url"),
            "action",
            "effective_at",
            "expires_at",
        )
    )
    valid_entries = parsed.filter(
        F.col("scope").isin(SCOPES)
        & F.col("action").isin(ACTIONS)
        & F.isnotnull("effective_at")
        & F.isnotnull("host")
    )
    pattern = F.expr(
        "CASE scope WHEN 'domain' THEN host WHEN 'path' THEN host || path ELSE host || path || query END"
    )
    priority = F.struct(
        _precedence(ACTIONS, "action"), F.isnull("expires_at"), "expires_at", "action"
    )
    changes = materialize(
        valid_entries.withColumns(
            {"pattern": pattern, "list_name": F.coalesce("list_name", F.lit(""))}
        )
        .groupBy(*_RULE_KEY, F.col("effective_at").alias("valid_from"))
        .agg(F.max(priority).alias("terms"))
        .select(*_RULE_KEY, "valid_from", "terms.action", "terms.expires_at")
    )
    return (
        OrderedGroups.of(changes, _RULE_KEY, ["valid_from"])
        .scan(replaced_at=lead_value("valid_from"))
        .rows.select(
            *_RULE_KEY,
            "action",
            "valid_from",
            F.least("expires_at", "replaced_at").alias("valid_to"),
        )
        .filter("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")
    )


def apply_url_rules(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the applied ``rule`` to each capture, based on its ``url`` and ``fetched_at``.

    Matching rules from ``build_validity_intervals`` that are valid at fetch time are ranked by narrowest scope, then
    longest pattern, then block over allow, then last list name. If none matches, or the capture has no time, URL or
    host, ``rule`` is null and ``blocked`` is false. Duplicate rows and other columns are preserved, except that existing
    ``blocked`` and ``rule`` columns are overwritten. All time columns must have the same type.
    """
    intervals = materialize(build_validity_intervals(entries))
    rule = F.struct(*_RULE_KEY, "action", "valid_from", "valid_to")
    priority = F.struct(
        _precedence(SCOPES, "scope"),
        F.length("pattern"),
        _precedence(ACTIONS, "action"),
        "list_name",
    )
    applied_rules = (
        _join_as_of(_listed(captures.select("url", "fetched_at"), intervals), intervals)
        .groupBy("url", "fetched_at")
        .agg(F.max_by(rule, priority).alias("rule"))
    )
    keyed_captures = captures.select(
        "url", "fetched_at", F.struct("*").alias("capture")
    )
    joined = skew_aware_join(
        keyed_captures,
        applied_rules,
        ["url", "fetched_at"],
        [F.spark_partition_id()],
        "left",
    )
    is_blocked = F.col("rule.action").eqNullSafe("block")
    capture = (
        F.col("capture")
        .withField("blocked", is_blocked)
        .withField("rule", F.col("rule"))
    )
    return joined.select(capture.alias("capture")).select("capture.*")


def _precedence(ordered_values: list[str], column: str) -> Column:
    return F.array_position(F.lit(ordered_values), F.col(column))


def _with_url_components(df: DataFrame) -> DataFrame:
    """Add the canonical ``host``, ``path`` and ``query`` of ``url``. A missing path or query is an empty string."""
    stripped_url = F.rtrim(
        F.regexp_replace("url", _SCHEME_AND_USER, ""), F.lit(" \t\r\n")
    )
    host = F.regexp_replace(
        F.lower(F.regexp_extract("rest", r"^(\[[^\]/?#]*\]|[^:/?#]*)", 1)),
        r"^www\.|\.$",
        "",
    )
    path = F.regexp_replace(
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1), r"/(?=/|$)", ""
    )
    parameters = F.concat(F.lit("&"), F.regexp_extract("rest", r"^[^?#]*\?([^#]*)", 1))
    query = F.regexp_replace(
        F.rtrim(F.regexp_replace(parameters, TRACKING_PARAMETER, ""), F.lit("&")),
        "^&",
        "?",
    )
    components = {"host": F.nullif(host, F.lit("")), "path": path, "query": query}
    # A generator blocks predicate pushdown, so each regex is evaluated once no matter how often its result is used.
    component_columns = F.inline(
        F.array(F.struct(*[expr.alias(name) for name, expr in components.items()]))
    )
    return df.withColumn("rest", stripped_url).select(*df.columns, component_columns)


def _listed(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Equi-join each capture to every rule that matches its URL, regardless of when the rule was valid."""
    # Cap suffixes and prefixes at the maximum pattern depth: deeper ones can't match, and very deep URLs have many.
    max_labels, max_segments = intervals.selectExpr(
        "coalesce(max(size(split(pattern, '[.]'))) FILTER (WHERE scope = 'domain'), 1)",
        "coalesce(max(size(split(pattern, '/'))) FILTER (WHERE scope = 'path'), 1)",
    ).first()
    candidates_sql = f"""concat(
        transform(
            sequence(1, least(size(split(host, '[.]')), {max_labels})),
            parts -> struct('domain' AS scope, substring_index(host, '.', -parts) AS pattern)),
        transform(
            sequence(1, least(size(split(path, '/')), {max_segments})),
            parts -> struct('path' AS scope, host || substring_index(path, '/', parts) AS pattern)),
        array(struct('url' AS scope, host || path || query AS pattern)))"""
    parsed_urls = _with_url_components(captures.dropna().distinct()).filter(
        F.isnotnull("host")
    )
    lookup_keys = materialize(parsed_urls).select(
        "url", "fetched_at", F.inline(F.expr(candidates_sql))
    )
    return skew_aware_join(
        lookup_keys,
        intervals.select(*_RULE_KEY).distinct(),
        ["scope", "pattern"],
        ["url", "fetched_at"],
    )


def _join_as_of(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each capture-rule match to the interval valid at fetch time, dropping matches that have none.

    Intervals and captures are unioned into one timeline per rule, and the latest interval is forward-filled. The cost
    scales with the sum of the input sizes rather than their product, and a hot domain's timeline is split into slices.
    """
    interval = F.struct("action", "valid_from", "valid_to").alias("interval")
    interval_starts = intervals.select(
        *_RULE_KEY,
        F.col("valid_from").alias("at"),
        F.lit(False).alias("is_capture"),
        interval,
    )
    capture_events = matches.select(
        *_RULE_KEY,
        F.col("fetched_at").alias("at"),
        F.lit(True).alias("is_capture"),
        "url",
    )
    timeline = materialize(
        interval_starts.unionByName(capture_events, allowMissingColumns=True)
    )
    return (
        OrderedGroups.of(timeline, _RULE_KEY, ["at", "is_capture"])
        .scan(latest=forward_fill("interval"))
        .rows.filter(
            "is_capture AND latest IS NOT NULL AND (latest.valid_to IS NULL OR at < latest.valid_to)"
        )
        .select("url", F.col("at").alias("fetched_at"), *_RULE_KEY, "latest.*")
    )
