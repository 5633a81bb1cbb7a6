"""PII detection by bootstrapped contextual extraction, based on Brin (1998) and Collins and Singer (1999).

Regular expressions find the seeds: email addresses, IP addresses, card numbers and phone numbers. Each seed and
each candidate identifier yields lexical patterns from its context words and its character shape. Confidence is then
propagated through the bipartite graph of patterns and instances: a pattern is trusted if most of its matches are
known instances, and the other matches of a trusted pattern become known. Only built-in Spark functions are used,
and the texts are scanned once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    expr,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    right,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from joulebook.functions.expressions import exprs, quoted, string_array_literal
from joulebook.llm.corpus import deduplicate_by_id, read_corpus
from joulebook.operators.joins import find_hot_keys, salted_join
from joulebook.sources.scratch import checkpoint_rows

SEED_PII_TYPES = ("email", "ip", "card", "phone")
DISCOVERED_PII_TYPE = "identifier"

# Lookbehinds and possessive quantifiers do not affect the matches, but keep long runs linear-time and recursion-free.
_TOKEN_CHAR_PATTERN = r"[\p{L}\p{N}_@%+.-]"
_DIGIT_GROUP_PATTERN = r"[0-9]{1,6}+(?![\p{L}\p{N}_@]|\.[0-9])"
_PII_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Separated digit groups, or a token of six or more characters containing a digit, an at sign or an underscore.
    DISCOVERED_PII_TYPE: (
        rf"(?<!{_TOKEN_CHAR_PATTERN})(?:[+(]?{_DIGIT_GROUP_PATTERN}(?:[\x20()-]{{1,2}}{_DIGIT_GROUP_PATTERN}){{2,7}}"
        rf"|(?=[\p{{L}}%+.-]*+[0-9_@]){_TOKEN_CHAR_PATTERN}{{5,}}[\p{{L}}\p{{N}}])"
    ),
}
_LUHN_SUM = (
    "aggregate(transform(split(reverse(digits), ''), (digit, i) -> int(digit) * (1 + i % 2)), 0, "
    "(total, term) -> total + if(term > 9, term - 9, term))"
)
# Checks on the `value` and `digits` columns that a match must pass to count as a seed.
_VALIDATION_EXPRS = {
    "ip": "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    "card": f"if(length(digits) BETWEEN 13 AND 19, {_LUHN_SUM} % 10 = 0, false)",
    "phone": "length(digits) BETWEEN 9 AND 15",
}
_IS_VALID = (
    "CASE kind "
    + " ".join(
        f"WHEN '{kind}' THEN {check}" for kind, check in _VALIDATION_EXPRS.items()
    )
    + " ELSE true END"
)
_CONTEXT_CHARS = 60
# A trusted pattern must raise the odds that an instance is of its kind by at least this factor.
_MIN_ODDS_RATIO = 3
# Pseudocount of non-PII instances outside every pattern, so that the baseline odds are always defined.
_NEGATIVE_PRIOR_COUNT = 10


def extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract the seeds and any candidate identifiers that do not overlap a seed, with the `patterns` they match.

    Each mention has a `doc_id`, `kind`, `start` and `end`, and a hash of its lowercased value as `instance`.
    """
    extract_exprs = (
        f"struct('{kind}' AS kind, regexp_extract_all(text, {quoted([regex])}, 0) AS found)"
        for kind, regex in _PII_REGEXES.items()
    )
    split_cases = " ".join(
        f"WHEN '{kind}' THEN split(text, {quoted([regex])})"
        for kind, regex in _PII_REGEXES.items()
    )
    # Spark has no function that returns all match offsets, so derive them from the lengths of the gaps between matches.
    matches = (
        docs.filter(col("text").rlike("[0-9_@]"))
        .selectExpr("doc_id", "text", f"inline(array({', '.join(extract_exprs)}))")
        .filter("size(found) > 0")
        .selectExpr("doc_id", "kind", "found", f"CASE kind {split_cases} END AS gaps")
        .selectExpr(
            "doc_id",
            "kind",
            "inline(transform(found, (value, i) -> struct(i, value, gaps[i] AS before, gaps[i + 1] AS after)))",
        )
        .withColumn("digits", regexp_replace("value", "[^0-9]", ""))
        .select(
            *exprs(
                "doc_id",
                "kind",
                "i",
                "length(before) AS gap",
                "length(value) AS chars",
                f"{_IS_VALID} AS valid",
            ),
            xxhash64(lower("value")).alias("instance"),
            array_append(_extract_context_patterns(), _extract_value_shape()).alias(
                "patterns"
            ),
        )
        .repartition("doc_id")
    )
    end = expr("sum(gap + chars) OVER (PARTITION BY doc_id, kind ORDER BY i)")
    spans = (
        matches.withColumn("end", end)
        .filter("valid")
        .withColumn("start", col("end") - col("chars"))
    )
    is_seed = col("kind") != DISCOVERED_PII_TYPE
    doc_window = Window.partitionBy("doc_id")
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = (
        (prev_seed_end > col("start")) | (next_seed_start < col("end"))
    ).eqNullSafe(True)
    mentions = spans.withColumn("stays", is_seed | ~overlaps_seed).filter("stays")
    return mentions.select("doc_id", "kind", "start", "end", "instance", "patterns")


def bootstrap_instances(
    mentions: DataFrame, iterations: int, min_confidence: float, min_instances: int
) -> DataFrame:
    """Return each known `instance` in `mentions` with the seed kind it `resembles`, its `confidence` and its
    supporting pattern (`evidence`). Seeds have confidence 1 and null evidence.

    Instances are distinct values, so duplicate texts have no effect. An instance keeps the confidence of its best
    pattern from the iteration that discovered it, so it cannot reinforce itself and confidence decays with each hop.
    """
    edges = checkpoint_rows(
        mentions.selectExpr("instance", "explode(patterns) AS pattern").distinct()
    )
    pattern_counts = checkpoint_rows(
        edges.groupBy("pattern").count().filter(col("count") >= min_instances)
    )
    hot_patterns = find_hot_keys(pattern_counts, ["pattern"])
    edges = checkpoint_rows(
        salted_join(pattern_counts, edges, ["pattern"], ["instance"], hot=hot_patterns)
    )
    hot_instances = find_hot_keys(edges.groupBy("instance").count(), ["instance"])

    instances = checkpoint_rows(
        mentions.groupBy("instance").agg(
            expr(f"min(nullif(kind, '{DISCOVERED_PII_TYPE}')) AS resembles")
        )
    )
    num_instances = instances.count()
    known = instances.dropna().selectExpr(
        "*", "1D AS confidence", "string(NULL) AS evidence"
    )
    kind_counts = {}
    for _ in range(iterations):
        prev_counts = kind_counts
        kind_counts = dict(known.groupBy("resembles").count().collect())
        if kind_counts == prev_counts:
            break
        known_edges = salted_join(
            known, edges, ["instance"], ["pattern"], hot=hot_instances
        )
        trusted_patterns = _select_discriminative_patterns(
            known_edges, kind_counts, num_instances
        ).filter(col("confidence") >= min_confidence)
        best_match = F.max(
            struct("confidence", "resembles", col("pattern").alias("evidence"))
        ).alias("best")
        candidates = salted_join(
            trusted_patterns, edges, ["pattern"], ["instance"], hot=hot_patterns
        ).groupBy("instance")
        discovered = (
            candidates.agg(best_match)
            .select("instance", "best.*")
            .join(known, "instance", "left_anti")
        )
        known = checkpoint_rows(known.unionByName(discovered))
    return known


def find_personal_data(
    docs: DataFrame,
    iterations: int = 3,
    min_confidence: float = 0.6,
    min_instances: int = 5,
) -> DataFrame:
    """Return one row per PII span: `doc_id`, `kind`, and `start` and exclusive `end` offsets in code points.

    All seeds are returned, and seeds of different kinds may overlap. Every occurrence of an instance discovered by
    `bootstrap_instances` has kind `identifier`, along with the kind it `resembles`, its `confidence` and its
    `evidence`. Confidence ties go to the last kind and pattern in code point order. Texts are searched in full
    regardless of length, and null or empty texts have no spans. Rows with a null id are dropped and ids are
    deduplicated (see `deduplicate_by_id`). Other columns are ignored, and empty input yields an empty result.
    """
    mentions = checkpoint_rows(
        extract_mentions(
            deduplicate_by_id(docs.selectExpr("doc_id", "CAST(text AS string)"))
        )
    )
    known = bootstrap_instances(mentions, iterations, min_confidence, min_instances)
    spans = mentions.drop("patterns")
    is_seed = col("kind") != DISCOVERED_PII_TYPE
    seeds = spans.filter(is_seed).selectExpr(
        "*", "kind AS resembles", "1D AS confidence"
    )
    discovered = salted_join(
        known, spans.filter(~is_seed), ["instance"], ["doc_id", "start"]
    )
    return seeds.unionByName(discovered, allowMissingColumns=True).drop("instance")


def _select_discriminative_patterns(
    known_edges: DataFrame, kind_counts: Mapping[str, int], num_instances: int
) -> DataFrame:
    """Select the patterns that are predictive of a kind, with their `confidence`, from the known instances' edges.

    Confidence is the summed confidence of the pattern's instances of that kind, divided by its total instance count
    plus two. A pattern qualifies if its odds ratio is at least `_MIN_ODDS_RATIO` and its log odds ratio is at least
    two standard errors above zero. This rejects generic contexts such as "the _", even if most instances are of
    one kind.
    """
    kind_count = (
        "map("
        + ", ".join(f"'{kind}', {n}L" for kind, n in kind_counts.items())
        + ")[resembles]"
    )
    contingency_table = [
        "hits",
        "count - hits",
        f"{kind_count} - hits",
        f"{num_instances + _NEGATIVE_PRIOR_COUNT}L - count - {kind_count} + hits",
    ]
    a, b, c, d = (f"({cell} + 0.5D)" for cell in contingency_table)
    min_log_odds_ratio = f"greatest(ln({_MIN_ODDS_RATIO}), 2 * sqrt(1 / {a} + 1 / {b} + 1 / {c} + 1 / {d}))"
    return (
        known_edges.groupBy("pattern", "count", "resembles")
        .agg(*exprs("sum(confidence) AS support", "count(*) AS hits"))
        .filter(f"ln({a} * {d} / ({b} * {c})) >= {min_log_odds_ratio}")
        .selectExpr(
            "pattern", "resembles", "round(support / (count + 2), 9) AS confidence"
        )
    )


def _extract_value_shape() -> Column:
    """Return the character shape of `value`, such as "+9 (999) 999-9999", tagged with the seed checks it passes."""
    shape = regexp_replace(regexp_replace("value", r"\p{L}+", "a"), "[0-9]", "9")
    return concat_ws(
        " ",
        shape,
        *(when(expr(check), f"<{kind}>") for kind, check in _VALIDATION_EXPRS.items()),
    )


def _extract_context_patterns() -> Column:
    """Return up to four patterns, such as "me at _", from the lowercased words `before` and `after` a match."""
    left_words, right_words = (
        regexp_extract_all(
            lower(substring_fn(column, lit(_CONTEXT_CHARS))), lit(r"\p{L}+"), 0
        )
        for substring_fn, column in ((right, "before"), (left, "after"))
    )
    far_left, near_left = (try_element_at(left_words, lit(index)) for index in (-2, -1))
    near_right, far_right = (
        try_element_at(right_words, lit(index)) for index in (1, 2)
    )
    contexts = array(
        concat(near_left, lit(" _")),
        concat(far_left, lit(" "), near_left, lit(" _")),
        concat(near_left, lit(" _ "), near_right),
        concat(lit("_ "), near_right, lit(" "), far_right),
    )
    return array_compact(contexts)


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed count per kind, a SHA-256 digest of its seed spans, and all its spans as a string."""
    docs = read_corpus(spark, data_dir)
    kind_order = f"array_position({string_array_literal([*SEED_PII_TYPES, DISCOVERED_PII_TYPE])}, kind)"
    span = f"struct({kind_order} AS place, start, kind, concat_ws(':', kind, start, end) AS label)"
    spans_by_doc = (
        find_personal_data(docs)
        .groupBy("doc_id")
        .agg(expr(f"sort_array(collect_list({span})) AS found"))
    )
    all_docs = (
        docs.select("doc_id").dropna().distinct().join(spans_by_doc, "doc_id", "left")
    )
    return all_docs.withColumn("found", coalesce("found", array())).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in SEED_PII_TYPES
        ),
        f"sha2(array_join(filter(found, span -> span.kind != '{DISCOVERED_PII_TYPE}').label, ','), 256) AS base_sha256",
        "array_join(found.label, ',') AS spans",
    )
