"""Detect and mask credentials with regex patterns and randomness tests, using only DataFrame operations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    col,
    concat,
    expr,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from fairnight.execution import checkpoint
from fairnight.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_rows,
    select_keyed_texts,
    merge_spans,
    with_collected_list,
)
from fairnight.llm.randomness import select_random_tokens, with_randomness_tests
from fairnight.operators.joins import null_safe_join

# Tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")
# Patterns for a value assigned to a credential-like name, a cloud access key id, and a long hexadecimal number.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_NUMBER_PATTERN = r"[0-9a-f]{16,}"
MIN_ASSIGNED_CHARS = 12
# Alphabets used to split a token into parts. A key may contain either pair of separators (+/ or _-), but never both.
_PART_ALPHABETS = {
    "base62": "[A-Za-z0-9]",
    "base64": "[A-Za-z0-9+/]",
    "base64url": "[A-Za-z0-9_-]",
}
_SPAN_COLUMNS = (*DOCUMENT_KEY, "kind", "start", "end", "secret_start", "secret_end")


@dataclass(frozen=True)
class RandomnessRule:
    """Thresholds for flagging random-looking tokens. The tests have little statistical power below 20 characters."""

    min_chars: int = 20
    false_discovery_rate: float = 0.05


def find_secrets(
    documents: DataFrame, rule: RandomnessRule = RandomnessRule()
) -> DataFrame:
    """Return one row per secret in the documents (``doc_id``, ``text``). Secrets in duplicate rows are reported once.

    The kinds ``assign``, ``access`` and ``hex`` are leftmost, non-overlapping regex matches. ``random`` is any other
    long token that passes the ``randomness`` tests, whose thresholds are derived from all tokens in the corpus.
    A token that matches no alphabet or fails as a whole, such as a path containing a key, is split on its separators
    and its long parts are tested. Overlapping random parts are merged into one secret, which may therefore include
    text adjacent to a key. Kinds may overlap, but a token fully contained in a regex match is not reported again.

    Returns the document key, ``kind``, ``start`` and exclusive ``end`` as 0-based code point offsets, and
    ``secret_start`` and ``secret_end``, which are UTF-8 byte offsets and exclude the name in an assignment.
    """
    patterns = (
        ASSIGNMENT_PATTERN,
        ACCESS_KEY_PATTERN,
        HEX_NUMBER_PATTERN,
        _token_pattern("[A-Za-z0-9+/_-]", rule),
    )
    matches = checkpoint(
        _find_match_spans(
            select_keyed_texts(documents), dict(zip(SECRET_KINDS, patterns))
        )
    )
    tokens = matches.filter("kind = 'random'")
    token_spans = checkpoint(_find_random_spans(tokens, rule))
    remaining_tokens = null_safe_join(
        tokens,
        token_spans.select(*DOCUMENT_KEY, "start").hint("merge"),
        [*DOCUMENT_KEY, "start"],
        "left_anti",
    )
    part_spans = _merge_overlapping_parts(
        _find_random_spans(_parts(remaining_tokens, rule), rule)
    )

    spans = (
        matches.filter("kind <> 'random'")
        .select(*_SPAN_COLUMNS)
        .unionByName(token_spans)
        .unionByName(part_spans)
    )
    max_end_expr = f"max(if(kind = 'random', 0, end)) OVER (PARTITION BY {', '.join(DOCUMENT_KEY)} ORDER BY start) AS reach"
    return (
        spans.selectExpr("*", max_end_expr)
        .filter("kind <> 'random' OR end > reach")
        .drop("reach")
    )


def scan_secrets(
    documents: DataFrame, rule: RandomnessRule = RandomnessRule()
) -> DataFrame:
    """Return each document's ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``).

    Spans are sorted by start, then in ``SECRET_KINDS`` order. The list is empty if the text is null or has no secrets.
    """
    kind_rank = array_position(lit(list(SECRET_KINDS)), col("kind")).alias("rank")
    secrets = find_secrets(documents, rule).select(
        *DOCUMENT_KEY, "start", kind_rank, "end", "kind"
    )
    with_spans = with_collected_list(
        select_keyed_texts(documents).drop("text"), secrets, DOCUMENT_KEY, "spans"
    )
    return with_spans.selectExpr(
        "doc_id",
        "transform(spans, s -> struct(s.kind kind, s.start start, s.end end)) AS spans",
    )


def mask_secrets(
    documents: DataFrame,
    mask: str = "[SECRET]",
    rule: RandomnessRule = RandomnessRule(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``. Overlapping secrets share one mask.

    When a text changes, ``length_column`` is updated to its new character count. All rows and all other columns are
    preserved. Null texts and texts without secrets are unchanged.
    """
    secrets = find_secrets(documents, rule).selectExpr(
        *DOCUMENT_KEY, "secret_start AS start", "secret_end AS end"
    )
    with_spans = with_collected_list(
        select_keyed_rows(documents), merge_spans(secrets), DOCUMENT_KEY, "spans"
    )
    # Slice as binary for constant-time offset access; a string would be rescanned from the start for every span.
    gaps_expr = """transform(array(binary(string(row.text))), data -> zip_with(
        concat(array(0L), spans.end),
        concat(spans.start, array(bigint(length(data)))),
        (start, end) -> string(substring(data, int(start) + 1, int(end - start)))))[0]"""
    masked = array_join(expr(gaps_expr), mask)
    row = col("row")
    updates = {
        "text": masked,
        **({length_column: length(masked)} if length_column else {}),
    }
    for name, value in updates.items():
        row = row.withField(
            name, when(size("spans") > 0, value).otherwise(col("row")[name])
        )
    return with_spans.select(row.alias("row")).select("row.*")


def _token_pattern(alphabet: str, rule: RandomnessRule) -> str:
    return f"{alphabet}{{{rule.min_chars},}}={{0,2}}"


def _find_random_spans(candidates: DataFrame, rule: RandomnessRule) -> DataFrame:
    tokens = candidates.selectExpr(
        *_SPAN_COLUMNS, "trim(TRAILING '=' FROM secret) AS token"
    )
    return select_random_tokens(
        checkpoint(with_randomness_tests(tokens)), rule.false_discovery_rate
    ).select(*_SPAN_COLUMNS)


def _parts(tokens: DataFrame, rule: RandomnessRule) -> DataFrame:
    """Extract the long single-alphabet substrings of each token, excluding the whole token.

    In paths, leading and trailing lowercase segments are split off so they cannot pass the tests as part of a key.
    """
    match_arrays = (
        _extract_matches(name, _token_pattern(alphabet, rule))
        for name, alphabet in _PART_ALPHABETS.items()
    )
    texts = tokens.selectExpr(
        *_SPAN_COLUMNS, "secret AS text", "secret RLIKE '^[a-z0-9]*/' AS is_path"
    )
    matches = texts.select(
        *DOCUMENT_KEY,
        "start",
        "end",
        "secret_start",
        "is_path",
        inline(concat(*match_arrays)),
    )
    running_window = f"OVER (PARTITION BY {', '.join(DOCUMENT_KEY)}, start, kind ORDER BY number ROWS UNBOUNDED PRECEDING)"
    trim_len_template = "if(is_path, length(regexp_extract({}, '^[a-z0-9/]*/', 0)), 0)"
    prefix_len = trim_len_template.format("found")
    suffix_len = trim_len_template.format("reverse(found)")
    with_offsets = matches.filter("found IS NOT NULL").selectExpr(
        "*",
        f"substring(found, {prefix_len} + 1, length(found) - {prefix_len} - {suffix_len}) AS secret",
        f"sum(gap_chars + length(found)) {running_window} - {suffix_len} AS through",
    )
    parts = with_offsets.filter(
        f"length(secret) BETWEEN {rule.min_chars} AND end - start - 1"
    )
    return parts.selectExpr(
        *DOCUMENT_KEY,
        "'random' AS kind",
        "secret",
        "start + through - length(secret) AS start",
        "start + through AS end",
        "secret_start + through - length(secret) AS secret_start",
        "secret_start + through AS secret_end",
    ).distinct()


def _merge_overlapping_parts(parts: DataFrame) -> DataFrame:
    """Merge overlapping parts into one span. Tokens are ASCII, so byte and character lengths are equal."""
    starts = parts.select(*DOCUMENT_KEY, "kind", "start", "secret_start").distinct()
    merged = null_safe_join(
        merge_spans(parts), starts.hint("merge"), [*DOCUMENT_KEY, "start"]
    )
    return merged.withColumn("secret_end", expr("secret_start + end - start"))


def _extract_matches(kind: str, pattern: str) -> Column:
    """Return an array of the regex matches in ``text``, each with the length of the gap since the previous match."""
    matches = regexp_extract_all("text", lit(pattern), 0)
    gaps = split("text", pattern)

    def build_match_struct(pair: Column, index: Column) -> Column:
        gap_sizes = length(pair["gap"]).alias("gap_chars"), octet_length(
            pair["gap"]
        ).alias("gap_bytes")
        return struct(
            lit(kind).alias("kind"),
            index.alias("number"),
            pair["found"].alias("found"),
            *gap_sizes,
        )

    match_structs = transform(
        arrays_zip(matches.alias("found"), gaps.alias("gap")), build_match_struct
    )
    return when(col("text").rlike(pattern), match_structs).otherwise(array())


def _find_match_spans(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Compute match spans from running totals of gap and match lengths, since Spark does not return match offsets."""
    match_array = concat(
        *(_extract_matches(kind, pattern) for kind, pattern in patterns.items())
    )
    matches = (
        texts.select(*DOCUMENT_KEY, inline(match_array))
        .filter("found IS NOT NULL")
        .distinct()
    )
    running_window = f"OVER (PARTITION BY {', '.join(DOCUMENT_KEY)}, kind ORDER BY number ROWS UNBOUNDED PRECEDING)"
    secret = when(
        col("kind") == "assign", regexp_extract("found", ASSIGNMENT_PATTERN, 2)
    ).otherwise(col("found"))
    with_offsets = matches.withColumn("secret", secret).selectExpr(
        "*",
        f"sum(gap_chars + length(found)) {running_window} AS end",
        f"sum(gap_bytes + length(found)) {running_window} AS secret_end",
    )
    return with_offsets.filter(
        f"kind <> 'assign' OR length(secret) >= {MIN_ASSIGNED_CHARS}"
    ).selectExpr(
        *DOCUMENT_KEY,
        "kind",
        "secret",
        "end - length(found) AS start",
        "end",
        "secret_end - length(secret) AS secret_start",
        "secret_end",
    )
