"""License detection by TF-IDF similarity to templates, with inheritance from the nearest enclosing license file."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    forall,
    from_json,
    least,
    lit,
    ln,
    lower,
    map_from_arrays,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from fairnight.execution import checkpoint, row_count, with_expensive_columns
from fairnight.llm.corpus import text_or_empty
from fairnight.llm.license_templates import RESERVED, UNKNOWN, get_builtin_templates
from fairnight.operators.joins import lookup_join
from fairnight.sources.columns import conform_to_schema

# Matches a word, or a version number without its "v" prefix.
_TERM_PATTERN = r"(?!v\d)\p{L}[\p{L}\p{N}]*|\p{N}[\p{N}.]*(?<!\.)"
_TEXT_KEY = ["content", "is_license_file"]
_PASSAGE_KEY = [*_TEXT_KEY, "passage"]
# Delimiters for sentences, lines, paragraphs and blocks, respectively.
_PASSAGE_DELIMITERS = (r"[.!?] +|\n", r"\n", r"\n[^\p{L}\p{N}\n]*\n", r"\n[ \t]*\n")
# Approximate size of a row with path columns, relative to a narrow row.
_PATH_ROW_WEIGHT = 10
# Maximum number of cells in a term-by-template matrix worth inlining in the query plan for prefiltering.
_PLAN_CELLS = 500_000


@dataclass(frozen=True)
class LicenseRules:
    """Thresholds and patterns for detecting license statements."""

    # Minimum cosine similarity between a passage and a template.
    min_similarity: float = 0.6
    # Minimum number of terms a passage must share with a template, capped at the template's distinct term count.
    # Without this, a single rare word could reach any similarity threshold.
    min_terms: int = 3
    # An additional regex that a statement must match. An empty pattern disables the filter.
    legal_words: str = ""
    # Regex for the names of files that declare the license of their directory.
    license_files: str = (
        r"(?i)^((un)?licen[cs]e|copying|copyright)([-_][\w.-]*)?(\.(txt|md|rst|lesser|lib))?$"
    )


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    rules: LicenseRules = LicenseRules(),
) -> DataFrame:
    """Detect the license of each file (``doc_id``, ``repository``, ``path``, ``text``).

    The full text is searched for headers and notices by splitting it into passages: sentences, lines, paragraphs,
    comment blocks and, for license files, the entire file. Passages are compared with the ``templates`` (``license``,
    ``text``) by cosine similarity of sparse TF-IDF vectors. IDF is computed over the templates, so a file's result
    does not depend on the rest of the corpus. A file with no license of its own inherits from the license file in its
    own directory or the nearest ancestor, within the same repository. A bare "all rights reserved" applies only if
    the file grants no license, in which case it also prevents the file from inheriting one.

    Licenses in the same family differ mainly in name and version, which a template can list as markers in ``marks``.
    A passage that lacks a marker for every template it resembles yields ``UNKNOWN`` if it mentions a license, and no
    match otherwise.

    Returns ``doc_id``, ``repository``, ``path``, ``license``, ``similarity``, ``origin`` (``license_file``,
    ``header``, ``inherited`` or ``none``) and ``license_path``, the file that declares the license. A file's matches
    are ranked by their margin over the similarity threshold, weighted by template size, so a full license text
    outranks a single line of it. Ties are broken alphabetically by license, then path. Null text declares no license,
    a file with a null path neither inherits nor propagates one, and null repositories form a separate repository.
    """
    path_parts = F.filter(
        split(col("path").cast("string"), r"[/\\]"), lambda part: ~part.isin("", ".")
    )
    is_license_file = coalesce(
        try_element_at("steps", lit(-1)).rlike(rules.license_files), lit(False)
    )
    files = files.select(
        "doc_id",
        "repository",
        "path",
        text_or_empty("text").alias("text"),
        path_parts.alias("steps"),
    )
    files = files.withColumns(
        {"is_license_file": is_license_file, "content": unhex(md5("text"))}
    )
    templates = (
        get_builtin_templates(files.sparkSession) if templates is None else templates
    )

    best_matches = _find_best_matches(
        files.select(*_TEXT_KEY, "text"), templates, rules
    )
    file_licenses = lookup_join(
        files.drop("text"), best_matches, _TEXT_KEY, "left"
    ).drop("content")
    return _inherit_directory_licenses(checkpoint(file_licenses))


def _split_passages(files: DataFrame, rules: LicenseRules) -> DataFrame:
    text = regexp_replace("text", r"\r\n?", "\n")
    full_text = when(col("is_license_file"), array(text)).otherwise(array())
    passages = concat(
        *(split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS), full_text
    )
    candidates = (
        F.filter(passages, lambda passage: passage.rlike(rules.legal_words))
        if rules.legal_words
        else passages
    )
    return files.select(
        *_TEXT_KEY, posexplode(array_distinct(candidates)).alias("passage", "text")
    )


def _extract_terms() -> Column:
    return regexp_extract_all(
        expr("replace(lower(text), 'licenc', 'licens')"), lit(_TERM_PATTERN), 0
    )


def _normalize_text(text: Column) -> Column:
    """Normalize text to lowercase, space-delimited tokens for substring matching, reducing "v2.0" to "2"."""
    words = regexp_extract_all(lower(text), lit(r"\p{L}+|\d+(?:\.\d+)*"), 0)
    return regexp_replace(
        concat(lit(" "), array_join(words, " "), lit(" ")), r"\.0(?= )| v(?= \d)", ""
    )


def _promising(
    texts: DataFrame,
    template_vectors: list[Row],
    requirements: list[Row],
    min_similarity: float,
) -> DataFrame:
    """Drop only texts in which no passage can match, so they are scanned once rather than once per passage type.

    Cosine similarity is bounded above by the norm of the template's unit vector restricted to the terms of the full
    text. A passage also cannot contain more of a template's terms or markers than the full text does.
    """
    if len({row.term for row in template_vectors}) * len(requirements) > _PLAN_CELLS:
        return texts
    template_indices = {row.template: index for index, row in enumerate(requirements)}
    term_weights: dict[str, list[float]] = {}
    for row in template_vectors:
        # Squared weights sum to at most 1, so adding 2 per term encodes the term count in the same sum.
        term_weights.setdefault(row.term, [0.0] * len(requirements))[
            template_indices[row.template]
        ] = (2 + row.known**2)
    marker_words = [" ".join(row.marks or []).split() for row in requirements]
    lowered = col("lowered")

    def to_literal(value: object, dtype: str) -> Column:
        return from_json(lit(json.dumps(value)), dtype)

    def add_term_weights(acc: Column, term: Column) -> Column:
        return zip_with(
            acc,
            to_literal(term_weights, "map<string, array<double>>")[term],
            lambda a, b: a + b,
        )

    def may_match(total: Column, index: Column) -> Column:
        has_terms = (
            total
            >= 2 * to_literal([row.needed for row in requirements], "array<int>")[index]
        )
        has_markers = forall(
            to_literal(marker_words, "array<array<string>>")[index],
            lambda word: lowered.contains(word),
        )
        can_reach_threshold = total % 2 >= max(min_similarity - 1e-6, 0) ** 2
        return (
            can_reach_threshold & has_terms & (has_markers | lowered.contains("licen"))
        )

    known_terms = array_distinct(
        F.filter(_extract_terms(), lambda term: term.isin(list(term_weights)))
    )
    sums = aggregate(
        known_terms, array_repeat(lit(0.0), len(requirements)), add_term_weights
    )
    scored = with_expensive_columns(texts, {"sums": sums, "lowered": lower("text")})
    return scored.filter(array_contains(transform("sums", may_match), True)).select(
        *texts.columns
    )


def _within_reach(
    passages: DataFrame,
    idf: dict[str, float],
    unknown_idf: Column,
    min_similarity: float,
    min_terms: int,
) -> DataFrame:
    """Prefilter passages before any shuffle, dropping only those that cannot match any template.

    Out-of-vocabulary terms increase the norm of a passage's vector without contributing to any dot product. Cosine
    similarity is therefore bounded above by the norm of the known terms divided by the full norm. Counting each
    unknown term once can only loosen this bound.
    """
    idf_map = map_from_arrays(
        lit(list(idf)).cast("array<string>"),
        lit(list(idf.values())).cast("array<double>"),
    )

    def add_squared_weight(acc: Column, term: Column) -> Column:
        term_count = size("known") - size(array_remove("known", term))
        return acc + F.pow((1 + ln(term_count)) * idf_map[term], 2)

    tokenized = with_expensive_columns(passages, {"terms": _extract_terms()})
    tokenized = with_expensive_columns(
        tokenized, {"known": F.filter("terms", lambda term: term.isin(list(idf)))}
    )
    known_norm_sq = aggregate(array_distinct("known"), lit(0.0), add_squared_weight)
    unknown_norm_sq = (
        size(array_distinct("terms")) - size(array_distinct("known"))
    ) * F.pow(unknown_idf, 2)
    # Allow a tolerance because a similarity may be rounded up to the threshold.
    threshold_sq = max(min_similarity - 1e-9, 0) ** 2
    is_candidate = when(
        size("known") >= min_terms,
        (1 - threshold_sq) * known_norm_sq >= threshold_sq * unknown_norm_sq,
    )
    return tokenized.filter(is_candidate).select(*passages.columns)


def _term_frequencies(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each ``term`` in each text."""
    terms = texts.select(*keys, explode(_extract_terms()).alias("term"))
    return terms.groupBy(*keys, "term").agg((1 + ln(count("*"))).alias("tf"))


def _find_best_matches(
    texts: DataFrame, templates: DataFrame, rules: LicenseRules
) -> DataFrame:
    templates = conform_to_schema(
        templates, {"license": "string", "text": "string", "marks": "array<string>"}
    )
    templates = (
        templates.withColumn("text", text_or_empty("text"))
        .dropna(subset="license")
        .distinct()
    )
    templates = checkpoint(
        templates.withColumn("template", xxhash64(*templates.columns))
    )

    def compute_idf(template_count: Column) -> Column:
        return 1 + ln((1 + row_count(templates)) / (1 + template_count))

    template_tf = checkpoint(_term_frequencies(templates, ["template"]))
    max_lookup_rows = row_count(template_tf)
    term_idf = template_tf.groupBy("term").agg(compute_idf(count("*")).alias("idf"))

    def build_unit_vectors(
        frequencies: DataFrame, keys: list[str], output_col: str
    ) -> DataFrame:
        weighted = lookup_join(
            frequencies, term_idf, ["term"], "left", lookup_rows=max_lookup_rows
        )
        weighted = weighted.withColumn(
            "weight", col("tf") * coalesce("idf", compute_idf(lit(0)))
        )
        norm = f"sqrt(sum(weight * weight) OVER (PARTITION BY {', '.join(keys)}))"
        return weighted.selectExpr(
            *keys,
            "term",
            f"weight / {norm} AS {output_col}",
            f"{norm} AS {output_col}_norm",
        )

    min_terms = least(
        size(array_distinct(_extract_terms())), lit(rules.min_terms)
    ).alias("needed")
    requirements = templates.select(
        "template",
        "license",
        min_terms,
        transform("marks", _normalize_text).alias("marks"),
    )
    template_vectors = build_unit_vectors(template_tf, ["template"], "known")
    requirement_rows = requirements.collect()
    passages = _split_passages(
        _promising(
            texts, template_vectors.collect(), requirement_rows, rules.min_similarity
        ),
        rules,
    )
    prefilter_args = (
        compute_idf(lit(0)),
        rules.min_similarity,
        min((row.needed for row in requirement_rows), default=0),
    )
    # Deduplicate so that identical texts, which most license files are, are compared only once.
    passages = checkpoint(
        _within_reach(passages, dict(term_idf.collect()), *prefilter_args).distinct()
    )
    # Repartition by passage so that all the term aggregations share a single shuffle.
    passage_vectors = build_unit_vectors(
        _term_frequencies(passages.repartition(*_PASSAGE_KEY), _PASSAGE_KEY),
        _PASSAGE_KEY,
        "found",
    )
    pairs = lookup_join(
        passage_vectors, template_vectors, ["term"], lookup_rows=max_lookup_rows
    ).groupBy(*_PASSAGE_KEY, "template")
    agg_exprs = (
        "round(sum(found * known), 9) AS similarity",
        "max(known_norm) AS size",
        "count(*) AS common",
    )
    similar_pairs = pairs.agg(*map(expr, agg_exprs)).filter(
        col("similarity") >= rules.min_similarity
    )
    matches = lookup_join(
        similar_pairs,
        requirements,
        ["template"],
        where="common >= needed",
        lookup_rows=row_count(templates),
    )
    return _select_licenses(
        matches.join(passages.hint("merge"), _PASSAGE_KEY), rules.min_similarity
    )


def _select_licenses(matches: DataFrame, min_similarity: float) -> DataFrame:
    """Select the best template per passage, preferring those whose markers match, then the best passage per text."""
    is_missing_marker = coalesce(
        exists("marks", lambda marker: ~col("words").contains(marker)), lit(False)
    )
    matches = matches.withColumn("words", _normalize_text(col("text"))).withColumn(
        "differs", is_missing_marker
    )
    score_expr = f"round((similarity - {min_similarity}D) * size, 6)"
    license_expr = f"if(differs, '{UNKNOWN}', license)"
    sort_key = f"struct(license = '{RESERVED}' AS reserved, -{score_expr} AS doubt, {license_expr} AS license, similarity)"
    valid_matches = matches.filter("NOT differs OR contains(words, ' licen')")
    best_per_passage = valid_matches.groupBy(*_PASSAGE_KEY).agg(
        expr(f"min(struct(differs, {sort_key} AS best)).best AS best")
    )
    best_per_text = best_per_passage.groupBy(*_TEXT_KEY).agg(
        F.min("best").alias("best")
    )
    return best_per_text.select(*_TEXT_KEY, "best.license", "best.similarity")


def _inherit_directory_licenses(files: DataFrame) -> DataFrame:
    """Fill in missing licenses from the nearest license file in the same directory or an ancestor.

    The ancestor join runs on distinct directories, so a directory with many files needs only one lookup.
    """
    files = files.withColumn(
        "directory", expr("slice(steps, 1, greatest(size(steps) - 1, 0))")
    ).drop("steps")
    directory_key = ["repository", "directory"]
    sort_key = f"struct(-size(directory), license = '{RESERVED}', -similarity, license, path, similarity)"
    license_files = files.filter("is_license_file AND license IS NOT NULL")
    directory_licenses = (
        license_files.groupBy(*directory_key)
        .agg(expr(f"min({sort_key}) AS above"))
        .withColumnRenamed("directory", "ancestor")
    )

    ancestor_expr = "explode(transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))) AS ancestor"
    ancestors = (
        files.filter("directory IS NOT NULL")
        .select(*directory_key)
        .distinct()
        .selectExpr(*directory_key, ancestor_expr)
    )
    candidates = lookup_join(
        ancestors,
        directory_licenses,
        ["repository", "ancestor"],
        row_weight=_PATH_ROW_WEIGHT,
    )
    nearest_licenses = candidates.groupBy(*directory_key).agg(
        F.min("above").alias("above")
    )
    return lookup_join(
        files, nearest_licenses, directory_key, "left", row_weight=_PATH_ROW_WEIGHT
    ).selectExpr(
        "doc_id",
        "repository",
        "path",
        "coalesce(license, above.license) AS license",
        "coalesce(similarity, above.similarity) AS similarity",
        """CASE WHEN license IS NOT NULL THEN if(is_license_file, 'license_file', 'header')
                WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin""",
        "if(license IS NULL, above.path, path) AS license_path",
    )
