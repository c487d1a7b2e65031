"""Statistical randomness tests for tokens, implemented using only DataFrame operations."""

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, count_if, expr, xxhash64

from fairnight.execution import with_expensive_columns

# Alphabets used to encode secret keys, smallest first, each split into character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits + "+/", ascii_uppercase, ascii_lowercase),
    "base64url": (digits + "-_", ascii_uppercase, ascii_lowercase),
}
P_VALUE_COLUMNS = ("symbol_p", "class_p", "runs_p", "serial_p")
STRATUM_COLUMNS = ("encoding", "length_band")
# Candidate minimum p-values for classifying a token as random.
CUTOFFS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5)
# Coefficients and argument scale of the normal tail approximation in Abramowitz and Stegun, formula 26.2.17.
_TAIL_POLYNOMIAL = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
_TAIL_SCALE = 0.2316419


def with_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Test each ``token`` against the hypothesis that its characters are independent and uniform in its encoding.

    The encoding is the smallest alphabet that matches the token; tokens matching none are dropped. Adds ``encoding``,
    ``length_band``, and these p-values:

    * ``symbol_p`` and ``class_p``: chi-squared tests of character and character class frequencies;
    * ``runs_p``: a runs test on the character classes;
    * ``serial_p``: a serial correlation test on adjacent characters;
    * ``p_value``: all four combined by Simes's method. A low value indicates a structured token.
    """
    df = with_expensive_columns(
        tokens, {"encoding": expr(_infer_encoding_sql())}
    ).filter("encoding IS NOT NULL")
    cases = " ".join(
        f"WHEN '{name}' THEN array{char_classes}"
        for name, char_classes in ENCODINGS.items()
    )
    projections = [
        {"_classes": f"CASE encoding {cases} END", "_n": "double(length(token))"},
        {"_alphabet": "array_join(_classes, '')", "_characters": "split(token, '')"},
        {
            "_k": "double(length(_alphabet))",
            "_shares": "transform(_classes, members -> length(members) / length(_alphabet))",
            "_centred": "transform(_characters, c -> instr(_alphabet, c) - (length(_alphabet) + 1) / 2)",
            "_kinds": "transform(_characters, c -> if(contains(_classes[0], c), 0, 2 - int(contains(_classes[1], c))))",
        },
        _z_scores_sql(),
        {
            **{
                f"{name}_p": _upper_tail_sql(f"_{name}_z")
                for name in ("symbol", "class")
            },
            **{
                f"{name}_p": f"2 * {_upper_tail_sql(f'abs(_{name}_z)')}"
                for name in ("runs", "serial")
            },
        },
    ]
    for projection in projections:
        df = with_expensive_columns(
            df, {name: expr(sql) for name, sql in projection.items()}
        )
    adjusted_p_values = f"transform(sort_array(array({', '.join(P_VALUE_COLUMNS)})), (p, rank) -> p * {len(P_VALUE_COLUMNS)} / (rank + 1))"
    return df.selectExpr(
        *tokens.columns,
        "encoding",
        "int(2 * log2(_n)) AS length_band",
        *P_VALUE_COLUMNS,
        f"array_min({adjusted_p_values}) AS p_value",
    )


def select_random_tokens(
    tested_tokens: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Filter the output of ``with_randomness_tests`` to random tokens, controlling the false discovery rate.

    The p-values of random tokens are uniform, while those of structured tokens concentrate near 0, less sharply
    for shorter tokens. The number of random tokens is therefore estimated per encoding and length bucket from
    the p-values above 0.5 (Storey, 2002), plus a margin of two standard errors. The cutoff is the lowest at which
    random tokens account for all but ``false_discovery_rate`` of the tokens that pass. Duplicate tokens count once.
    """
    pass_counts = array(
        *(count_if(col("p_value") >= cutoff) for cutoff in CUTOFFS)
    ).alias("passing")
    strata = (
        tested_tokens.select(*STRATUM_COLUMNS, "p_value", xxhash64("token"))
        .distinct()
        .groupBy(*STRATUM_COLUMNS)
        .agg(pass_counts)
    )
    upper_half_count = "(element_at(passing, -1) + 1)"
    estimated_random_count = f"2 * ({upper_half_count} + 2 * sqrt({upper_half_count}))"
    cutoffs = f"array({', '.join(f'{cutoff}D' for cutoff in CUTOFFS)})"
    meets_fdr = f"{estimated_random_count} * (1 - cutoff) >= {1 - false_discovery_rate}D * passing[place]"
    stratum_cutoffs = strata.selectExpr(
        *STRATUM_COLUMNS,
        f"array_min(filter({cutoffs}, (cutoff, place) -> {meets_fdr})) AS cutoff",
    )
    # Safe to broadcast: there are 8 encodings and, since a text is shorter than 2^31, at most 62 length buckets.
    return tested_tokens.join(broadcast(stratum_cutoffs), list(STRATUM_COLUMNS)).filter(
        "p_value >= cutoff"
    )


def _infer_encoding_sql() -> str:
    """Build a CASE expression that infers a token's encoding.

    Single-case alphabets require a digit, because a string of same-case letters is far more often a word than a key.
    """
    cases = []
    for name, char_classes in ENCODINGS.items():
        digit_condition = " AND token RLIKE '[0-9]'" if len(char_classes) == 2 else ""
        cases.append(
            rf"WHEN token RLIKE r'\A[{re.escape(''.join(char_classes))}]{{2,}}+\z'{digit_condition} THEN '{name}'"
        )
    return f"CASE {' '.join(cases)} END"


def _z_scores_sql() -> dict[str, str]:
    """Build SQL for the four test statistics, each scaled to be approximately standard normal for a random token."""
    symbol_count = "_n - octet_length(replace(token, x, ''))"
    symbol_chi_squared = f"""_k / _n * {_array_sum_sql("split(_alphabet, '')", f"pow({symbol_count}, 2)")} - _n"""
    class_deviations = "transform(_shares, (share, kind) -> pow(size(filter(_kinds, k -> k = kind)) - _n * share, 2) / share)"

    pair_prob = _array_sum_sql("_shares", "x * x")
    triple_prob = _array_sum_sql("_shares", "x * x * x")
    same_class_pairs = _array_sum_sql(_map_adjacent_sql("_kinds", "double(a = b)"))
    variance = f"(_n - 1) * {pair_prob} * (1 - {pair_prob}) + 2 * (_n - 2) * ({triple_prob} - pow({pair_prob}, 2))"
    return {
        "_symbol_z": _chi_squared_score_sql(symbol_chi_squared, "_k - 1"),
        "_class_z": _chi_squared_score_sql(
            f"{_array_sum_sql(class_deviations)} / _n", "size(_shares) - 1"
        ),
        "_runs_z": f"({same_class_pairs} - (_n - 1) * {pair_prob}) / sqrt({variance})",
        "_serial_z": f"{_array_sum_sql(_map_adjacent_sql('_centred', 'a * b'))} / ((_k * _k - 1) / 12) / sqrt(_n - 1)",
    }


def _array_sum_sql(values: str, term: str = "x") -> str:
    return f"aggregate({values}, 0D, (total, x) -> total + {term})"


def _map_adjacent_sql(values: str, term: str) -> str:
    return f"zip_with(slice({values}, 1, size({values}) - 1), slice({values}, 2, size({values})), (a, b) -> {term})"


def _chi_squared_score_sql(statistic: str, degrees_of_freedom: str) -> str:
    """Build SQL that converts a chi-squared statistic to a z-score using the Wilson-Hilferty transformation."""
    variance = f"(2 / (9 * ({degrees_of_freedom})))"
    return f"(cbrt(({statistic}) / ({degrees_of_freedom})) - 1 + {variance}) / sqrt({variance})"


def _upper_tail_sql(z_score: str) -> str:
    polynomial = "0D"
    for coefficient in reversed(_TAIL_POLYNOMIAL):
        polynomial = (
            f"({coefficient}D + {polynomial}) / (1 + {_TAIL_SCALE}D * abs({z_score}))"
        )
    tail = f"exp(-pow({z_score}, 2) / 2) / sqrt(2 * pi()) * {polynomial}"
    return f"abs(double({z_score} < 0) - {tail})"
