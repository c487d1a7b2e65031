"""Check the randomness tests and their cutoffs against a pure Python reference. All tokens are synthetic."""

import itertools
import math
import random
from statistics import NormalDist

from fairnight.execution import create_small_dataframe
from fairnight.llm.randomness import (
    CUTOFFS,
    ENCODINGS,
    P_VALUE_COLUMNS,
    select_random_tokens,
    with_randomness_tests,
)
from tests.support import assert_same_rows, collect_tuples


def reference_p_values(token, char_classes):
    alphabet, size = "".join(char_classes), len(token)
    class_probs = [len(members) / len(alphabet) for members in char_classes]
    class_ids = [
        next(
            class_id for class_id, members in enumerate(char_classes) if char in members
        )
        for char in token
    ]
    centred = [alphabet.index(char) - (len(alphabet) - 1) / 2 for char in token]

    def chi_squared_p(counts, probs):
        statistic = sum(
            (count - size * prob) ** 2 / (size * prob)
            for count, prob in zip(counts, probs)
        )
        variance = 2 / (9 * (len(probs) - 1))
        return 1 - NormalDist(1 - variance, math.sqrt(variance)).cdf(
            math.cbrt(statistic / (len(probs) - 1))
        )

    def two_tailed_p(deviation, variance):
        return 2 * NormalDist().cdf(-abs(deviation) / math.sqrt(variance))

    p_pair, p_triple = (sum(prob**power for prob in class_probs) for power in (2, 3))
    same_class_pairs = size - len(list(itertools.groupby(class_ids)))
    p_values = [
        chi_squared_p(map(token.count, alphabet), [1 / len(alphabet)] * len(alphabet)),
        chi_squared_p(map(class_ids.count, range(len(char_classes))), class_probs),
        two_tailed_p(
            same_class_pairs - (size - 1) * p_pair,
            (size - 1) * p_pair * (1 - p_pair)
            + 2 * (size - 2) * (p_triple - p_pair**2),
        ),
        two_tailed_p(
            math.sumprod(centred[1:], centred[:-1]),
            (size - 1) * ((len(alphabet) ** 2 - 1) / 12) ** 2,
        ),
    ]
    return *p_values, min(
        4 * p_value / rank for rank, p_value in enumerate(sorted(p_values), 1)
    )


def test_p_values_match_reference(spark):
    rng = random.Random(1)
    tokens = [
        "".join(rng.choices("".join(classes), k=size))
        for classes in ENCODINGS.values()
        for size in (21, 47, 99)
    ]
    tokens += ["AbstractSingletonProxyFactory", "0123456789abcdef0123", "1" * 30]
    results = with_randomness_tests(
        create_small_dataframe(spark, zip(tokens), "token string")
    ).collect()
    assert {row.encoding for row in results} == ENCODINGS.keys()
    actual = [
        (row.token, *(row[name] for name in (*P_VALUE_COLUMNS, "p_value")))
        for row in results
    ]
    assert_same_rows(
        actual,
        [
            (row.token, *reference_p_values(row.token, ENCODINGS[row.encoding]))
            for row in results
        ],
        1e-6,
    )


def test_each_length_band_uses_lowest_cutoff_within_false_discovery_rate(spark):
    rng = random.Random(2)
    rows = []
    expected = []
    cutoffs = set()
    for band, max_nonrandom_p in enumerate((1e-4, 0.015, 0.25)):
        p_values = [rng.random() for _ in range(100)] + [
            max_nonrandom_p * rng.random() for _ in range(900)
        ]
        upper_half_count = 1 + sum(p_value >= 0.5 for p_value in p_values)
        est_random = 2 * (upper_half_count + 2 * math.sqrt(upper_half_count))
        cutoff = min(
            limit
            for limit in CUTOFFS
            if est_random * (1 - limit) >= 0.95 * sum(p >= limit for p in p_values)
        )
        rows += [(str(p_value), "hex", band, p_value) for p_value in p_values]
        expected += [(band, p_value) for p_value in p_values if p_value >= cutoff]
        cutoffs.add(cutoff)
    p_values_df = create_small_dataframe(
        spark, rows, "token string, encoding string, length_band int, p_value double"
    )
    assert len(cutoffs) == 3
    assert_same_rows(
        collect_tuples(
            select_random_tokens(p_values_df, 0.05), "length_band", "p_value"
        ),
        expected,
    )
