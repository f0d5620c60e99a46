"""Statistical randomness tests for short strings, implemented as column expressions.

Every test has the same null hypothesis: the characters are drawn independently and uniformly from the alphabet of the
string's encoding, as in a generated key. Words, identifiers, paths and placeholders get small p-values.
"""

import math
from functools import cache
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from bookfeed.llm.expressions import array_sum, let

# Alphabet per encoding, smallest first. A string is assigned the first encoding that contains all of its characters.
ALPHABETS = {
    "decimal": digits,
    "base16": digits + "abcdef",
    "base16_upper": digits + "ABCDEF",
    "base26": ascii_lowercase,
    "base26_upper": ascii_uppercase,
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base52": ascii_uppercase + ascii_lowercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}
TEST_NAMES = (
    "uniformity",
    "class_balance",
    "runs",
    "serial_correlation",
    "word_shape",
    "spelling",
)

# Character classes: lowercase vowels, lowercase consonants, uppercase letters and other. The matrix holds approximate
# transition probabilities from the row's class to the column's class in multi-word identifiers.
CHAR_CLASSES = ("aeiou", "bcdfghjklmnpqrstvwxyz", ascii_uppercase, digits + "+/-_")
WORD_TRANSITIONS = [
    [0.08, 0.72, 0.15, 0.05],
    [0.42, 0.33, 0.19, 0.06],
    [0.45, 0.30, 0.22, 0.03],
    [0.10, 0.25, 0.30, 0.35],
]

# Approximate frequencies of a-z per 1,000 letters, averaged over English, German, French and Spanish.
LETTER_FREQUENCIES = (
    86,
    14,
    32,
    45,
    145,
    14,
    19,
    30,
    70,
    4,
    6,
    45,
    28,
    76,
    62,
    19,
    6,
    66,
    74,
    68,
    43,
    12,
    11,
    2,
    8,
    5,
)
VOWELS = "aeiouy"
# The most common bigrams in those languages, followed by other frequent consonant clusters.
COMMON_BIGRAMS = "al an ar at be ch co de ei en er es ge he ic in it le ma me nd ng nt on or ou qu re st te th ti un ve"
CONSONANT_CLUSTERS = (
    "bl br ck cl cr ct dr ff fl fr ft gh gl gr hl hr ht lb ld ll ls lt mb mm mp nc nf nk nn ns nz "
    "pf ph pl pp pr pt rb rc rd rg rk rl rm rn rr rs rt sc sh sp ss tr ts tt tz wh"
)
# Multipliers on the bigram frequency implied by the letter frequencies. Other vowel-consonant pairs and the consonant
# clusters above are not adjusted.
COMMON_PAIR_ODDS = 2.0
VOWEL_PAIR_ODDS = 0.35
CONSONANT_PAIR_ODDS = 0.2

# Abramowitz and Stegun's approximation 7.1.26 of the complementary error function.
_ERFC_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest encoding that matches the token, or null if none does."""
    return F.coalesce(
        *(
            F.when(token.rlike(f"^[{alphabet}]++$"), name)
            for name, alphabet in ALPHABETS.items()
        )
    )


def normal_tail(z: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z``."""

    def upper_tail(value: Column) -> Column:
        t = 1 / (1 + _ERFC_SCALE / math.sqrt(2) * F.abs(value))
        series = F.aggregate(
            F.lit([*reversed(_ERFC_COEFFICIENTS)]),
            F.lit(0.0),
            lambda acc, coef: (acc + coef) * t,
        )
        return (1 - F.signum(value)) / 2 + F.signum(value) * series * F.exp(
            -value * value / 2
        ) / 2

    return let(z, upper_tail)


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper-tail probability, using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _uniformity_test(token: Column, alphabet: Column) -> Column:
    """Two-sided chi-squared test on character counts, so overly even counts like ``0123456789abcdef`` also fail."""
    n = F.length(token).cast("double")
    size = F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda char: F.pow(n - F.length(F.replace(token, char)), 2),
    )
    return let(
        chi_squared_tail(array_sum(squared_counts) * size / n - n, size - 1),
        lambda p: 2 * F.least(p, 1 - p),
    )


def _class_balance_test(token: Column, alphabet: Column) -> Column:
    """Chi-squared test on lowercase, uppercase and other character counts. Pooling gives it power on short strings."""

    def class_term(pattern: Column) -> Column:
        expected = (
            F.regexp_count(alphabet, pattern) / F.length(alphabet) * F.length(token)
        )
        return let(
            expected,
            lambda mean: F.try_divide(
                F.pow(F.regexp_count(token, pattern) - mean, 2), mean
            ),
        )

    def p_value(terms: Column) -> Column:
        return F.when(
            F.size(terms) > 1, chi_squared_tail(array_sum(terms), F.size(terms) - 1)
        ).otherwise(1.0)

    class_terms = F.array(
        *(class_term(F.lit(pattern)) for pattern in ("[a-z]", "[A-Z]", "[^a-zA-Z]"))
    )
    return let(F.filter(class_terms, lambda value: value.isNotNull()), p_value)


def _serial_correlation_test(standardized: Column) -> Column:
    """Two-sided test for lag-1 autocorrelation in an array of values with mean 0 and variance 1."""

    def z_score(values: Column) -> Column:
        n_pairs = F.size(values) - 1
        products = F.zip_with(
            F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), lambda x, y: x * y
        )
        return array_sum(products) / F.sqrt(F.greatest(n_pairs, F.lit(1)))

    return 2 * normal_tail(F.abs(let(standardized, z_score)))


def _word_shape_test(token: Column, alphabet: Column) -> Column:
    """Serial test on character classes, for identifiers like ``readRowsFromFile`` that are too short for other tests.

    Returns the likelihood ratio of the random model to the identifier model. By Markov's inequality this is a valid
    p-value at any length, even if the transition matrix is inaccurate.
    """
    class_digits = "".join(
        str(class_id) * len(chars) for class_id, chars in enumerate(CHAR_CLASSES)
    )
    token_classes = F.split(
        F.translate(token, "".join(CHAR_CLASSES), class_digits), ""
    ).cast("array<int>")
    class_probs = (
        1 - F.length(F.translate(alphabet, chars, "")) / F.length(alphabet)
        for chars in CHAR_CLASSES
    )

    def p_value(classes: Column, probs: Column) -> Column:
        def log_ratio(class_id: Column, prev_index: Column) -> Column:
            return F.log(
                probs[class_id] / F.lit(WORD_TRANSITIONS)[classes[prev_index]][class_id]
            )

        return F.exp(
            F.least(
                array_sum(F.transform(F.slice(classes, 2, F.size(classes)), log_ratio)),
                F.lit(0.0),
            )
        )

    return let(
        F.array(*class_probs),
        lambda probs: let(token_classes, lambda classes: p_value(classes, probs)),
    )


def compute_bigram_scores() -> np.ndarray:
    """Return the log-likelihood ratio (word vs. random) of each letter given the previous letter.

    Letters are indexed from 1. Row and column 0 represent all other characters and have a neutral score of 0.
    """

    def bigram_odds(first: str, second: str) -> float:
        if first + second in COMMON_BIGRAMS:
            return COMMON_PAIR_ODDS
        if (first in VOWELS) != (
            second in VOWELS
        ) or first + second in CONSONANT_CLUSTERS:
            return 1.0
        return VOWEL_PAIR_ODDS if second in VOWELS else CONSONANT_PAIR_ODDS

    rates = np.multiply(
        [[bigram_odds(a, b) for b in ascii_lowercase] for a in ascii_lowercase],
        LETTER_FREQUENCIES,
    )
    return np.pad(np.log(rates / rates.mean(axis=1, keepdims=True)), (1, 0)).round(3)


def _cumulants(scores: np.ndarray) -> np.ndarray:
    """Return the per-character contribution to the first three cumulants of a random token's total bigram score.

    Adjacent bigrams share a character, so the cumulant generating function is the log of the largest eigenvalue of the
    exponentially tilted transition matrix.
    """
    tilts = np.linspace(-0.02, 0.02, 5)
    cgf_values = [
        np.log(np.linalg.eigvals(np.exp(tilt * scores) / len(scores)).real.max())
        for tilt in tilts
    ]
    return (
        np.polynomial.polynomial.polyfit(tilts, cgf_values, 4)[1:4] * [1, 2, 6]
    ).round(5)


@cache
def _bigram_sql_constants() -> tuple[str, str]:
    """Return SQL literals for the bigram scores and the per-encoding cumulants."""

    def to_sql_array(values: np.ndarray) -> str:
        return f"array({', '.join(f'{value}D' for value in values.ravel())})"

    scores, entries = compute_bigram_scores(), []
    for name, alphabet in ALPHABETS.items():
        indices = [ascii_lowercase.find(char) + 1 for char in alphabet.lower()]
        entries.append(
            f"'{name}', {to_sql_array(_cumulants(scores[np.ix_(indices, indices)]))}"
        )
    return to_sql_array(scores), f"map({', '.join(entries)})"


def _bigram_test(token: Column, encoding: Column) -> Column:
    """One-sided, case-insensitive serial test on letter bigrams that distinguishes long words from letter-only keys.

    The total bigram score is skewed, so the upper tail is corrected with the Cornish-Fisher expansion.
    """
    scores, cumulants = map(F.expr, _bigram_sql_constants())
    letter_ids = F.transform(
        F.split(F.lower(token), ""), lambda char: F.instr(F.lit(ascii_lowercase), char)
    )
    n_pairs = F.octet_length(token) - 1
    stride = len(ascii_lowercase) + 1
    mean, variance, third_cumulant = (
        n_pairs * cumulants[encoding][order] for order in range(3)
    )

    def z_score(ids: Column) -> Column:
        total = array_sum(
            F.transform(
                F.slice(ids, 2, n_pairs),
                lambda next_id, i: scores[ids[i] * stride + next_id],
            )
        )
        return F.try_divide(total - mean, F.sqrt(variance))

    def correct_skewness(z: Column) -> Column:
        return F.when(
            z > 1, z - third_cumulant / F.pow(variance, 1.5) * (z * z - 1) / 6
        ).otherwise(z)

    return F.coalesce(
        normal_tail(let(let(letter_ids, z_score), correct_skewness)), F.lit(1.0)
    )


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct with the token's p-value for each test in :data:`TEST_NAMES`.

    The runs test counts runs of characters from the lower and upper half of the alphabet. It reuses the serial
    correlation test, because the products of adjacent signs sum to ``length + 1 - 2 * runs``.
    """
    alphabets = F.create_map(
        *(F.lit(text) for entry in ALPHABETS.items() for text in entry)
    )

    def run_tests(alphabet: Column, ranks: Column) -> Column:
        signs = F.transform(ranks, lambda rank: F.signum(rank))
        frequency_tests = _uniformity_test(token, alphabet), _class_balance_test(
            token, alphabet
        )
        language_tests = _word_shape_test(token, alphabet), _bigram_test(
            token, encoding
        )
        p_values = (
            *frequency_tests,
            _serial_correlation_test(signs),
            _serial_correlation_test(ranks),
            *language_tests,
        )
        return F.struct(
            *(p_value.alias(name) for name, p_value in zip(TEST_NAMES, p_values))
        )

    def standardized_ranks(alphabet: Column) -> Column:
        size = F.octet_length(alphabet)
        stddev = F.sqrt((size * size - 1) / 12)
        return F.transform(
            F.split(token, ""),
            lambda char: (F.instr(alphabet, char) - (size + 1) / 2) / stddev,
        )

    return let(
        alphabets[encoding],
        lambda alphabet: let(
            standardized_ranks(alphabet), lambda r: run_tests(alphabet, r)
        ),
    )


def combined_p_value(token: Column, encoding: Column) -> Column:
    """Return the Bonferroni-corrected minimum p-value, which is valid even though the tests are not independent."""
    return let(
        run_randomness_tests(token, encoding),
        lambda p: F.least(
            F.lit(1.0), *(len(TEST_NAMES) * p[name] for name in TEST_NAMES)
        ),
    )
