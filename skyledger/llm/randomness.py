"""Statistical randomness tests for tokens, implemented as column expressions using only built-in functions.

Each token is interpreted in the smallest standard alphabet that contains it and goes through four tests:
chi-squared on symbol frequencies, chi-squared on character classes (which needs fewer characters), a runs test
on the two halves of the alphabet, and serial correlation. ``fisher_statistic`` combines their p-values.

Short identifiers often pass all four tests, so passing is weak evidence. Short keys are instead distinguished by
a spelling model, which detects rare letters and unusual transitions between uppercase, lowercase and digits.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.evaluation import let

# Alphabets of common key encodings, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": "+/" + digits + ascii_uppercase + ascii_lowercase,
    "base64url": "-_" + digits + ascii_uppercase + ascii_lowercase,
}

# Assumed minimum Fisher statistic per character for identifiers, paths and other human-written tokens.
NON_RANDOM_FISHER_STATISTIC = 0.8

# Spelling model for human-written tokens, measured on long identifiers in Python's standard library:
# frequencies of the letters a to z and of transitions between character classes, both per thousand.
_LETTER_FREQUENCIES = (
    64,
    14,
    46,
    34,
    137,
    17,
    20,
    16,
    57,
    2,
    8,
    40,
    27,
    60,
    59,
    36,
    3,
    67,
    94,
    127,
    28,
    9,
    8,
    8,
    16,
    3,
)
_CLASS_TRANSITION_WEIGHTS = {
    ascii_uppercase: (89, 533, 370, 5, 3),
    "aeiou": (52, 92, 819, 6, 30),
    "bcdfghjklmnpqrstvwxyz": (141, 393, 371, 13, 81),
    digits: (52, 18, 58, 682, 188),
    "+/_-": (245, 160, 468, 105, 22),
}
_WEIGHTS_AFTER_TWO_CAPITALS = (720, 62, 48, 54, 116)

_CHAR_CLASS_PATTERNS = ("[^A-Za-z]", "[A-Z]", "[aeiou]", "[a-z&&[^aeiou]]")
_NUM_TESTS = 4

# A token may be an entire embedded file, so it is split into symbols in chunks that overlap by one character.
_OVERLAPPING_CHUNKS_PATTERN = "(?=(.{2,4097})).{1,4096}"


def infer_encoding(token: Column) -> Column:
    """Return the token's encoding name, or null for numbers, plain words and tokens that match no alphabet."""
    is_plain = token.rlike(r"^(?:[^A-Za-z]*+|[^0-9a-z]*+|[A-Z]?[^0-9A-Z]*+)$")
    candidates = (
        F.when(token.rlike(f"^[{alphabet}]++$"), name)
        for name, alphabet in ENCODINGS.items()
    )
    return F.when(~is_plain, F.coalesce(*candidates))


def p_values(token: Column, encoding: Column) -> Column:
    """Return an array of each test's p-value under the null hypothesis of a uniformly random token of this length."""

    def run_tests(alphabet: Column) -> Column:
        chunks = F.regexp_extract_all(token, F.lit(_OVERLAPPING_CHUNKS_PATTERN), 1)
        chunk_sums = F.transform(chunks, lambda chunk: _neighbour_sums(chunk, alphabet))
        n_pairs = F.octet_length(token) - 1
        order_p_values = let(
            chunk_sums,
            lambda sums: F.array(
                _runs_test(sums["changes"], n_pairs),
                _serial_correlation_test(sums["products"], n_pairs),
            ),
        )
        return F.concat(
            F.array(
                _symbol_frequency_test(token, alphabet),
                _char_class_test(token, alphabet),
            ),
            order_p_values,
        )

    return let(_get_alphabet(encoding), run_tests)


def fisher_statistic(token: Column, encoding: Column) -> Column:
    """Combine the p-values with Fisher's method. The result is about 8 for random tokens of any length, higher otherwise."""
    return F.aggregate(
        p_values(token, encoding),
        F.lit(0.0),
        lambda acc, p: acc - 2 * F.log(p + 1e-300),
    )


def p_value_random(statistic: Column) -> Column:
    """Return the probability that a random token has a Fisher statistic at least this high."""
    return _chi_squared_tail(statistic, F.lit(2 * _NUM_TESTS))


def p_value_non_random(token: Column, encoding: Column, statistic: Column) -> Column:
    """Return the p-value under the null hypothesis that the token is human-written.

    Uses Fisher's method to combine the probabilities of a statistic this low and a spelling this unusual.
    """

    def combine_p_values(log_product: Column) -> Column:
        return F.exp(log_product) * (1 - log_product)

    expected = 2 * _NUM_TESTS - 1 + NON_RANDOM_FISHER_STATISTIC * F.octet_length(token)
    lower_tail_p_value = _normal_tail(F.sqrt(expected) - F.sqrt(F.abs(statistic)))
    return let(
        F.least(
            F.log(lower_tail_p_value + 1e-300) + _spelling(token, encoding), F.lit(0.0)
        ),
        combine_p_values,
    )


def _get_alphabet(encoding: Column) -> Column:
    return F.create_map(*(F.lit(text) for pair in ENCODINGS.items() for text in pair))[
        encoding
    ]


def _spelling(token: Column, encoding: Column) -> Column:
    """Return the log-likelihood ratio of the token being human-written versus uniformly random."""
    letter_frequencies = dict(zip(ascii_lowercase, _LETTER_FREQUENCIES, strict=True))
    symbol_weights = [
        [letter_frequencies.get(symbol.lower(), 1) for symbol in char_class]
        for char_class in _CLASS_TRANSITION_WEIGHTS
    ]
    emission_log_probs = F.lit(
        [
            log_prob
            for weights in symbol_weights
            for log_prob in _log_probabilities(weights)
        ]
    )
    transition_log_probs = F.lit(
        [
            _log_probabilities(weights)
            for weights in (
                *_CLASS_TRANSITION_WEIGHTS.values(),
                _WEIGHTS_AFTER_TWO_CAPITALS,
            )
        ]
    )
    class_ids = F.lit(
        [
            class_id
            for class_id, char_class in enumerate(_CLASS_TRANSITION_WEIGHTS)
            for _ in char_class
        ]
    )

    def sum_log_probs(symbol_ids: Column) -> Column:
        def symbol_log_prob(symbol_id: Column, prev_index: Column) -> Column:
            after_two_capitals = (symbol_ids[prev_index] < len(ascii_uppercase)) & (
                F.get(symbol_ids, prev_index - 1) < len(ascii_uppercase)
            )
            context = F.when(
                after_two_capitals, len(_CLASS_TRANSITION_WEIGHTS)
            ).otherwise(class_ids[symbol_ids[prev_index]])
            return (
                transition_log_probs[context][class_ids[symbol_id]]
                + emission_log_probs[symbol_id]
            )

        return _array_sum(
            F.transform(F.slice(symbol_ids, 2, F.size(symbol_ids)), symbol_log_prob)
        )

    def log_likelihood(chunk: Column) -> Column:
        symbols = F.lit("".join(_CLASS_TRANSITION_WEIGHTS))
        return let(
            F.transform(
                F.split(chunk, ""), lambda symbol: F.position(symbol, symbols) - 1
            ),
            sum_log_probs,
        )

    # Lowercase all-caps tokens, since all-caps identifiers follow the same spelling patterns as lowercase ones.
    normalized = F.when(token.rlike("[a-z]"), token).otherwise(
        F.translate(token, ascii_uppercase, ascii_lowercase)
    )
    chunks = F.regexp_extract_all(normalized, F.lit(_OVERLAPPING_CHUNKS_PATTERN), 1)
    return _array_sum(F.transform(chunks, log_likelihood)) + (
        F.octet_length(token) - 1
    ) * F.log(F.length(_get_alphabet(encoding)))


def _log_probabilities(weights: Sequence[int]) -> list[float]:
    return [math.log(weight / sum(weights)) for weight in weights]


def _symbol_frequency_test(token: Column, alphabet: Column) -> Column:
    length = F.octet_length(token)
    alphabet_size = F.length(alphabet)
    counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: length - F.octet_length(F.replace(token, symbol)),
    )
    return _chi_squared_tail(
        _array_sum(F.transform(counts, lambda n: n**2)) * alphabet_size / length
        - length,
        alphabet_size - 1,
    )


def _char_class_test(token: Column, alphabet: Column) -> Column:
    def chi_squared_term(class_pattern: str) -> Column:
        class_fraction = F.regexp_count(alphabet, F.lit(class_pattern)) / F.length(
            alphabet
        )
        observed = F.octet_length(token) - F.octet_length(
            F.regexp_replace(token, class_pattern, "")
        )
        return let(
            class_fraction * F.octet_length(token),
            lambda expected: F.try_divide((observed - expected) ** 2, expected),
        )

    terms = F.filter(
        F.array(*map(chi_squared_term, _CHAR_CLASS_PATTERNS)),
        lambda term: term.isNotNull(),
    )
    return let(
        terms, lambda values: _chi_squared_tail(_array_sum(values), F.size(values) - 1)
    )


def _neighbour_sums(chunk: Column, alphabet: Column) -> Column:
    """Return the number of sign ``changes`` and the sum of ``products`` over adjacent standardized symbols."""
    mean = (F.length(alphabet) + 1) / 2
    stddev = F.sqrt((F.length(alphabet) ** 2 - 1) / 12)
    standardized = F.transform(
        F.split(chunk, ""),
        lambda symbol: (F.position(symbol, alphabet) - mean) / stddev,
    )
    products = let(
        standardized,
        lambda z_scores: F.transform(
            F.slice(z_scores, 2, F.size(z_scores)), lambda x, i: x * z_scores[i]
        ),
    )

    def summarize(values: Column) -> Column:
        return F.struct(
            F.size(F.filter(values, lambda x: x < 0)).alias("changes"),
            _array_sum(values).alias("products"),
        )

    return let(products, summarize)


def _runs_test(sign_changes: Column, n_pairs: Column) -> Column:
    """Return the runs test p-value. In a random token, adjacent symbols switch alphabet halves with probability 1/2."""
    return 2 * _normal_tail(
        F.abs(2 * _array_sum(sign_changes) - n_pairs) / F.sqrt(n_pairs)
    )


def _serial_correlation_test(products: Column, n_pairs: Column) -> Column:
    return 2 * _normal_tail(F.abs(_array_sum(products)) / F.sqrt(n_pairs))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail probability with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper tail to within 1.2% relative error (Börjesson and Sundberg, 1979)."""

    def upper_tail(z: Column) -> Column:
        divisor = (1 - 1 / math.pi) * F.abs(z) + F.sqrt(z * z + 2 * math.pi) / math.pi
        tail_prob = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) / divisor
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return let(z_score, upper_tail)
