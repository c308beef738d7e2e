"""Synthetic labelled findings, for teams that have no reviewed training data of their own yet.

All values are fake: each is derived from a hash of the row id and formatted to match its type.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tracklake.llm.secret_scan import (
    DICTIONARY,
    HARMLESS_WORDS,
    PLACEHOLDER_WORDS,
    SECRET_WORDS,
)

# Value templates: SQL expressions over the columns from `_generate_random_fields`.
PROVIDER_TOKENS = (
    "'AKIA' || left(upper(mixed), 16)",
    "'ASIA' || left(upper(letters), 16)",
    "'ghp_' || left(mixed, 36)",
    "'glpat-' || left(mixed, 20)",
    "'sk_live_' || left(mixed, 24)",
    "'sk-' || left(mixed, 48)",
    "'xoxb-' || left(digits, 12) || '-' || left(mixed, 24)",
    "'AIza' || left(mixed, 35)",
    "'eyJ' || left(mixed, 33) || '.eyJ' || right(mixed, 40) || '.' || left(reverse(mixed), 43)",
    r"'-----BEGIN PRIVATE KEY-----\n' || repeat(encoded, n) || '\n-----END PRIVATE KEY-----'",
)
RANDOM_TOKENS = (
    "left(hex, 8 + n)",
    "left(hex, 32 + 8 * (n % 5))",
    "upper(left(hex, 12 + 2 * n))",
    "left(mixed, 12 + 2 * n)",
    "left(encoded, 22 + 2 * n) || '='",
    "regexp_replace(left(hex, 32), '(.{8})(.{4})(.{4})(.{4})', '$1-$2-$3-$4-')",
)
PASSWORDS = (
    "initcap(left(letters, 5 + n % 6)) || left(digits, 1 + n % 4) || left('!', n % 2)",
    "left(mixed, 4 + n % 5) || '#' || left(digits, 2) || right(mixed, 3)",
    "left(letters, 5 + n % 4) || left(digits, 1 + n % 3)",
)
PLACEHOLDERS = (
    "filler || '_' || cue || '_' || word",
    "upper(filler || '_' || word || '_' || cue)",
    "'<' || filler || '-' || cue || '>'",
    "'[' || upper(filler) || ']'",
    "'$' || '{' || upper(word || '_' || cue) || '}'",
    "repeat(substring('xX*0', n % 4 + 1, 1), 8 + n)",
    "'AKIA' || left(upper(mixed), 9) || 'EXAMPLE'",
    "'ghp_' || repeat('x', 36)",
    "word || '.' || other || '_' || cue",
    "word || initcap(other) || '(' || cue || ')'",
    "word || other",
    "word",
    "filler || left(digits, n % 4)",
)
IDENTIFIERS = (
    "word || initcap(other) || initcap(cue) || left(digits, n % 4)",
    "upper(word || '_' || other || '_' || cue) || left(digits, n % 3)",
    "word || '/' || other || '/v' || left(digits, 1) || '/' || initcap(left(letters, 7))",
    "word || '-20' || left(digits, 2) || '-0' || right(digits, 1) || '-' || other",
    "left(letters, 2 + n % 9) || initcap(right(letters, 14))",
    "upper(left(letters, 16 + n % 12))",
)
NUMBERS = ("left(digits, 6 + n)",)
UNKNOWN_WORDS = (
    "left(letters, 6 + n % 12)",
    "initcap(left(letters, 6 + n % 8)) || left('.', n % 2)",
)

# Templates for the context preceding a value.
ASSIGNMENT_CONTEXTS = (
    "prose || cue || '='",
    "prose || cue || ' = \"'",
    "prose || upper(word || '_' || cue) || '='",
    "prose || '\"' || word || initcap(cue) || '\": \"'",
    "prose || word || '://' || other || ':'",
)
LABEL_CONTEXTS = ("prose || initcap(cue) || ': '",)
MENTION_CONTEXTS = ("prose || cue || ' '", "prose || cue || ' is '")
KEYWORD_CONTEXTS = (*ASSIGNMENT_CONTEXTS, *LABEL_CONTEXTS, *MENTION_CONTEXTS)
NEUTRAL_CONTEXTS = (
    "prose",
    "prose || word || '='",
    "prose || harmless || ' '",
    "harmless || ': '",
    "''",
)

SAMPLE_PATHS = (
    "'tests/' || word || '.py'",
    "'docs/' || word || '.md'",
    "'examples/' || word",
)
PRODUCTION_PATHS = (
    "NULL",
    "word",
    "'src/' || word || '.js'",
    "'.env'",
    "'config/' || word || '.yaml'",
)
ALL_PATHS = (*SAMPLE_PATHS, *PRODUCTION_PATHS)

# Each case is (value templates, preceding contexts, paths, is_secret label).
CASES = (
    (PROVIDER_TOKENS, (*KEYWORD_CONTEXTS, *NEUTRAL_CONTEXTS), ALL_PATHS, True),
    (RANDOM_TOKENS, KEYWORD_CONTEXTS, ALL_PATHS, True),
    (PASSWORDS, (*ASSIGNMENT_CONTEXTS, *LABEL_CONTEXTS), PRODUCTION_PATHS, True),
    ((*UNKNOWN_WORDS, *NUMBERS), ASSIGNMENT_CONTEXTS, PRODUCTION_PATHS, True),
    ((*PASSWORDS, *UNKNOWN_WORDS), ASSIGNMENT_CONTEXTS, SAMPLE_PATHS, False),
    (UNKNOWN_WORDS, (*LABEL_CONTEXTS, *MENTION_CONTEXTS), ALL_PATHS, False),
    ((*RANDOM_TOKENS, *NUMBERS), NEUTRAL_CONTEXTS, ALL_PATHS, False),
    (PLACEHOLDERS, KEYWORD_CONTEXTS, ALL_PATHS, False),
    (IDENTIFIERS, (*ASSIGNMENT_CONTEXTS, *NEUTRAL_CONTEXTS), ALL_PATHS, False),
)


def generate_training_findings(
    spark: SparkSession, count: int = 4200, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled findings for ``fit_filter``. Each seed gives different values."""

    def build_case_sql(column: str, templates: Sequence[Sequence[str]]) -> str:
        branches = (
            f"WHEN {case} THEN {_random_choice_sql(column, options)}"
            for case, options in enumerate(templates)
        )
        return f"CASE id % {len(CASES)} {' '.join(branches)} END AS {column}"

    values, contexts, paths, labels = zip(*CASES)
    row_ids = spark.range(seed * count, (seed + 1) * count, numPartitions=1)
    return _generate_random_fields(row_ids).selectExpr(
        build_case_sql("value", values),
        build_case_sql("before", contexts),
        "' ' || other || ' ' || prose AS after",
        build_case_sql("path", paths),
        f"array{labels}[id % {len(CASES)}] AS is_secret",
    )


def _random_choice_sql(salt: str, options: Sequence[str]) -> str:
    """Build SQL that picks one of the string expressions by hashing the row id with ``salt``."""
    return f"elt(1 + pmod(hash(id, '{salt}'), {len(options)}), {', '.join(options)})"


def _generate_random_fields(row_ids: DataFrame) -> DataFrame:
    """Generate random strings over several alphabets, sampled words and an integer ``n`` (0-19)."""
    word_lists = {
        "word": [word for word in DICTIONARY if word not in SECRET_WORDS],
        "other": DICTIONARY,
        "cue": SECRET_WORDS,
        "harmless": HARMLESS_WORDS,
        "filler": PLACEHOLDER_WORDS,
    }
    return row_ids.selectExpr(
        "id",
        "pmod(hash(id), 20) AS n",
        *(
            f"array{tuple(words)}[pmod(hash(id, '{name}'), {len(words)})] AS {name}"
            for name, words in word_lists.items()
        ),
        "sha2(string(id), 512) AS hex",
        "left(base64(unhex(hex)), 76) AS encoded",
        "translate(encoded, '+/', '') AS mixed",
        "lower(translate(mixed, '0123456789', '')) AS letters",
        "translate(hex, 'abcdef', '') AS digits",
        "regexp_replace(right(letters, 30), '(.{2,8}?[aeiou]|.{9}|.+)', '$1 ') AS prose",
    )
