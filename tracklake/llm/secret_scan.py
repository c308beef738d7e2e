"""Credential detection and redaction using only SQL expressions, with no shuffle.

A high-recall regex finds candidates. A random forest trained on labelled findings then filters out
false positives based on each candidate's length, character transitions, dictionary-word coverage,
document path and surrounding words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.llm.forest import Forest
from tracklake.llm.frames import (
    bounded_sample,
    evaluate_once,
    alias_columns,
    pack_columns,
    running_totals,
    unpack_columns,
)
from tracklake.scratch import staged

# Keywords that indicate a credential, and keywords that indicate a harmless high-entropy string.
SECRET_WORDS = (
    "password passwd passphrase pwd secret token key bearer credential auth".split()
)
HARMLESS_WORDS = (
    """commit checksum digest hash sha md5 uuid etag revision integrity version order
    invoice request trace tracking public""".split()
)
# Words that indicate a placeholder rather than a real credential.
PLACEHOLDER_WORDS = (
    """example sample your here changeme placeholder dummy insert replace redacted
    todo xxxx""".split()
)
# Common words in identifiers, file paths and prose about credentials.
DICTIONARY = (
    """access account admin and api app array auth base buffer build cache change check
    class client code component config connect content context count create current data default
    delete dev docs download element empty encode environ error event expired factory field file
    for format from function get handler header hidden home http image import index info input
    invalid item java key length lib list load local login main manager message missing model module
    name new none null number object option output page parse password path post product provider
    read release report request required resource response result secret server service session set
    share source src static store stream string system table test text the this time token type
    undefined update user util value version view window with word write""".split()
)
# Credential prefixes used by well-known providers.
PROVIDER_PREFIX_PATTERN = (
    r"^(?:(?:AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_|github_pat_|glpat-|sk-|[sr]k_live_|xox[abprs]-"
    r"|AIza|hf_|npm_|eyJ|-----BEGIN)"
)
# Path patterns for test, example and documentation files, and for configuration files.
SAMPLE_PATH_PATTERN = r"(?i)(?<![a-z])(?:tests?|examples?|samples?|fixtures?|mocks?|docs?|readme)(?![a-z])"
CONFIG_PATH_PATTERN = (
    r"(?i)\.env|config|settings|secrets?|credentials|\.ya?ml|\.properties"
)

# Candidates: private keys, passwords in URLs, values assigned to a name ending in a secret
# keyword, and long tokens that are not ordinary words.
_TOKEN_CHAR = r"[A-Za-z0-9_+/-]"
_PEM_MARKER_SUFFIX = r"[A-Z ]{0,20}PRIVATE KEY-----"
_SECRET_WORD = f"(?i:{'|'.join(SECRET_WORDS)})"
_KEY_OR_URL_PASSWORD = (
    rf"-----BEGIN {_PEM_MARKER_SUFFIX}(?:\s+(?:Proc-Type|DEK-Info): \S+){{0,2}}"
    rf"(?:[\w+/=\s\\]*+-----END {_PEM_MARKER_SUFFIX}|[\w+/=\r\n]*+)"
    r"|(?<=:)(?<=://[^\s:/]{1,64}:)[^\s:@/]++(?=@)"
)
# The separator between a name and its value. The previous candidate may already have consumed the
# name and its assignment operator.
_ASSIGNMENT_PREFIX = (
    rf"""(?=["' \t=:])(?:(?<=[A-Za-z])(?=["']?[ \t]*+[=:])(?<={_SECRET_WORD})["']?[ \t]*+[=:]"""
    rf"""|(?<=[=:])(?<={_SECRET_WORD}[=:]))[ \t]*+["']?"""
)
# The only capture group is the assignment prefix, which is not part of the candidate.
CANDIDATE_PATTERN = (
    rf"""({_ASSIGNMENT_PREFIX})(?=\S{{6}})(?:{_KEY_OR_URL_PASSWORD}|[^\s"',;]{{6,}}+)"""
    rf"|(?<![A-Za-z0-9])(?=\S{{6}})(?:{_KEY_OR_URL_PASSWORD}"
    rf"|(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{16}})(?={_TOKEN_CHAR}[a-z_+/-]*+[A-Z0-9])"
    rf"{_TOKEN_CHAR}++(?:\.[\w-]{{16,}}+){{0,2}}+(?:==?(?![^\s\"',;])|(?![ \t]{{0,3}}=)))"
)
CONTEXT_CHARS = 48


def extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build a candidate's feature vector from its value, surrounding text and path."""
    length = F.greatest(F.length(value), F.lit(1))
    # Collapse alignment whitespace so it cannot push the name out of the context window.
    before = F.regexp_replace(before, r"[ \t]{2,}", " ")
    before = F.right(before, F.lit(CONTEXT_CHARS))
    after = F.left(after, F.lit(CONTEXT_CHARS))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def match_coverage(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def build_word_pattern(words: list[str]) -> str:
        return f"(?i:{'|'.join(sorted(words, key=len, reverse=True))})"

    features = (
        length,
        match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_rate(r"(.)(?=\1)"),
        match_coverage("[0-9]"),
        match_coverage("[A-Z]"),
        match_coverage("[^A-Za-z0-9]"),
        match_coverage("[0-9a-fA-F]"),
        match_coverage(build_word_pattern(DICTIONARY)),
        match_coverage(build_word_pattern(PLACEHOLDER_WORDS)),
        value.rlike(PROVIDER_PREFIX_PATTERN),
        value.rlike(r"^[$<{\[%*]|[(\[]"),
        path.rlike(SAMPLE_PATH_PATTERN),
        path.rlike(CONFIG_PATH_PATTERN),
        before.rlike(rf"(?:{_SECRET_WORD}[^A-Za-z0-9]*|://[^\s:/]+:)\z"),
        before.rlike(r"""(?:=\s*|[:"'])\z"""),
        before.rlike(rf"{_SECRET_WORD}\w*(?:\W+\w+){{0,2}}\W*\z"),
        before.rlike(
            rf"(?<![A-Za-z]){build_word_pattern(HARMLESS_WORDS)}\d*(?:\W+\w+)?\W*\z"
        ),
        after.rlike(rf"^\W*(?:\w+\W+){{0,3}}{_SECRET_WORD}"),
    )
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def fit_filter(
    findings: DataFrame,
    *,
    trees: int = 21,
    depth: int = 10,
    sample_rows: int = 50_000,
    seed: int = 0,
) -> Forest:
    """Train the false-positive filter on labelled findings.

    Expects ``value``, its ``before`` and ``after`` context, ``path`` and the ``is_secret`` label.
    Rows with a null value or label are dropped, and at most ``sample_rows`` rows are used.
    """
    input_columns = ["value", "before", "after", "path"]
    with staged(findings.select(*input_columns, "is_secret")) as staged_findings:
        sample_key = F.xxhash64(F.lit(seed), *staged_findings.columns)
        sample = bounded_sample(
            staged_findings.dropna(subset=["value", "is_secret"]),
            sample_key,
            sample_rows,
        )
        features = extract_features(*map(F.col, input_columns)).alias("features")
        examples = sample.select(features, F.col("is_secret").alias("label"))
        return Forest.fit(examples, trees=trees, depth=depth, seed=seed)


def scan(
    docs: DataFrame,
    forest: Forest,
    *,
    text: str = "text",
    path: str | None = None,
    min_votes: float = 0.5,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Scan each text for credentials, adding ``n_candidates``, ``secrets`` and ``redacted``.

    Each secret has a zero-based ``start`` and a ``length`` in code points, plus its fraction of
    the forest's ``votes``. The ``min_votes`` threshold is inclusive. Null or empty text has no
    secrets and is unchanged, and a null path contributes no signal. Every row, including
    duplicates, gets its own result. Output columns overwrite existing columns of the same name,
    and empty input gives empty output.
    """
    path_col = F.col(path) if path else F.lit(None)
    packed = pack_columns(
        docs, text=F.col(text).cast("string"), path=path_col.cast("string")
    )
    values = F.col("values")
    gaps = F.col("gaps")
    votes = F.col("votes")
    raw_matches = F.coalesce(
        F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0), F.array()
    )
    matches = F.col("matches")
    prefixes = F.col("leads")
    has_matches = F.size(matches) > 0
    candidate_values = F.transform(
        matches, lambda match, i: F.substr(match, F.length(prefixes[i]) + 1)
    )
    gap_texts = F.zip_with(
        F.split("text", CANDIDATE_PATTERN), prefixes, lambda a, b: F.concat_ws("", a, b)
    )

    def featurize(value: Column, i: Column) -> Column:
        # If the gap holds only the assignment prefix, the previous candidate is this value's name.
        name = F.when(gaps[i] == prefixes[i], F.get(values, i - 1))
        return extract_features(
            value, F.concat_ws("", name, gaps[i]), gaps[i + 1], F.col("path")
        )

    scored = (
        packed.withColumn("matches", raw_matches)
        .withColumn(
            "leads",
            F.when(
                has_matches, F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 1)
            ),
        )
        .withColumns(
            {"values": candidate_values, "gaps": F.when(has_matches, gap_texts)}
        )
        .withColumn("described", F.transform(values, featurize))
        .withColumn("votes", forest.votes("described"))
    )

    def extract_secrets(end_offsets: Column) -> Column:
        def build_finding(value: Column, i: Column) -> Column:
            length = F.length(value)
            fields = {
                "start": end_offsets[i] - length,
                "length": length,
                "votes": votes[i],
            }
            return F.struct(*alias_columns(fields))

        return F.filter(
            F.transform(values, build_finding),
            lambda finding: finding["votes"] >= min_votes,
        )

    offset_deltas = F.transform(
        values, lambda value, i: F.length(gaps[i]) + F.length(value)
    )
    masked_values = F.zip_with(
        values, votes, lambda v, vote: F.when(vote >= min_votes, mask).otherwise(v)
    )
    redacted_text = F.array_join(
        F.flatten(F.zip_with(gaps, masked_values, lambda a, b: F.array(a, b))), ""
    )
    return unpack_columns(
        scored,
        n_candidates=F.size(values),
        secrets=evaluate_once(running_totals(offset_deltas), extract_secrets),
        redacted=F.coalesce(redacted_text, "text"),
    )


def redact(
    docs: DataFrame,
    forest: Forest,
    *,
    text: str = "text",
    path: str | None = None,
    **options: object,
) -> DataFrame:
    """Mask the secrets that ``scan`` finds in the text column, preserving all rows and columns."""
    packed = pack_columns(
        docs, text=F.col(text), path=F.col(path) if path else F.lit(None)
    )
    scanned = scan(packed, forest, path="path", **options)
    return unpack_columns(
        scanned.withColumn("row", F.col("row").withField(text, F.col("redacted")))
    )
